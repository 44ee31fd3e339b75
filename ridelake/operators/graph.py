"""Connected components: of any link table, and of the pass-vehicle graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.session import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable over the links.

    Links have no direction; links with a null end are left out, and a node
    whose only link is to itself does not appear. Every step hangs the larger
    neighbours of a node, then the smaller ones, on the smallest of them, so
    the distance to a component's smallest node shrinks by a factor per step
    and a long chain needs few steps. It ends when a step changes nothing.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo")))
             .distinct().checkpoint())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")),
                          F.bit_xor(F.xxhash64("lo", "hi"))).first()
        if state == seen:
            break
        seen = state
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = (both.where("v > u").join(smallest, "u")
                  .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        smallest = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        edges = (larger.join(smallest, "hi").where("lo != m")
                 .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .union(smallest.select("hi", F.col("m").alias("lo"))).distinct().checkpoint())
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select("lo", "lo").distinct())


def pass_vehicle_components(rides: DataFrame) -> DataFrame:
    """Passes and vehicles linked by shared rides, grouped into connected components.

    Each node's component is the smallest pass id reachable from it. Every
    vehicle links its passes to the smallest of them, which leaves a graph of
    passes alone.
    """
    checkpoint_root(rides.sparkSession)
    edges = (rides.where(F.col("pass_purchase_id").isNotNull() & F.col("vehicle_id").isNotNull())
             .select(F.col("pass_purchase_id").alias("p"), F.col("vehicle_id").alias("v"))
             .distinct().checkpoint())
    first_pass = edges.groupBy("v").agg(F.min("p").alias("first"))
    linked = connected_components(edges.join(first_pass, "v"), "p", "first")
    component = F.coalesce("component", "p")
    passes = edges.select("p").distinct().join(linked, F.col("p") == F.col("node"), "left")
    vehicles = first_pass.withColumnRenamed("first", "p").join(linked, F.col("p") == F.col("node"), "left")
    return (passes.select(F.lit("pass").alias("node_type"), F.col("p").alias("node_id"),
                          component.alias("component"))
            .unionByName(vehicles.select(F.lit("vehicle").alias("node_type"),
                                         F.col("v").alias("node_id"),
                                         component.alias("component"))))
