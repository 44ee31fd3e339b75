"""Spatial analytics: trip distance and speed, grid flows, PageRank of cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.geo import grid_cell, haversine_km
from ridelake.functions.timecols import seconds_between

COORDS = ["lat_start", "lng_start", "lat_end", "lng_end"]


def _with_coords(rides: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in COORDS:
        cond = cond & F.col(c).isNotNull()
    return rides.where(cond)


def ride_distance_speed(rides: DataFrame) -> DataFrame:
    """Great-circle distance of each ride and its mean speed when the end follows the start."""
    dist = haversine_km(F.col("lat_start"), F.col("lng_start"), F.col("lat_end"), F.col("lng_end"))
    hours = seconds_between("time_ride_start", "time_ride_end") / F.lit(3600.0)
    later = F.col("time_ride_end") > F.col("time_ride_start")
    return (_with_coords(rides)
            .select("ride_id", "city_name", dist.alias("distance_km"),
                    F.when(later, dist / hours).alias("speed_kmh")))


def _cells(rides: DataFrame) -> DataFrame:
    return _with_coords(rides).select(
        "city_name",
        grid_cell(F.col("lat_start")).alias("start_lat_cell"),
        grid_cell(F.col("lng_start")).alias("start_lng_cell"),
        grid_cell(F.col("lat_end")).alias("end_lat_cell"),
        grid_cell(F.col("lng_end")).alias("end_lng_cell"))


def od_cell_matrix(rides: DataFrame) -> DataFrame:
    """Rides between ~1 km grid cells, per named city: an origin-destination matrix."""
    return (_cells(rides).where(F.col("city_name").isNotNull())
            .groupBy("city_name", "start_lat_cell", "start_lng_cell", "end_lat_cell", "end_lng_cell")
            .agg(F.count("*").alias("rides")))


def cell_flow_rank(rides: DataFrame, damping: float = 0.85, tolerance: float = 1e-11,
                   max_iterations: int = 1000, steps_per_job: int = 20) -> DataFrame:
    """PageRank of grid cells over the weighted flow of rides between them.

    Nodes are all start and end cells; an edge u -> v (u != v) weighs the
    rides from u to v. The rank r solves r = d M r + c 1 with c fixed by
    sum(r) = 1 (the teleport term and the rank of cells without out-edges
    are both spread evenly). Because c is the same for every cell, r is the
    normalised solution of z = d M z + 1/N, which needs no global sum per
    step. Only the inflow M z of cells that edges reach is carried between
    steps (every other cell keeps z = 1/N). Steps run as chained DataFrame
    joins, ``steps_per_job`` at a time, and are written to the checkpoint
    folder after each chain (bounding the lineage a lost executor would
    recompute). Iteration stops when a chain changes z by less than
    ``tolerance`` (summed absolute change).
    """
    spark = rides.sparkSession
    cells = _cells(rides)
    flows = (cells.groupBy(F.col("start_lat_cell").alias("u_lat"), F.col("start_lng_cell").alias("u_lng"),
                           F.col("end_lat_cell").alias("v_lat"), F.col("end_lng_cell").alias("v_lng"))
             .agg(F.count("*").alias("w"))
             .checkpoint())
    edges = flows.where((F.col("u_lat") != F.col("v_lat")) | (F.col("u_lng") != F.col("v_lng")))
    out_w = edges.groupBy("u_lat", "u_lng").agg(F.sum("w").alias("out_w"))
    edges = (edges.join(out_w, ["u_lat", "u_lng"])
             .select("u_lat", "u_lng", "v_lat", "v_lng", (F.col("w") / F.col("out_w")).alias("p"))
             .repartition("u_lat", "u_lng")
             .checkpoint())
    nodes = (flows.select(F.col("u_lat").alias("cell_lat"), F.col("u_lng").alias("cell_lng"))
             .union(flows.select("v_lat", "v_lng")).distinct().checkpoint())
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "cell_lat bigint, cell_lng bigint, rank double")
    teleport = F.lit(1.0 / n)

    def step(inflow: DataFrame | None) -> DataFrame:
        # z(u) = d * inflow(u) + 1/N; a cell no edge reaches keeps z = 1/N, so
        # only cells with inflow are carried from step to step. The edges are
        # stored hash-partitioned by source cell and the inflow comes out of
        # an aggregate partitioned the same way, so the join shuffles neither.
        if inflow is None:
            weighted = edges.withColumn("_z", teleport)
        else:
            src = inflow.select(F.col("cell_lat").alias("u_lat"), F.col("cell_lng").alias("u_lng"), "_in")
            weighted = (edges.join(src, ["u_lat", "u_lng"], "left")
                        .withColumn("_z", F.lit(damping) * F.coalesce("_in", F.lit(0.0)) + teleport))
        return (weighted.groupBy(F.col("v_lat").alias("cell_lat"), F.col("v_lng").alias("cell_lng"))
                .agg(F.sum(F.col("_z") * F.col("p")).alias("_in")))

    inflow = None
    for done in range(0, max_iterations, steps_per_job):
        start = inflow
        for _ in range(steps_per_job):
            inflow = step(inflow)
        inflow = inflow.checkpoint()
        if start is None:
            continue
        before = start.select("cell_lat", "cell_lng", F.col("_in").alias("_before"))
        change = F.abs(F.coalesce("_in", F.lit(0.0)) - F.coalesce("_before", F.lit(0.0)))
        delta = (inflow.join(before, ["cell_lat", "cell_lng"], "full")
                 .agg(F.sum(change)).first()[0] or 0.0) * damping
        if delta < tolerance:
            break
    else:
        raise RuntimeError(f"cell ranks still change after {max_iterations} steps; allow more or a larger tolerance")
    z = (nodes.join(inflow, ["cell_lat", "cell_lng"], "left")
         .select("cell_lat", "cell_lng", (F.lit(damping) * F.coalesce("_in", F.lit(0.0)) + teleport).alias("z")))
    total = z.agg(F.sum("z")).first()[0]
    return z.select("cell_lat", "cell_lng", (F.col("z") / F.lit(total)).alias("rank"))
