"""Vehicle analytics: daily use, idle gaps, overlapping rides and top earners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.timecols import MICROS_PER_SECOND, utc_day, whole_minutes
from ridelake.operators.skew import positions_within, top_k_per_group


def vehicle_daily_usage(rides: DataFrame) -> DataFrame:
    """Per vehicle and UTC start day: rides, whole minutes ridden and fares."""
    start, end = F.col("time_ride_start"), F.col("time_ride_end")
    minutes = F.when(end.isNotNull() & (end >= start), whole_minutes(start, end))
    return (rides.where(F.col("vehicle_id").isNotNull() & start.isNotNull())
            .groupBy("vehicle_id", utc_day(start).alias("ride_day"))
            .agg(F.count("*").alias("rides"),
                 F.coalesce(F.sum(minutes), F.lit(0)).cast("bigint").alias("ride_minutes"),
                 F.sum("gross_amount").cast("double").alias("revenue")))


def _vehicle_rides(rides: DataFrame) -> DataFrame:
    return (rides.where(F.col("vehicle_id").isNotNull() & F.col("ride_id").isNotNull()
                        & F.col("time_ride_start").isNotNull())
            .select("vehicle_id", "ride_id", "time_ride_start", "time_ride_end").distinct())


def vehicle_idle_gaps(rides: DataFrame) -> DataFrame:
    """For each ride, the previous ride of its vehicle and the idle seconds between them.

    Rides are ordered by start, ride id, then end (NULL last) and numbered per
    vehicle with a range-partitioned sort, so a placeholder id shared by many
    vehicles is spread over many tasks; each ride then meets its predecessor
    through an equi-join on (vehicle, position - 1).
    """
    v = _vehicle_rides(rides).withColumn("_end_null", F.col("time_ride_end").isNull())
    numbered = positions_within(v, ["vehicle_id"],
                                ["time_ride_start", "ride_id", "_end_null", "time_ride_end"], "_pos")
    prev = numbered.select("vehicle_id", (F.col("_pos") + 1).alias("_pos"),
                           F.col("ride_id").alias("prev_ride_id"), F.col("time_ride_end").alias("_prev_end"))
    joined = numbered.join(prev, ["vehicle_id", "_pos"], "left")
    gap = (F.unix_micros("time_ride_start") - F.unix_micros("_prev_end")) / F.lit(float(MICROS_PER_SECOND))
    return joined.select("vehicle_id", "ride_id", "time_ride_start", "time_ride_end",
                         "prev_ride_id", gap.alias("gap_secs"))


# Spans holding more start events than this are matched block by block, so no
# single row is expanded into an unbounded list of positions.
OVERLAP_BLOCK = 4096


def overlapping_vehicle_rides(rides: DataFrame, block: int = OVERLAP_BLOCK) -> DataFrame:
    """Pairs of different rides on one vehicle whose [start, end) intervals overlap.

    Each interval becomes a start event at its start and an end event at its
    end; a vehicle's events are numbered in time order (an end sorts before a
    start at the same instant, as intervals are half-open) without windowing
    a whole vehicle in one task. The rides overlapping interval ``a`` that do
    not start before it are exactly those whose start events lie between
    a's two events, so the pairs come from an equi-join on (vehicle,
    position) and the work grows with the number of overlaps, not with the
    number of rides sharing a vehicle or an hour. Spans covering more than
    ``block`` positions are joined per block of positions instead.
    """
    v = (_vehicle_rides(rides)
         .where(F.col("time_ride_end").isNotNull() & (F.col("time_ride_end") > F.col("time_ride_start")))
         .select("vehicle_id", "ride_id", F.unix_micros("time_ride_start").alias("s"),
                 F.unix_micros("time_ride_end").alias("e")))
    events = (v.select("vehicle_id", F.col("s").alias("_t"), F.lit(1).alias("_kind"), "ride_id", "s", "e")
              .unionByName(v.select("vehicle_id", F.col("e").alias("_t"), F.lit(0).alias("_kind"),
                                    "ride_id", "s", "e")))
    events = positions_within(events, ["vehicle_id"], ["_t", "_kind", "ride_id", "s", "e"], "_pos")
    spans = (events.groupBy("vehicle_id", F.col("ride_id").alias("a_id"), F.col("s").alias("a_s"),
                            F.col("e").alias("a_e"))
             .agg(F.min(F.when(F.col("_kind") == 1, F.col("_pos"))).alias("_from"),
                  F.max(F.when(F.col("_kind") == 0, F.col("_pos"))).alias("_to"))
             .where(F.col("_to") - F.col("_from") > 1))
    b = events.where(F.col("_kind") == 1).select(
        "vehicle_id", "_pos", F.col("ride_id").alias("b_id"), F.col("s").alias("b_s"),
        F.col("e").alias("b_e"))
    width = F.col("_to") - F.col("_from") - 1
    short = (spans.where(width <= block)
             .withColumn("_pos", F.explode(F.sequence(F.col("_from") + 1, F.col("_to") - 1)))
             .join(b, ["vehicle_id", "_pos"]))
    b_blocks = b.withColumn("_blk", F.floor(F.col("_pos") / block))
    long = (spans.where(width > block)
            .withColumn("_blk", F.explode(F.sequence(F.floor((F.col("_from") + 1) / block),
                                                     F.floor((F.col("_to") - 1) / block))))
            .join(b_blocks, ["vehicle_id", "_blk"])
            .where((F.col("_pos") > F.col("_from")) & (F.col("_pos") < F.col("_to")))
            .drop("_blk"))
    pairs = short.unionByName(long).where(F.col("a_id") != F.col("b_id"))
    overlap = (F.least("a_e", "b_e") - F.col("b_s")) / F.lit(float(MICROS_PER_SECOND))
    return (pairs.groupBy("vehicle_id", F.least("a_id", "b_id").alias("ride_id_a"),
                          F.greatest("a_id", "b_id").alias("ride_id_b"))
            .agg(F.max(overlap).alias("overlap_secs")))


def top_vehicles_by_revenue(rides: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-earning vehicles of each city (NULL revenue last, then id)."""
    revenue = (rides.where(F.col("city_name").isNotNull() & F.col("vehicle_id").isNotNull())
               .groupBy("city_name", "vehicle_id")
               .agg(F.sum("gross_amount").cast("double").alias("revenue")))
    ranked = top_k_per_group(revenue, ["city_name"],
                             [F.desc_nulls_last("revenue"), F.asc("vehicle_id")], k,
                             bucket_key=["vehicle_id"])
    return ranked.select("city_name", F.col("rank").cast("int").alias("rank"), "vehicle_id", "revenue")
