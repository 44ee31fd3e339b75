"""Reports over the ride mart: city picker, per-city metrics, peaks and revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.money import rounded_ratio
from ridelake.functions.timecols import iso_weekday

UNKNOWN_TYPE = "unknown"

METRIC_COLUMNS = [
    "number_of_rides", "revenue_from_rides", "revenue_from_pass_purchases",
    "avg_total_revenue_per_ride", "avg_ride_duration_mins", "peak_hour",
]


def list_cities(mart: DataFrame) -> DataFrame:
    """Distinct city names of the mart, NULL included; names compare exactly."""
    return mart.select("city_name").distinct()


def cities_array(mart: DataFrame) -> DataFrame:
    """All mart cities as one sorted array value, a NULL element last if present.

    The distinct step runs distributed; only the distinct names meet in the
    final one-row aggregate.
    """
    names = list_cities(mart)
    return names.agg(
        F.array_sort(F.collect_list("city_name")).alias("_sorted"),
        F.max(F.col("city_name").isNull().cast("int")).alias("_has_null"),
    ).select(
        F.when(F.col("_has_null") == 1,
               F.concat("_sorted", F.array(F.lit(None).cast("string"))))
        .otherwise(F.col("_sorted")).alias("cities"))


def hourly_rides(mart: DataFrame) -> DataFrame:
    """Rides (non-NULL ids) per city, vehicle type and hour of day over the whole mart."""
    return (mart.groupBy("city_name", "vehicle_type", "ride_hour")
            .agg(F.count("ride_id").alias("rides")))


def busiest_slot(mart: DataFrame) -> DataFrame:
    """The single busiest (city, type, hour); ties to the smallest city, type, hour, NULLs last."""
    return (hourly_rides(mart)
            .orderBy(F.desc("rides"), F.asc_nulls_last("city_name"),
                     F.asc_nulls_last("vehicle_type"), F.asc_nulls_last("ride_hour"))
            .limit(1))


def peak_hour_per_group(mart: DataFrame, skip_empty: bool = False) -> DataFrame:
    """Busiest hour of day of every (city, type), the earliest on ties.

    Works on the hourly counts, at most 24 rows per group, so the window is
    small whatever the size of a city.
    """
    hourly = hourly_rides(mart).where(F.col("ride_hour").isNotNull())
    if skip_empty:
        hourly = hourly.where(F.col("rides") > 0)
    w = Window.partitionBy("city_name", "vehicle_type").orderBy(F.desc("rides"), F.asc("ride_hour"))
    return (hourly.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("city_name", "vehicle_type", F.col("ride_hour").alias("peak_hour"), "rides"))


def _group_reports(mart: DataFrame) -> DataFrame:
    """Metrics of every (city, type) and its busiest hour, from one pass over the mart.

    Hourly sums come first: at most 25 rows per group, from which both the
    metrics and the peaks follow. Metrics leave out rides whose pass share is
    unknown, peaks count them. ``peak_hour`` is the busiest known hour with a ride, the
    earliest on ties; ``slot`` orders the busiest hours of all groups, the busiest first.
    """
    used = F.col("amount_pass").isNotNull()
    hourly = mart.groupBy("city_name", "vehicle_type", "ride_hour").agg(
        F.count("ride_id").alias("all_rides"),
        F.count_if(used).alias("rows"),
        F.count(F.when(used, F.col("ride_id"))).alias("rides"),
        F.sum(F.when(used, F.col("amount_ride"))).alias("fares"),
        F.sum("amount_pass").alias("shares"),
        F.sum(F.when(used, F.col("amount_ride") + F.col("amount_pass"))).alias("total"),
        F.sum(F.when(used, F.col("ride_mins")).cast("decimal(28,0)")).alias("mins"),
        F.count(F.when(used, F.col("ride_mins"))).alias("timed"))
    by_rides = F.struct((-F.col("all_rides")).alias("rides"), F.col("ride_hour").isNull().alias("unknown"), F.col("ride_hour").alias("hour"))
    busy = F.col("ride_hour").isNotNull() & (F.col("all_rides") > 0)
    groups = hourly.groupBy("city_name", "vehicle_type").agg(
        *[F.sum(c).alias(c) for c in ("rows", "rides", "fares", "shares", "total", "mins", "timed")],
        F.min(by_rides).alias("busiest"), F.min(F.when(busy, by_rides)).alias("busiest_known"))
    return groups.select(
        "city_name", "vehicle_type", "rows",
        F.col("rides").alias("number_of_rides"),
        F.col("fares").cast("double").alias("revenue_from_rides"),
        F.col("shares").cast("double").alias("revenue_from_pass_purchases"),
        rounded_ratio(F.col("total"), F.col("rides")).alias("avg_total_revenue_per_ride"),
        rounded_ratio(F.col("mins"), F.col("timed")).alias("avg_ride_duration_mins"),
        F.col("busiest_known.hour").alias("peak_hour"),
        F.struct("busiest.rides", F.col("city_name").isNull().alias("c"), "city_name", F.col("vehicle_type").isNull().alias("t"),
                 "vehicle_type", "busiest.hour").alias("slot"))


def city_report(mart: DataFrame, city: str) -> DataFrame:
    """Rides, revenue, duration and the global peak hour per vehicle type of one city.

    Rides whose pass share is unknown are left out, fare included. Average
    revenue is the summed fare plus share over the ride count, so a ride with
    a NULL fare stays in the divisor. The peak hour is the single busiest slot
    of the whole mart, whatever the city: only the group with that city and
    type gets an hour, the others get NULL.
    """
    # One row per city and type: few enough to be compared in one task.
    first = F.min("slot").over(Window.partitionBy(F.lit(0)))
    groups = _group_reports(mart).withColumn("first", first)
    peak = F.when((F.col("first.city_name") == F.lit(city)) & (F.col("first.vehicle_type") == F.col("vehicle_type")), F.col("first.hour"))
    return (groups.where((F.col("city_name") == F.lit(city)) & (F.col("rows") > 0)).withColumn("peak_hour", peak)
            .select("vehicle_type", *METRIC_COLUMNS))


def city_report_per_group_peak(mart: DataFrame, city: str) -> DataFrame:
    """The city report with each vehicle type's own busiest hour of the city."""
    return all_cities_report(mart.where(F.col("city_name") == F.lit(city))).drop("city_name")


def all_cities_report(mart: DataFrame) -> DataFrame:
    """The per-type report of every named city in one pass, with per-group peaks; an unknown type has none."""
    groups = _group_reports(mart.where(F.col("city_name").isNotNull())).where("rows > 0")
    return (groups.withColumn("peak_hour", F.when(F.col("vehicle_type").isNotNull(), F.col("peak_hour")))
            .select("city_name", "vehicle_type", *METRIC_COLUMNS))


def city_report_map(mart: DataFrame, city: str) -> DataFrame:
    """One row: the city and its report as a map from vehicle type to the six metrics."""
    report = city_report(mart, city)
    entry = F.struct(
        F.coalesce(F.col("vehicle_type"), F.lit(UNKNOWN_TYPE)).alias("key"),
        F.struct(*[F.col(c) for c in METRIC_COLUMNS]).alias("value"))
    return report.agg(F.map_from_entries(F.collect_list(entry)).alias("report")).select(
        F.lit(city).alias("city_name"), "report")


def _revenue(group: list[str], mart: DataFrame, count_name: str = "rides") -> DataFrame:
    return mart.groupBy(*group).agg(
        F.count("ride_id").alias(count_name),
        F.sum("amount_ride").cast("double").alias("ride_revenue"),
        F.sum("amount_pass").cast("double").alias("pass_revenue"))


def daily_city_revenue(mart: DataFrame) -> DataFrame:
    """Rides and revenue per day, city and vehicle type; unknown shares included."""
    return _revenue(["ride_day", "city_name", "vehicle_type"], mart)


def revenue_rollup(mart: DataFrame) -> DataFrame:
    """Rides and revenue per (city, type), per city and in total, told apart by ``level``."""
    agg = mart.rollup("city_name", "vehicle_type").agg(
        F.count("ride_id").alias("rides"),
        F.sum("amount_ride").cast("double").alias("ride_revenue"),
        F.sum("amount_pass").cast("double").alias("pass_revenue"),
        F.grouping_id().alias("_gid"))
    level: Column = (F.when(F.col("_gid") == 0, "city_type")
                     .when(F.col("_gid") == 1, "city").otherwise("total"))
    return agg.select(level.alias("level"), "city_name", "vehicle_type",
                      "rides", "ride_revenue", "pass_revenue")


def weekday_hour_demand(mart: DataFrame) -> DataFrame:
    """Rides per city, weekday (1 = Monday) and hour, and their mean per such weekday."""
    dated = mart.where(F.col("ride_day").isNotNull())
    counts = (dated.where(F.col("city_name").isNotNull())
              .groupBy("city_name", iso_weekday("ride_day").alias("weekday"), "ride_hour")
              .agg(F.count("ride_id").alias("rides")))
    # At most seven rows: one per weekday.
    days = (dated.select("ride_day").distinct()
            .groupBy(iso_weekday("ride_day").alias("weekday"))
            .agg(F.count("*").alias("_days")))
    return (counts.join(F.broadcast(days), "weekday")
            .select("city_name", "weekday", "ride_hour", "rides",
                    (F.col("rides") / F.col("_days")).alias("avg_per_day")))


def dropped_report_rides(mart: DataFrame) -> DataFrame:
    """Rides and fares the city report leaves out because their pass share is NULL."""
    return (mart.where(F.col("amount_pass").isNull())
            .groupBy("city_name", "vehicle_type")
            .agg(F.count("ride_id").alias("dropped_rides"),
                 F.sum("amount_ride").cast("double").alias("dropped_fare")))
