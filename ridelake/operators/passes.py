"""Pass analytics: use, unused money, reconciliation, timing and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.timecols import MICROS_PER_SECOND, utc_day, week_monday, whole_minutes
from ridelake.operators.allocation import latest_prices, unified_rides
from ridelake.operators.skew import skew_safe_join

KEY = "pass_purchase_id"


def _pass_ids(passes: DataFrame) -> DataFrame:
    return passes.where(F.col(KEY).isNotNull()).select(KEY).distinct()


def pass_utilization(rides: DataFrame, passes: DataFrame) -> DataFrame:
    """Per pass: rides, active days, first and last ride start; unused passes get 0 and NULL.

    Aggregates per (pass, day) first, so a pass used by a large share of all
    rides is reduced before any task sees it whole.
    """
    per_day = (rides.where(F.col(KEY).isNotNull())
               .groupBy(KEY, utc_day("time_ride_start").alias("_day"))
               .agg(F.count("ride_id").alias("_rides"), F.min("time_ride_start").alias("_first"),
                    F.max("time_ride_start").alias("_last")))
    per_pass = per_day.groupBy(KEY).agg(
        F.sum("_rides").alias("rides"), F.count("_day").alias("active_days"),
        F.min("_first").alias("first_ride_at"), F.max("_last").alias("last_ride_at"))
    return (_pass_ids(passes).join(per_pass, KEY, "left")
            .select(KEY, F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"),
                    F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
                    "first_ride_at", "last_ride_at"))


def unused_passes(rides: DataFrame, passes: DataFrame) -> DataFrame:
    """Pass rows whose id no ride names; the mart never allocates their money."""
    used = rides.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    return (passes.where(F.col(KEY).isNotNull()).join(used, KEY, "left_anti")
            .select(KEY, "time_purchase", "gross_amount"))


def pass_revenue_reconciliation(passes: DataFrame, mart_with_pass: DataFrame) -> DataFrame:
    """Per pass in both tables: price paid versus shares allocated in the mart."""
    paid = (passes.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(F.count("*").alias("pass_rows"),
                 F.sum("gross_amount").cast("double").alias("price_total")))
    allocated = (mart_with_pass.where(F.col(KEY).isNotNull()).groupBy(KEY)
                 .agg(F.count("*").alias("mart_rows"),
                      F.sum("amount_pass").cast("double").alias("allocated")))
    return paid.join(allocated, KEY, "inner").select(KEY, "pass_rows", "price_total",
                                                      "mart_rows", "allocated")


def _first_purchase(passes: DataFrame) -> DataFrame:
    return (passes.where(F.col(KEY).isNotNull() & F.col("time_purchase").isNotNull())
            .groupBy(KEY).agg(F.min("time_purchase").alias("first_purchase_at")))


def _minutes(start, end):
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60.0 * MICROS_PER_SECOND)


def rides_before_purchase(rides: DataFrame, passes: DataFrame) -> DataFrame:
    """Rides that started before their pass's first purchase time."""
    first = _first_purchase(passes)
    rides_with_pass = (rides.where(F.col(KEY).isNotNull() & F.col("time_ride_start").isNotNull())
                       .select("ride_id", KEY, "time_ride_start"))
    return (skew_safe_join(rides_with_pass, first, KEY, "inner")
            .where(F.col("first_purchase_at") > F.col("time_ride_start"))
            .select("ride_id", KEY, "time_ride_start", "first_purchase_at",
                    _minutes(F.col("time_ride_start"), F.col("first_purchase_at")).alias("minutes_before")))


def pass_first_ride_delay(rides: DataFrame, passes: DataFrame) -> DataFrame:
    """Per pass: minutes from first purchase to first ride (negative if the ride came first)."""
    first_ride = (rides.where(F.col(KEY).isNotNull() & F.col("time_ride_start").isNotNull())
                  .groupBy(KEY).agg(F.min("time_ride_start").alias("first_ride_at")))
    return (_first_purchase(passes).join(first_ride, KEY, "inner")
            .select(KEY, F.col("first_purchase_at").alias("purchased_at"), "first_ride_at",
                    _minutes(F.col("first_purchase_at"), F.col("first_ride_at")).alias("delay_minutes")))


def pass_week_cohorts(rides: DataFrame, passes: DataFrame) -> DataFrame:
    """Passes by ISO purchase week: how many stay active and how many rides they give later.

    Rides are first reduced to (pass, week offset) counts, so the corporate
    pass costs one row per week, not one per ride.
    """
    cohorts = (_first_purchase(passes)
               .select(KEY, week_monday("first_purchase_at").alias("cohort_week")))
    sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_passes"))
    per_pass_day = (rides.where(F.col(KEY).isNotNull() & F.col("time_ride_start").isNotNull())
                    .groupBy(KEY, utc_day("time_ride_start").alias("_day"))
                    .agg(F.count("*").alias("_rides")))
    weeks = (per_pass_day.join(cohorts, KEY, "inner")
             .withColumn("weeks_since",
                         F.floor(F.datediff("_day", "cohort_week") / F.lit(7)).cast("bigint"))
             .groupBy("cohort_week", "weeks_since", KEY).agg(F.sum("_rides").alias("_rides")))
    activity = weeks.groupBy("cohort_week", "weeks_since").agg(
        F.count("*").alias("active_passes"), F.sum("_rides").cast("bigint").alias("rides"))
    return (activity.join(sizes, "cohort_week", "inner")
            .select("cohort_week", "weeks_since", "cohort_passes", "active_passes", "rides"))


def pass_savings(rides_raw: DataFrame, passes_raw: DataFrame) -> DataFrame:
    """Per pass: its price, its rides, what they cost and what they would have cost without a pass.

    The regular fare of a city, vehicle type and number of minutes is the lower
    median of what rides without a pass paid, or that of the nearest number of
    minutes with such rides (the shorter of two). ``saving`` is what the rider
    kept; it is negative where the pass did not pay off, and minus the price for an unused pass.
    """
    group, minutes = ["city_name", "vehicle_type"], "ride_mins"
    rides = (unified_rides(rides_raw)
             .where("gross_amount is not null and city_name is not null and vehicle_type is not null"
                    " and time_ride_end >= time_ride_start")
             .withColumn(minutes, whole_minutes("time_ride_start", "time_ride_end")))
    # A row per pass and length of ride, and per price and length, before anything is joined.
    covered = (rides.where(F.col(KEY).isNotNull()).groupBy(KEY, *group, minutes)
               .agg(F.count("*").alias("rides"), F.sum("gross_amount").alias("paid")))
    fares = (rides.where(F.col(KEY).isNull()).groupBy(*group, minutes)
             .agg(F.expr("percentile_disc(0.5) within group (order by gross_amount)").cast("decimal(18,2)").alias("fare")))
    known = F.when(F.col("fare").isNotNull(), F.struct(minutes, "fare"))
    length = Window.partitionBy(*group).orderBy(minutes)
    shorter = F.last(known, ignorenulls=True).over(length.rowsBetween(Window.unboundedPreceding, 0))
    longer = F.first(known, ignorenulls=True).over(length.rowsBetween(0, Window.unboundedFollowing))
    nearest = (covered.select(*group, minutes).distinct().join(fares, [*group, minutes], "full")
               .withColumns({"shorter": shorter, "longer": longer})
               .select(*group, minutes, F.when(
                   F.col("longer.ride_mins") - F.col(minutes) < F.col(minutes) - F.col("shorter.ride_mins"), F.col("longer.fare"))
                   .otherwise(F.coalesce("shorter.fare", "longer.fare")).alias("fare")))
    used = (covered.join(nearest.where("fare is not null"), [*group, minutes]).groupBy(KEY)
            .agg(F.sum("rides").alias("rides"), F.sum("paid").alias("paid"), F.sum(F.col("rides") * F.col("fare")).alias("regular")))

    def or_none(name: str, kind: str):
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    return (latest_prices(passes_raw).withColumnRenamed("gross_amount", "price").join(used, KEY, "left")
            .select(KEY, "price", or_none("rides", "bigint"), or_none("paid", "decimal(28,2)"), or_none("regular", "decimal(28,2)"))
            .withColumn("saving", (F.col("regular") - F.col("paid") - F.col("price")).cast("decimal(28,2)")))
