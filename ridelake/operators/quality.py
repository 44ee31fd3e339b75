"""Data-quality checks. Each returns the offending rows or per-test failure counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.text import city_key
from ridelake.functions.timecols import MICROS_PER_SECOND, seconds_between, utc_day
from ridelake.schemas import RIDE_COLUMNS

SECONDS_PER_DAY = 86_400
LATE_AFTER_HOURS = 48


def key_test_failures(df: DataFrame, model: str, column: str) -> DataFrame:
    """The 'unique' and 'not_null' tests on one column.

    unique counts distinct non-NULL values found on more than one row;
    not_null counts rows where the column is NULL. One grouping pass serves both.
    """
    per_value = df.groupBy(column).agg(F.count("*").alias("_n"))
    totals = per_value.agg(
        F.coalesce(F.sum(F.when(F.col(column).isNotNull() & (F.col("_n") > 1), 1)), F.lit(0))
        .cast("bigint").alias("unique"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("not_null"))
    tests = F.explode(F.array(
        F.struct(F.lit("unique").alias("test"), F.col("unique").alias("failures")),
        F.struct(F.lit("not_null").alias("test"), F.col("not_null").alias("failures"))))
    return (totals.select(tests.alias("t"))
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    "t.test", "t.failures", (F.col("t.failures") == 0).alias("passed")))


def key_checks(rides: DataFrame, passes: DataFrame, mart: DataFrame) -> DataFrame:
    """The six key tests: unique and not-NULL ids of the ride, pass and mart tables."""
    parts = [key_test_failures(rides, "rides_dwh", "ride_id"),
             key_test_failures(passes, "pass_purchases_dwh", "pass_purchase_id"),
             key_test_failures(mart, "rides_datamart", "ride_id")]
    return reduce(DataFrame.unionByName, parts)


def duplicate_ride_ids(rides: DataFrame) -> DataFrame:
    """Non-NULL ride ids found on two or more rows, with their row count."""
    return (rides.where(F.col("ride_id").isNotNull()).groupBy("ride_id")
            .agg(F.count("*").alias("n")).where("n >= 2"))


def null_key_rows(rides: DataFrame) -> DataFrame:
    """Rows without a ride id (an empty string is an id)."""
    return rides.where(F.col("ride_id").isNull()).select(*RIDE_COLUMNS)


def unknown_pass_refs(rides: DataFrame, passes: DataFrame) -> DataFrame:
    """Rides naming a pass id that no pass row has; the report drops their money."""
    known = passes.where(F.col("pass_purchase_id").isNotNull()).select("pass_purchase_id").distinct()
    return (rides.where(F.col("pass_purchase_id").isNotNull())
            .join(known, "pass_purchase_id", "left_anti")
            .select("ride_id", "pass_purchase_id"))


def ride_versions(rides: DataFrame) -> DataFrame:
    """Ride ids with several versions and the names of the fields that disagree.

    A field disagrees when its values differ, or when some versions have it
    NULL and others not. Decided from min, max and NULL counts, which all
    aggregate before the shuffle, instead of collecting the versions.
    """
    others = [c for c in RIDE_COLUMNS if c != "ride_id"]
    aggs = [F.count("*").alias("versions")]
    for c in others:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
                 F.count(c).alias(f"_cnt_{c}")]
    grouped = (rides.where(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(*aggs)
               .where("versions >= 2"))
    flags = [F.when((F.col(f"_min_{c}") != F.col(f"_max_{c}"))
                    | ((F.col(f"_cnt_{c}") > 0) & (F.col(f"_cnt_{c}") < F.col("versions"))),
                    F.lit(c)) for c in others]
    return grouped.select("ride_id", "versions",
                          F.array_compact(F.array(*flags)).alias("differing_columns"))


def pass_price_conflicts(passes: DataFrame) -> DataFrame:
    """Pass ids recorded with more than one purchase time or price."""
    return (passes.where(F.col("pass_purchase_id").isNotNull()).groupBy("pass_purchase_id")
            .agg(F.count("*").alias("versions"),
                 F.min("gross_amount").alias("min_price"),
                 F.max("gross_amount").alias("max_price"),
                 F.count_if(F.col("gross_amount").isNull()).cast("bigint").alias("null_prices"))
            .where("versions >= 2"))


def invalid_durations(rides: DataFrame) -> DataFrame:
    """Rides without start or end, ending before they start, or lasting over a day."""
    start, end = F.col("time_ride_start"), F.col("time_ride_end")
    secs = seconds_between(start, end)
    problem = (F.when(start.isNull(), "no_start").when(end.isNull(), "no_end")
               .when(end < start, "negative").when(secs > SECONDS_PER_DAY, "over_24h"))
    return (rides.select("ride_id", "time_ride_start", problem.alias("problem"),
                         F.when(start.isNotNull() & end.isNotNull(), secs).alias("duration_secs"))
            .where(F.col("problem").isNotNull()))


def coordinate_problem() -> Column:
    """What is wrong with a ride's GPS points: missing, impossible or (0, 0), in this order; NULL if nothing."""
    lats = [F.col("lat_start"), F.col("lat_end")]
    lngs = [F.col("lng_start"), F.col("lng_end")]
    missing = reduce(lambda a, b: a | b, [c.isNull() for c in lats + lngs])
    out_of_range = reduce(lambda a, b: a | b,
                          [(c < -90) | (c > 90) for c in lats] + [(c < -180) | (c > 180) for c in lngs])
    zero = (((F.col("lat_start") == 0) & (F.col("lng_start") == 0))
            | ((F.col("lat_end") == 0) & (F.col("lng_end") == 0)))
    return F.when(missing, "missing").when(out_of_range, "out_of_range").when(zero, "zero_point")


def coordinate_faults(rides: DataFrame) -> DataFrame:
    """Rides with a faulty GPS point, and its problem."""
    return (rides.select("ride_id", "city_name", coordinate_problem().alias("problem"))
            .where(F.col("problem").isNotNull()))


def city_name_variants(rides_raw: DataFrame) -> DataFrame:
    """Raw city spellings with a key that ignores case, outer spaces and Unicode form.

    Counts rows per exact spelling first, so the key function only sees the
    distinct spellings.
    """
    per_name = (rides_raw.where(F.col("city_name").isNotNull()).groupBy("city_name")
                .agg(F.count("*").alias("rides")))
    return per_name.select(F.col("city_name").alias("variant"),
                           city_key(F.col("city_name")).alias("city_key"), "rides")


def repeated_file_loads(tables: dict[str, DataFrame]) -> DataFrame:
    """Source files loaded into a raw table more than once (several load times)."""
    per_load = [df.groupBy("source_file", "loaded_at").agg(F.count("*").alias("_rows"))
                .withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    loads = reduce(DataFrame.unionByName, per_load)
    return (loads.groupBy("table_name", "source_file")
            .agg(F.count("*").alias("loads"), F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"), F.sum("_rows").alias("rows"))
            .where("loads >= 2"))


def late_arrivals(rides_raw: DataFrame) -> DataFrame:
    """Per UTC start day: raw rows, rows loaded over 48 hours late, and the worst delay."""
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("time_ride_start")
    return (rides_raw.where(F.col("time_ride_start").isNotNull())
            .groupBy(utc_day("time_ride_start").alias("ride_day"))
            .agg(F.count("*").alias("rows"),
                 F.count_if(delay_us > LATE_AFTER_HOURS * 3600 * MICROS_PER_SECOND)
                 .cast("bigint").alias("late_rows"),
                 (F.max(delay_us) / F.lit(3600.0 * MICROS_PER_SECOND)).alias("max_delay_hours")))
