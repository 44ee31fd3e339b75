"""Ride-level mart: day, hour, duration, fare and each pass's price spread over its rides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.money import pass_share
from ridelake.functions.timecols import utc_day, utc_hour, whole_minutes
from ridelake.operators.cities import with_name_key
from ridelake.operators.dedup import latest_ride_versions
from ridelake.operators.skew import HOT_KEY_ROWS, MAX_HOT_KEYS, hot_keys, salted_join
from ridelake.schemas import MART_COLUMNS, SHARE

KEY = "pass_purchase_id"


def rides_per_pass_and_day(rides: DataFrame, day: str) -> DataFrame:
    """Rides with an id per non-NULL pass id and ``day`` column: :func:`rides_per_pass` in parts that can be kept up to date."""
    return rides.where(F.col(KEY).isNotNull()).groupBy(KEY, day).agg(F.count("ride_id").alias("rides"))


def rides_per_pass(rides: DataFrame) -> DataFrame:
    """Rides with an id per non-NULL pass id, over all days, cities and types.

    This is the divisor of the price allocation. Two versions of one ride
    count twice; a pass whose rides all lack an id gets 0.
    """
    return (rides.where(F.col(KEY).isNotNull())
            .groupBy(KEY).agg(F.count("ride_id").alias("rides_per_pass")))


def pass_shares(rides: DataFrame, passes: DataFrame,
                counts: DataFrame | None = None) -> DataFrame:
    """(pass id, share, rides_per_pass): one row per pass row that some ride uses."""
    counts = rides_per_pass(rides) if counts is None else counts
    return (passes.where(F.col(KEY).isNotNull())
            .select(KEY, F.col("gross_amount").alias("pass_amount"))
            .join(counts, KEY, "inner")
            .select(KEY, pass_share(F.col("pass_amount"), F.col("rides_per_pass")).alias("amount_pass"),
                    "rides_per_pass"))


def ride_features(rides: DataFrame) -> DataFrame:
    """Per ride: day and hour of the start, whole minutes ridden and the fare."""
    return rides.select(
        "ride_id",
        utc_day("time_ride_start").alias("ride_day"),
        utc_hour("time_ride_start").alias("ride_hour"),
        "vehicle_type", "city_name",
        whole_minutes("time_ride_start", "time_ride_end").alias("ride_mins"),
        F.col("gross_amount").alias("amount_ride"),
        KEY,
    )


def mart_rows(rides: DataFrame, passes: DataFrame, counts: DataFrame | None = None,
              hot_threshold: int = HOT_KEY_ROWS, max_hot: int = MAX_HOT_KEYS) -> DataFrame:
    """Mart rows of ``rides``, keeping ``pass_purchase_id`` for reconciliation.

    One row per ride and per pass row with its pass id (a pass recorded with two
    prices doubles its rides); a ride whose pass has no pass row gets one row
    with a NULL share, and a ride without a pass gets share 0.

    ``counts`` has the divisor of every pass over all history (as from
    :func:`rides_per_pass`, its default). With it, ``rides`` may be some days only.

    Rides without a pass skip the join: their NULL key would otherwise pile up
    in one shuffle partition. Passes used by very many rides are salted.
    """
    counts = rides_per_pass(rides) if counts is None else counts
    shares = pass_shares(rides, passes, counts).drop("rides_per_pass")
    feats = ride_features(rides)
    no_pass = feats.where(F.col(KEY).isNull()).withColumn("amount_pass", F.lit(0).cast(SHARE))
    with_pass = feats.where(F.col(KEY).isNotNull())
    hot = hot_keys(counts, KEY, "rides_per_pass", hot_threshold, max_hot)
    joined = salted_join(with_pass, shares, KEY, hot, "left")
    cols = MART_COLUMNS + [KEY]
    return no_pass.select(*cols).unionByName(joined.select(*cols))


def build_mart(rides: DataFrame, passes: DataFrame, **kwargs) -> DataFrame:
    """The ride mart: the eight published columns of :func:`mart_rows`."""
    return mart_rows(rides, passes, **kwargs).select(*MART_COLUMNS)


def unified_rides(rides_raw: DataFrame) -> DataFrame:
    """The latest version of every ride id, with one spelling for each city and vehicle type."""
    rides = with_name_key(with_name_key(latest_ride_versions(rides_raw), "city_name", "city"), "vehicle_type", "kind")
    return rides.withColumns({"city_name": F.col("city"), "vehicle_type": F.replace("kind", F.lit("-"), F.lit(""))})


def latest_prices(passes_raw: DataFrame) -> DataFrame:
    """Each pass id with its price as loaded last."""
    return (passes_raw.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(F.max(F.struct("loaded_at", "gross_amount")).alias("last")).select(KEY, "last.gross_amount"))


def keyed_mart(rides_raw: DataFrame, passes_raw: DataFrame) -> DataFrame:
    """The mart with one row per ride id: latest ride versions, each pass's latest price, unified names."""
    return build_mart(unified_rides(rides_raw), latest_prices(passes_raw))


def days_to_refresh(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Mart days whose rows change when ``new_rows`` join ``history``.

    A new ride changes its own day, and through the pass divisor every day of
    any ride sharing its pass, however old. Day is the UTC start date; a NULL
    start gives a NULL day.
    """
    new_days = new_rows.select(utc_day("time_ride_start").alias("ride_day"))
    touched = new_rows.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    shared_days = (history.join(touched, KEY, "left_semi")
                   .select(utc_day("time_ride_start").alias("ride_day")))
    return new_days.unionByName(shared_days).distinct()
