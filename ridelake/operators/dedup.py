"""Whole-row de-duplication of the raw loads and latest-version selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.schemas import PASS_COLUMNS, RIDE_COLUMNS


def distinct_rides(rides_raw: DataFrame) -> DataFrame:
    """One row per distinct combination of the 12 ride fields (NULLs equal).

    Load columns are dropped first, so a file loaded twice collapses. Two
    versions of a ride id both stay: de-duplication is by whole row, not key.
    The aggregate runs partially before the shuffle, so a group of identical
    copies never reaches one task whole.
    """
    return rides_raw.select(*RIDE_COLUMNS).distinct()


def distinct_passes(passes_raw: DataFrame) -> DataFrame:
    """One row per distinct (pass id, purchase time, price)."""
    return passes_raw.select(*PASS_COLUMNS).distinct()


def latest_ride_versions(rides_raw: DataFrame) -> DataFrame:
    """One current row per non-NULL ride id: the one loaded last.

    Ties on load time go to the greater fare (NULL lowest), then the later end
    (NULL lowest), then the smaller source file. Remaining ties are broken by
    the other fields in table order, so the choice is stable. Each row is turned into a
    sort key that holds all its fields once and whose minimum is the wanted row. This aggregates
    partially before the shuffle, unlike a window over a possibly hot ride id.
    """
    others = [c for c in RIDE_COLUMNS if c not in ("ride_id", "gross_amount", "time_ride_end")]
    order_key = F.struct(
        (-F.unix_micros("loaded_at")).alias("k1"),
        F.col("gross_amount").isNull().alias("k2"),
        (-F.col("gross_amount")).alias("k3"),
        F.col("time_ride_end").isNull().alias("k4"),
        (-F.unix_micros("time_ride_end")).alias("k5"),
        F.col("source_file").alias("k6"),
        # Rows equal on all of the above: the remaining fields decide, NULL first.
        *others,
    )
    fields = {"ride_id": F.col("ride_id"), "gross_amount": -F.col("row.k3"), "time_ride_end": F.timestamp_micros(-F.col("row.k5")),
              "loaded_at": F.timestamp_micros(-F.col("row.k1")), **{c: F.col(f"row.{c}") for c in others}}
    return (rides_raw.where(F.col("ride_id").isNotNull())
            .groupBy("ride_id")
            .agg(F.min(order_key).alias("row"))
            .select(*[fields[c].alias(c) for c in [*RIDE_COLUMNS, "loaded_at"]]))
