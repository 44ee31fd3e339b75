"""Trips published as open data, in as much detail as leaves no rider alone in a row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.geo import grid_cell
from ridelake.functions.timecols import utc_hour
from ridelake.operators.cities import with_city_key
from ridelake.operators.quality import coordinate_problem
from ridelake.session import checkpoint_root

START, END, HOUR = ["start_cell_lat", "start_cell_lng"], ["end_cell_lat", "end_cell_lng"], ["start_hour"]
# What is told of a trip besides its city and month, from the most detail to the least.
DETAILS = [START + END + HOUR, START + END, START, []]
LEAST_RIDERS = 5


def open_trip_release(rides: DataFrame, least_riders: int = LEAST_RIDERS) -> DataFrame:
    """Counts of trips per city and month, each trip in the most detailed row that ``least_riders`` riders share.

    Trips on one pass are one rider's; a trip without a pass counts as a rider
    of its own. Trips too rare for any row are withheld. Columns that a row's
    ``detail`` (1: the most) leaves out are NULL. ``rides`` has one row per ride id; rides with faulty
    coordinates or without a positive duration are left out.
    """
    checkpoint_root(rides.sparkSession)
    sound = rides.where(F.col("city_name").isNotNull() & (F.col("time_ride_end") > F.col("time_ride_start"))
                        & coordinate_problem().isNull())
    cells = [grid_cell(F.col(c)).alias(name) for c, name in zip(("lat_start", "lng_start", "lat_end", "lng_end"), START + END)]
    place = ["city_key", "month"]
    trips = with_city_key(sound).select(
        "city_key", F.trunc("time_ride_start", "month").alias("month"), *cells, utc_hour("time_ride_start").alias("start_hour"),
        "pass_purchase_id")
    # Trips that agree in every respect are one row from here on.
    left = trips.groupBy(*trips.columns).agg(F.count("*").alias("rides")).checkpoint()
    released = []
    for detail, shown in enumerate(DETAILS, 1):
        riders = F.count_distinct("pass_purchase_id") + F.coalesce(F.sum(F.when(F.col("pass_purchase_id").isNull(), F.col("rides"))), F.lit(0))
        rows = (left.groupBy(*place, *shown).agg(F.sum("rides").alias("rides"), riders.alias("riders"))
                .where(F.col("riders") >= least_riders).drop("riders").checkpoint())
        released.append(rows.select(
            *place, F.lit(detail).cast("bigint").alias("detail"),
            *[F.col(c) if c in shown else F.lit(None).cast("bigint").alias(c) for c in DETAILS[0]], "rides"))
        if shown:
            left = left.join(rows.select(*place, *shown), [*place, *shown], "left_anti").checkpoint()
    return reduce(DataFrame.unionByName, released)
