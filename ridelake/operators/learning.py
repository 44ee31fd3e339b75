"""Forecasts and models: hourly demand, ride duration and fare anomalies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.timecols import instant, iso_weekday
from ridelake.operators.cities import type_key, with_city_key
from ridelake.session import checkpoint_root

MEDIAN_ACCURACY = 10_000


def _slot(mart: DataFrame):
    """The UTC hour slot of a mart row, rebuilt from its day and hour."""
    return F.timestamp_seconds(F.unix_date("ride_day").cast("bigint") * 86400
                               + F.col("ride_hour") * 3600)


def hourly_demand_forecast(mart: DataFrame, forecast_start: dt.datetime, forecast_end: dt.datetime,
                           weeks: int = 4) -> DataFrame:
    """Rides per city for each hour slot in [forecast_start, forecast_end).

    The forecast of a slot is the mean count of the same weekday and hour over
    the ``weeks`` weeks before ``forecast_start``; a seasonal average is less
    noisy than repeating a single week. Cities with rides before the start get
    a row for every slot, zero where history has none.
    """
    rides = mart.where(F.col("ride_day").isNotNull() & F.col("ride_hour").isNotNull()
                       & F.col("ride_id").isNotNull()).select("city_name", _slot(mart).alias("slot"))
    start = instant(forecast_start)
    history = rides.where(F.col("slot") < start)
    window_start = instant(forecast_start - dt.timedelta(weeks=weeks))
    profile = (history.where(F.col("slot") >= window_start)
               .groupBy("city_name", iso_weekday("slot").alias("_wd"), F.hour("slot").alias("_h"))
               .agg((F.count("*") / F.lit(float(weeks))).alias("predicted")))
    cities = history.select("city_name").distinct()
    hours = int((forecast_end - forecast_start).total_seconds() // 3600)
    slots = cities.select("city_name", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("_i")) \
        .select("city_name", (start + F.make_dt_interval(hours=F.col("_i"))).alias("slot_start"))
    keyed = slots.withColumn("_wd", iso_weekday("slot_start")).withColumn("_h", F.hour("slot_start"))
    joined = keyed.join(profile, [keyed["city_name"].eqNullSafe(profile["city_name"]),
                                  keyed["_wd"] == profile["_wd"], keyed["_h"] == profile["_h"]], "left")
    return joined.select(keyed["city_name"], "slot_start",
                         F.coalesce(profile["predicted"], F.lit(0.0)).alias("predicted"))


# Feature sets tried from finest to coarsest; each backs off to the next when a
# group has too few training rides. City and type are compared by their keys,
# so spelling variants ('Velmora ', 'E-Bike') pool with the main spelling.
DURATION_LEVELS = [
    ["city_key", "type_key", "weekday", "ride_hour"],
    ["city_key", "type_key", "ride_hour"],
    ["city_key", "type_key", "weekday"],
    ["city_key", "type_key"],
    ["type_key"],
]


def _duration_rows(mart: DataFrame) -> DataFrame:
    rows = (mart.where(F.col("ride_day").isNotNull() & F.col("ride_mins").between(0, 180))
            .select("ride_id", "ride_day", "city_name", "vehicle_type", "ride_hour",
                    iso_weekday("ride_day").alias("weekday"), "ride_mins"))
    return with_city_key(rows).withColumn("type_key", type_key(F.col("vehicle_type")))


def _level_medians(train: DataFrame, min_rows: int) -> list[DataFrame]:
    """For each feature set, the median ride minutes of its groups with at least ``min_rows`` rides."""
    return [(train.groupBy(*keys)
             .agg(F.percentile_approx("ride_mins", 0.5, MEDIAN_ACCURACY).cast("double").alias(f"level_{i}"),
                  F.count("*").alias("n"))
             .where(F.col("n") >= min_rows).drop("n")) for i, keys in enumerate(DURATION_LEVELS)]


def _with_predictions(train: DataFrame, rows: DataFrame, min_rows: int) -> DataFrame:
    """``rows`` with ``from_0``, ``from_1`` ...: the finest median from that level on, else the overall median."""
    overall = train.agg(F.percentile_approx("ride_mins", 0.5, MEDIAN_ACCURACY).cast("double")).first()[0]
    out = rows
    for keys, medians in zip(DURATION_LEVELS, _level_medians(train, min_rows)):
        of = {k: f"of_{k}" for k in keys}
        same = [F.col(k).eqNullSafe(F.col(of[k])) for k in keys]
        out = out.join(medians.withColumnsRenamed(of), same, "left").drop(*of.values())
    levels = [F.col(f"level_{i}") for i in range(len(DURATION_LEVELS))]
    return out.select(*rows.columns, *[F.coalesce(*levels[i:], F.lit(overall)).alias(f"from_{i}")
                                       for i in range(len(levels))])


def ride_duration_model(mart: DataFrame, test_start: dt.date, validation_weeks: int = 4,
                        min_rows: int = 30) -> DataFrame:
    """Predict ride minutes from city, vehicle type, weekday and hour; score rides from ``test_start``.

    The model is a back-off table of median minutes (medians minimise absolute
    error). Which level to start from is chosen on the last
    ``validation_weeks`` of the training period, then the tables are refitted
    on all training rows. Returns ride_id, ride_mins and predicted_mins.
    """
    checkpoint_root(mart.sparkSession)
    rows = _duration_rows(mart).checkpoint()
    start = F.lit(test_start).cast("date")
    train, test = rows.where(F.col("ride_day") < start), rows.where(F.col("ride_day") >= start)
    val_start = F.lit(test_start - dt.timedelta(weeks=validation_weeks)).cast("date")
    fit, val = train.where(F.col("ride_day") < val_start), train.where(F.col("ride_day") >= val_start)
    errors = _with_predictions(fit, val, min_rows).agg(
        *[F.avg(F.abs(F.col("ride_mins") - F.col(f"from_{i}"))) for i in range(len(DURATION_LEVELS))]).first()
    # Without rides to validate on, the coarsest level is the safe choice.
    best = min(range(len(errors)), key=lambda i: errors[i]) if errors[0] is not None else len(errors) - 1
    return _with_predictions(train, test, min_rows).select(
        "ride_id", "ride_mins", F.col(f"from_{best}").alias("predicted_mins"))
