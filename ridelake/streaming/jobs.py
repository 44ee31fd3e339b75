"""Streaming jobs over the tables of a data folder, each run to completion in a fresh folder.

Each job processes all rows available now and stops; its checkpoint lets a
later run pick up only what arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.plans.catalog import RideTables
from ridelake.plans.sql_tables import WITH_RIDES
from ridelake.plans.warehouse import PASSES_RAW, RIDES_RAW, Warehouse, build_models
from ridelake.session import run_folder
from ridelake.streaming import landing, rides


def _folder(spark: SparkSession, name: str) -> tuple[str, str]:
    root = run_folder(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_distinct_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    out, ckpt = _folder(spark, "distinct-rides")
    rides.run(rides.distinct_rides_writer(rides.ride_stream(spark, t.path("rides_raw")), out), ckpt)
    return rides.read_sink(spark, out)


def stream_city_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    out, ckpt = _folder(spark, "city-hour-counts")
    rides.run(rides.city_hour_counts_writer(rides.ride_stream(spark, t.path("rides_raw")), out), ckpt)
    return rides.read_changelog(spark, out, rides.CITY_WINDOW)


def stream_rides_per_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    out, ckpt = _folder(spark, "rides-per-pass")
    rides.run(rides.rides_per_pass_writer(rides.ride_stream(spark, t.path("rides_raw")), out), ckpt)
    return rides.read_changelog(spark, out, ["pass_purchase_id"])


def stream_city_revenue_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    out, ckpt = _folder(spark, "city-revenue-sliding")
    rides.run(rides.city_revenue_sliding_writer(rides.ride_stream(spark, t.path("rides_raw")), out), ckpt)
    return rides.read_changelog(spark, out, rides.CITY_WINDOW)


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    out, ckpt = _folder(spark, "vehicle-sessions")
    rides.run(rides.vehicle_slots_writer(rides.ride_stream(spark, t.path("rides_raw")), out), ckpt)
    return rides.read_vehicle_sessions(spark, out)


def stream_late_ride_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    out, ckpt = _folder(spark, "late-ride-alerts")
    rides.run(rides.late_ride_alerts_writer(rides.ride_stream(spark, t.path("rides_raw")), out), ckpt)
    return spark.read.parquet(out)


def ingest_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride files ingested as their lines arrive; returns the rows appended to raw."""
    t = RideTables(spark, data_dir)
    out, ckpt = _folder(spark, "ingest")
    stream = landing.line_stream(spark, t.path("landing_lines"))
    writer = stream.writeStream.foreachBatch(
        landing.ingest_writer(t.load_spec, out, "rides"))
    rides.run(writer, ckpt)
    return landing.read_ingested(spark, out).drop("loaded_at")


def stream_ingest_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files ingested as they arrive, the mart refreshed after each batch."""
    t = RideTables(spark, data_dir)
    root = run_folder(spark, "ingest-refresh")
    wh = Warehouse(spark, f"{root}/warehouse",
                   {RIDES_RAW: [t.path(RIDES_RAW)], PASSES_RAW: [t.path(PASSES_RAW)]})
    build_models(wh)
    stream = landing.line_stream(spark, t.path("landing_lines"))
    writer = stream.writeStream.foreachBatch(landing.ingest_and_refresh_writer(wh, t.load_spec))
    rides.run(writer, f"{root}/checkpoint")
    return wh.mart()


# Final results of the streaming jobs, stated in SQL over the raw tables (see sql_tables).
STREAM_DISTINCT_RIDES_SQL = WITH_RIDES + "SELECT * FROM r"

STREAM_CITY_HOUR_COUNTS_SQL = WITH_RIDES + """
SELECT city_name, time_bucket(INTERVAL 1 HOUR, timezone('UTC', time_ride_start)) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', time_ride_start)) + INTERVAL 1 HOUR AS window_end,
       count(*) AS rides
FROM r WHERE city_name IS NOT NULL AND time_ride_start IS NOT NULL GROUP BY ALL"""

STREAM_RIDES_PER_PASS_SQL = WITH_RIDES + """
SELECT pass_purchase_id, count(ride_id) AS rides_per_pass FROM r
WHERE pass_purchase_id IS NOT NULL GROUP BY pass_purchase_id"""

STREAM_CITY_REVENUE_SLIDING_SQL = WITH_RIDES + """, w AS (
  SELECT city_name, gross_amount,
         time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time_ride_start)) - k * INTERVAL 15 MINUTE
           AS window_start
  FROM r, range(0, 4) t(k)
  WHERE city_name IS NOT NULL AND time_ride_start IS NOT NULL)
SELECT city_name, window_start, count(*) AS rides, CAST(sum(gross_amount) AS DOUBLE) AS revenue
FROM w GROUP BY city_name, window_start"""

STREAM_VEHICLE_SESSIONS_SQL = WITH_RIDES + """, v AS (
  SELECT vehicle_id, time_ride_start AS s FROM r
  WHERE vehicle_id IS NOT NULL AND time_ride_start IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(s) OVER (PARTITION BY vehicle_id ORDER BY s) > s - INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS opens FROM v),
k AS (SELECT *, sum(opens) OVER (PARTITION BY vehicle_id ORDER BY s
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT vehicle_id, min(s) AS session_start, max(s) + INTERVAL 30 MINUTE AS session_end, count(*) AS rides
FROM k GROUP BY vehicle_id, sid"""

STREAM_LATE_RIDE_ALERTS_SQL = """
SELECT ride_id, city_name, time_ride_start, loaded_at,
       (epoch_us(loaded_at) - epoch_us(time_ride_start)) / 3600e6 AS delay_hours
FROM rides_raw
WHERE time_ride_start IS NOT NULL AND epoch_us(loaded_at) - epoch_us(time_ride_start) > 24 * 3600e6"""
