"""Data-quality jobs over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import quality
from ridelake.plans.catalog import RideTables
from ridelake.plans.sql_tables import WITH_MART, WITH_RIDES, WITH_RIDES_PASSES


def key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six key tests on the ride, pass and mart tables."""
    t = RideTables(spark, data_dir)
    return quality.key_checks(t.rides(), t.passes(), t.mart())


def duplicate_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_ride_ids(RideTables(spark, data_dir).rides())


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_key_rows(RideTables(spark, data_dir).rides())


def unknown_pass_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    return quality.unknown_pass_refs(t.rides(), t.passes())


def ride_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ride_versions(RideTables(spark, data_dir).rides())


def pass_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.pass_price_conflicts(RideTables(spark, data_dir).passes())


def invalid_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_durations(RideTables(spark, data_dir).rides())


def coordinate_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.coordinate_faults(RideTables(spark, data_dir).rides())


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.city_name_variants(RideTables(spark, data_dir).rides_raw())


def repeated_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    return quality.repeated_file_loads({"rides_raw": t.rides_raw(), "pass_purchases_raw": t.passes_raw()})


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(RideTables(spark, data_dir).rides_raw())


# What each check returns, stated in SQL over the raw tables (see sql_tables).
KEY_CHECKS_SQL = WITH_MART + """, t AS (
  SELECT 'rides_dwh' AS model, 'ride_id' AS column_name, ride_id AS v FROM r
  UNION ALL SELECT 'pass_purchases_dwh', 'pass_purchase_id', pass_purchase_id FROM p
  UNION ALL SELECT 'rides_datamart', 'ride_id', ride_id FROM m),
c AS (SELECT model, column_name, v, count(*) AS k FROM t GROUP BY model, column_name, v),
f AS (
  SELECT model, column_name, 'unique' AS test, count(*) FILTER (WHERE v IS NOT NULL AND k > 1) AS failures
  FROM c GROUP BY model, column_name
  UNION ALL
  SELECT model, column_name, 'not_null', coalesce(sum(k) FILTER (WHERE v IS NULL), 0)
  FROM c GROUP BY model, column_name)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM f"""

DUPLICATE_RIDE_IDS_SQL = WITH_RIDES + """
SELECT ride_id, count(*) AS n FROM r WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) >= 2"""

NULL_KEY_ROWS_SQL = WITH_RIDES + "SELECT * FROM r WHERE ride_id IS NULL"

UNKNOWN_PASS_REFS_SQL = WITH_RIDES_PASSES + """
SELECT ride_id, pass_purchase_id FROM r
WHERE pass_purchase_id IS NOT NULL
  AND pass_purchase_id NOT IN (SELECT pass_purchase_id FROM p WHERE pass_purchase_id IS NOT NULL)"""

PASS_PRICE_CONFLICTS_SQL = WITH_RIDES_PASSES + """
SELECT pass_purchase_id, count(*) AS versions, min(gross_amount) AS min_price,
       max(gross_amount) AS max_price, count(*) FILTER (WHERE gross_amount IS NULL) AS null_prices
FROM p WHERE pass_purchase_id IS NOT NULL GROUP BY pass_purchase_id HAVING count(*) >= 2"""

INVALID_DURATIONS_SQL = WITH_RIDES + """
SELECT ride_id, time_ride_start,
       CASE WHEN time_ride_start IS NULL THEN 'no_start' WHEN time_ride_end IS NULL THEN 'no_end'
            WHEN time_ride_end < time_ride_start THEN 'negative' ELSE 'over_24h' END AS problem,
       (epoch_us(time_ride_end) - epoch_us(time_ride_start)) / 1e6 AS duration_secs
FROM r
WHERE time_ride_start IS NULL OR time_ride_end IS NULL OR time_ride_end < time_ride_start
   OR (epoch_us(time_ride_end) - epoch_us(time_ride_start)) / 1e6 > 86400"""

COORDINATE_FAULTS_SQL = WITH_RIDES + """
SELECT ride_id, city_name, problem FROM (
  SELECT ride_id, city_name,
    CASE WHEN lat_start IS NULL OR lng_start IS NULL OR lat_end IS NULL OR lng_end IS NULL THEN 'missing'
         WHEN lat_start NOT BETWEEN -90 AND 90 OR lat_end NOT BETWEEN -90 AND 90
           OR lng_start NOT BETWEEN -180 AND 180 OR lng_end NOT BETWEEN -180 AND 180 THEN 'out_of_range'
         WHEN (lat_start = 0 AND lng_start = 0) OR (lat_end = 0 AND lng_end = 0) THEN 'zero_point'
    END AS problem
  FROM r) WHERE problem IS NOT NULL"""

REPEATED_FILE_LOADS_SQL = """
WITH t AS (
  SELECT 'rides_raw' AS table_name, source_file, loaded_at FROM rides_raw
  UNION ALL SELECT 'pass_purchases_raw', source_file, loaded_at FROM pass_purchases_raw)
SELECT table_name, source_file, count(DISTINCT loaded_at) AS loads, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, count(*) AS rows
FROM t GROUP BY table_name, source_file HAVING count(DISTINCT loaded_at) >= 2"""

LATE_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', time_ride_start) AS DATE) AS ride_day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(time_ride_start) > 172800000000)
         AS late_rows,
       max(epoch_us(loaded_at) - epoch_us(time_ride_start)) / 3600e6 AS max_delay_hours
FROM rides_raw WHERE time_ride_start IS NOT NULL
GROUP BY CAST(timezone('UTC', time_ride_start) AS DATE)"""
