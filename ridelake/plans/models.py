"""Model-building jobs over a data folder: write the stored tables and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.allocation import keyed_mart
from ridelake.operators.quality import key_test_failures
from ridelake.plans.catalog import RideTables
from ridelake.plans.sql_tables import WITH_MART, WITH_RIDES, WITH_RIDES_PASSES, name_key_sql
from ridelake.plans.warehouse import (PASSES_RAW, RIDES_RAW, RefreshError, Warehouse, build_mart_table, build_passes_dwh,
                                      build_rides_dwh as write_rides_dwh)
from ridelake.schemas import MART_SCHEMA
from ridelake.session import run_folder
from ridelake.sources.tables import read_partitioned, write_partitioned


def warehouse_for(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    """A fresh deployment whose raw layer starts from the folder's raw tables."""
    t = RideTables(spark, data_dir)
    return Warehouse(spark, run_folder(spark, name),
                     {RIDES_RAW: [t.path(RIDES_RAW)], PASSES_RAW: [t.path(PASSES_RAW)]})


def build_rides_dwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated ride table, stored by UTC start day, as read back."""
    wh = warehouse_for(spark, data_dir, "rides-dwh")
    write_rides_dwh(wh)
    return wh.rides_dwh()


def build_pass_purchases_dwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated pass table, stored by UTC purchase day, as read back."""
    wh = warehouse_for(spark, data_dir, "passes-dwh")
    build_passes_dwh(wh)
    return wh.passes_dwh()


def build_rides_datamart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ride mart built from the stored ride and pass tables, as read back."""
    wh = warehouse_for(spark, data_dir, "mart")
    write_rides_dwh(wh)
    build_passes_dwh(wh)
    build_mart_table(wh)
    return wh.mart()


def keyed_rides_datamart(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mart whose ride ids are unique and never NULL, as read back; raw rides without an id are set aside."""
    t = RideTables(spark, data_dir)
    root = run_folder(spark, "keyed-mart")
    t.rides_raw().where("ride_id is null").write.parquet(f"{root}/rides_without_id")
    write_partitioned(keyed_mart(t.rides_raw(), t.passes_raw()), f"{root}/mart", "ride_day")
    mart = read_partitioned(spark, f"{root}/mart", MART_SCHEMA, "ride_day")
    failed = key_test_failures(mart, "keyed_rides_datamart", "ride_id").where("not passed").collect()
    if failed:
        raise RefreshError(f"key tests failed: {failed}")
    return mart


# What each build stores, stated in SQL over the raw tables (see sql_tables).
RIDES_DWH_SQL = WITH_RIDES + "SELECT * FROM r"

PASS_PURCHASES_DWH_SQL = WITH_RIDES_PASSES + "SELECT * FROM p"

RIDES_DATAMART_SQL = WITH_MART + "SELECT * FROM m"

KEYED_RIDES_DATAMART_SQL = """
WITH l AS (
  SELECT * FROM rides_raw WHERE ride_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY loaded_at DESC, gross_amount DESC NULLS LAST,
    time_ride_end DESC NULLS LAST, source_file, vehicle_id NULLS FIRST, vehicle_type NULLS FIRST, time_ride_start NULLS FIRST,
    lng_start NULLS FIRST, lat_start NULLS FIRST, lat_end NULLS FIRST, lng_end NULLS FIRST, pass_purchase_id NULLS FIRST,
    city_name NULLS FIRST) = 1),
n AS (SELECT pass_purchase_id, count(*) AS n FROM l GROUP BY ALL),
p AS (
  SELECT pass_purchase_id, gross_amount FROM pass_purchases_raw
  QUALIFY row_number() OVER (PARTITION BY pass_purchase_id ORDER BY loaded_at DESC, gross_amount DESC NULLS LAST) = 1)
SELECT ride_id, CAST(timezone('UTC', time_ride_start) AS DATE) AS ride_day,
       CAST(hour(timezone('UTC', time_ride_start)) AS BIGINT) AS ride_hour,
       replace(""" + name_key_sql("vehicle_type") + """, '-', '') AS vehicle_type, """ + name_key_sql("city_name") + """ AS city_name,
       CAST(trunc((epoch_us(time_ride_end) - epoch_us(time_ride_start)) / 60000000.0) AS BIGINT) AS ride_mins,
       l.gross_amount AS amount_ride,
       CASE WHEN l.pass_purchase_id IS NULL THEN 0 ELSE round(CAST(p.gross_amount AS DOUBLE) / n, 9) END AS amount_pass
FROM l LEFT JOIN n USING (pass_purchase_id) LEFT JOIN p USING (pass_purchase_id)"""
