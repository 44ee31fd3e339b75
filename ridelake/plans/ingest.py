"""Landing-zone jobs over the tables of a data folder: discovery, parsing, loading and refresh."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.allocation import days_to_refresh as refresh_days_of
from ridelake.plans.catalog import RideTables
from ridelake.plans.warehouse import RIDES_RAW, PASSES_RAW, Warehouse, build_models, new_rows_since, refresh
from ridelake.session import run_folder
from ridelake.sources import landing, loader, spec as specs
from ridelake.sources.csv_lines import parse_source_lines

# Load time that splits the ride history into what was stored before an
# incremental run and the batch the run folds in.
INCREMENT_START = dt.datetime(2024, 6, 1)


def discover_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    return landing.discover_source_files(t.landing_listing(), t.load_spec)


def source_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    return landing.source_gate(t.landing_listing(), t.load_spec)


def validate_load_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    return specs.validate_load_spec(RideTables(spark, data_dir).load_sources())


def parse_ride_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    return parse_source_lines(t.landing_lines(), t.landing_listing(), t.load_spec, "rides")


def parse_pass_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    return parse_source_lines(t.landing_lines(), t.landing_listing(), t.load_spec, "pass_purchases")


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    return loader.quarantine_bad_files(t.landing_lines(), t.landing_listing(), t.load_spec)


def schema_drift_files(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    return loader.schema_drift_files(t.landing_lines(), t.landing_listing(), t.load_spec)


def _warehouse(spark: SparkSession, t: RideTables, name: str) -> Warehouse:
    return Warehouse(spark, run_folder(spark, name),
                     {RIDES_RAW: [t.path(RIDES_RAW)], PASSES_RAW: [t.path(PASSES_RAW)]})


def load_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files into a fresh raw layer and return the per-file report."""
    t = RideTables(spark, data_dir)
    wh = _warehouse(spark, t, "load")
    return loader.run_load(t.landing_lines(), t.landing_listing(), t.load_spec, wh.loads).report.drop("rows_added")


def load_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files twice over and return both reports: the second run adds no row again."""
    t = RideTables(spark, data_dir)
    wh = _warehouse(spark, t, "load-pending")
    spec = replace(t.load_spec, write_disposition=loader.APPEND)
    reports = [loader.run_load(t.landing_lines(), t.landing_listing(), spec, wh.loads).report
               .select(F.lit(run).cast("bigint").alias("run"), "file", "table", "status", "rows_added") for run in (1, 2)]
    return reports[0].unionByName(reports[1])


def replace_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the raw tables from the landing files, and count the rows that each source file has in them."""
    t = RideTables(spark, data_dir)
    wh = _warehouse(spark, t, "replace-raw")
    loader.run_load(t.landing_lines(), t.landing_listing(), replace(t.load_spec, write_disposition=loader.REPLACE), wh.loads)
    counts = [raw.groupBy("source_file").agg(F.count("*").alias("rows"))
              .select(F.lit(name).alias("table_name"), "source_file", "rows")
              for name, raw in ((RIDES_RAW, wh.rides_raw()), (PASSES_RAW, wh.passes_raw()))]
    return counts[0].unionByName(counts[1])


def consumed_files(spark: SparkSession, data_dir: str, clean: bool = True) -> DataFrame:
    """Files a load with clean-up would remove from the landing zone."""
    t = RideTables(spark, data_dir)
    report = loader.load_report(t.landing_lines(), t.landing_listing(), t.load_spec)
    return loader.consumed_files(report, clean)


def load_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    return loader.report_json(loader.load_report(t.landing_lines(), t.landing_listing(), t.load_spec))


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job on a fresh deployment and return the mart as stored afterwards.

    The deployment starts from the folder's raw tables with models built from
    them; the landing files are then loaded and the models rebuilt only when
    every file loaded.
    """
    t = RideTables(spark, data_dir)
    wh = _warehouse(spark, t, "refresh")
    build_models(wh)
    refresh(wh, t.landing_lines(), t.landing_listing(), t.load_spec)
    return wh.mart()


def days_to_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart days an incremental run must rebuild for the rides loaded since the last run."""
    raw = RideTables(spark, data_dir).rides_raw()
    return refresh_days_of(raw, new_rows_since(raw, INCREMENT_START))



# What each job returns, stated in SQL over the landing and load-request tables.
_MATCHES_SQL = """
  SELECT s.source_prefix, f.file_path, f.size_bytes
  FROM load_sources s JOIN landing_files f
    ON starts_with(f.file_path, s.source_prefix)
   AND ends_with(f.file_path, '.' || (SELECT param_value FROM load_params
                                     WHERE param_name = 'file_extension'))"""

DISCOVER_SOURCE_FILES_SQL = _MATCHES_SQL

SOURCE_GATE_SQL = "WITH mf AS (" + _MATCHES_SQL + """),
g AS (
  SELECT s.source_prefix, count(mf.file_path) AS n_files
  FROM load_sources s LEFT JOIN mf ON mf.source_prefix = s.source_prefix GROUP BY s.source_prefix)
SELECT source_prefix, n_files, n_files > 0 AS ready,
       (SELECT coalesce(bool_and(n_files > 0), true) FROM g) AS all_ready
FROM g"""

VALIDATE_LOAD_SPEC_SQL = """
WITH c AS (
  SELECT source_prefix, CAST(generate_subscripts(table_columns, 1) AS BIGINT) AS position,
         unnest(table_columns) AS col
  FROM load_sources),
x AS (
  SELECT source_prefix, position, col.name AS column_name,
         upper(coalesce(col.type, 'STRING')) AS column_type,
         upper(coalesce(col.mode, 'NULLABLE')) AS column_mode
  FROM c)
SELECT *, column_name IS NOT NULL AND column_name <> ''
          AND count(*) OVER (PARTITION BY source_prefix, column_name) = 1
          AND column_type IN ('STRING', 'BYTES', 'INTEGER', 'INT64', 'FLOAT', 'FLOAT64', 'NUMERIC',
                              'BIGNUMERIC', 'BOOLEAN', 'BOOL', 'TIMESTAMP', 'DATE', 'TIME', 'DATETIME')
          AND column_mode IN ('NULLABLE', 'REQUIRED', 'REPEATED') AS valid
FROM x"""

SCHEMA_DRIFT_FILES_SQL = "WITH mf AS (" + _MATCHES_SQL + """),
e AS (
  SELECT source_prefix, array_to_string(list_transform(table_columns, lambda c: c.name), ',') AS expected
  FROM load_sources),
h AS (
  SELECT file_path,
         regexp_replace(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                        '\\r$', '') AS header
  FROM landing_lines WHERE line_no = 1)
SELECT mf.source_prefix, mf.file_path, h.header
FROM mf JOIN h ON h.file_path = mf.file_path JOIN e ON e.source_prefix = mf.source_prefix
WHERE h.header <> e.expected"""

DAYS_TO_REFRESH_SQL = """
WITH nw AS (SELECT * FROM rides_raw WHERE loaded_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00')
SELECT CAST(timezone('UTC', time_ride_start) AS DATE) AS ride_day FROM nw
UNION
SELECT CAST(timezone('UTC', time_ride_start) AS DATE) FROM rides_raw
WHERE pass_purchase_id IN (SELECT pass_purchase_id FROM nw WHERE pass_purchase_id IS NOT NULL)"""
