"""The stored tables of one deployment and the jobs that load, build and refresh them.

Layout under a root folder: ``loads`` (landing files, with a log of them),
``business/rides_dwh`` and ``business/pass_purchases_dwh`` (de-duplicated,
partitioned by day), ``business/pass_days`` (rides of each pass per day, from which a
refresh takes the divisors of pass prices) and ``mart/rides_datamart`` (partitioned by ride_day).
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.timecols import instant, utc_day
from ridelake.operators import quality
from ridelake.operators.allocation import KEY, build_mart, mart_rows, rides_per_pass_and_day
from ridelake.operators.dedup import distinct_passes
from ridelake.schemas import (MART_COLUMNS, MART_SCHEMA, PARTITION_DAY, PASS_DAYS_SCHEMA, PASS_SCHEMA,
                              PASSES_RAW_SCHEMA, RIDE_COLUMNS, RIDE_SCHEMA, RIDES_RAW_SCHEMA)
from ridelake.session import checkpoint_root
from ridelake.sources.file_loads import FileLoads
from ridelake.sources.loader import STATUS_OK, run_load
from ridelake.sources.spec import LoadSpec
from ridelake.sources.tables import (append_missing_by_day, days_in, on_days, path_exists, read_by_day, read_parquet,
                                     read_partitioned, write_by_day, write_distinct_by_day, write_partitioned)

log = logging.getLogger(__name__)

RIDES_RAW, PASSES_RAW = "rides_raw", "pass_purchases_raw"


class RefreshError(RuntimeError):
    """A build step failed; the tables keep their previous days."""


class Warehouse:
    """Paths and readers of the stored tables under ``root``.

    ``raw_seed`` optionally names existing raw tables (Parquet paths) that
    the raw layer starts from.
    """

    def __init__(self, spark: SparkSession, root: str, raw_seed: dict[str, list[str]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_seed = raw_seed or {}

    def raw_path(self, table: str) -> str:
        """Folder for raw rows that other tools append."""
        return f"{self.root}/raw/{table}"

    def stream_raw_path(self, table: str) -> str:
        """Folder that streaming ingestion writes to, one ``batch=<id>`` folder per micro-batch."""
        return f"{self.root}/raw_stream/{table}"

    @property
    def loads(self) -> FileLoads:
        """Loaded landing files, with the log of them."""
        return FileLoads(self.spark, f"{self.root}/loads")

    @property
    def rides_dwh_path(self) -> str:
        return f"{self.root}/business/rides_dwh"

    @property
    def passes_dwh_path(self) -> str:
        return f"{self.root}/business/pass_purchases_dwh"

    @property
    def pass_days_path(self) -> str:
        return f"{self.root}/business/pass_days"

    @property
    def mart_path(self) -> str:
        return f"{self.root}/mart/rides_datamart"

    def _raw(self, table: str, schema) -> DataFrame:
        """Seed tables, loaded files and streamed batches of one raw table, as one DataFrame.

        Once a load has replaced the table, rows that came before it no longer count.
        """
        loaded, replaced_at = self.loads.current(table)
        paths = [p for p in self.raw_seed.get(table, []) + [self.raw_path(table)]
                 if path_exists(self.spark, p)]
        parts = [read_parquet(self.spark, paths, schema)] if paths else []
        if path_exists(self.spark, self.stream_raw_path(table)):
            parts.append(self.spark.read.parquet(self.stream_raw_path(table)).select(*schema.fieldNames()))
        if replaced_at is not None:
            parts = [part.where(F.col("loaded_at") > instant(replaced_at)) for part in parts]
        if loaded:
            parts.append(read_parquet(self.spark, loaded, schema))
        if not parts:
            return self.spark.createDataFrame([], schema)
        df = parts[0].select(*schema.fieldNames())
        for extra in parts[1:]:
            df = df.unionByName(extra)
        return df

    def rides_raw(self) -> DataFrame:
        return self._raw(RIDES_RAW, RIDES_RAW_SCHEMA)

    def passes_raw(self) -> DataFrame:
        return self._raw(PASSES_RAW, PASSES_RAW_SCHEMA)

    def compact_raw(self) -> None:
        """Store the loaded files of each raw table in few large files, however many loads there were."""
        self.loads.compact(RIDES_RAW, RIDES_RAW_SCHEMA)
        self.loads.compact(PASSES_RAW, PASSES_RAW_SCHEMA)

    def rides_dwh(self) -> DataFrame:
        return read_by_day(self.spark, self.rides_dwh_path, RIDE_SCHEMA)

    def passes_dwh(self) -> DataFrame:
        return read_by_day(self.spark, self.passes_dwh_path, PASS_SCHEMA)

    def mart(self) -> DataFrame:
        return read_partitioned(self.spark, self.mart_path, MART_SCHEMA, "ride_day")


def build_rides_dwh(wh: Warehouse, full_refresh: bool = False) -> None:
    """De-duplicate the raw rides and store them by UTC start day."""
    write_distinct_by_day(wh.rides_raw().select(*RIDE_COLUMNS), wh.rides_dwh_path, "time_ride_start", full_refresh)


def build_passes_dwh(wh: Warehouse, full_refresh: bool = False) -> None:
    """De-duplicate the raw pass purchases and store them by UTC purchase day."""
    write_by_day(distinct_passes(wh.passes_raw()), wh.passes_dwh_path, "time_purchase", full_refresh)


def build_mart_table(wh: Warehouse, full_refresh: bool = False) -> None:
    """Build the mart from the stored ride and pass tables (read after they are written)."""
    _write_pass_days(wh, None)
    write_partitioned(build_mart(wh.rides_dwh(), wh.passes_dwh(), counts=_pass_counts(wh)),
                      wh.mart_path, "ride_day", full_refresh)


def _write_pass_days(wh: Warehouse, days: list[dt.date | None] | None) -> None:
    """Count the stored rides of each pass on ``days``, or on all days."""
    rides = read_by_day(wh.spark, wh.rides_dwh_path, RIDE_SCHEMA, keep_day=True)
    counts = rides_per_pass_and_day(rides if days is None else on_days(rides, days), PARTITION_DAY)
    write_partitioned(counts, wh.pass_days_path, PARTITION_DAY, full_refresh=days is None)


def _pass_counts(wh: Warehouse) -> DataFrame:
    """Rides per pass over all days."""
    return (read_by_day(wh.spark, wh.pass_days_path, PASS_DAYS_SCHEMA).groupBy(KEY)
            .agg(F.sum("rides").alias("rides_per_pass")))


def build_models(wh: Warehouse, full_refresh: bool = False) -> DataFrame:
    """Build ride and pass tables, then the mart, then run the key checks.

    Raises :class:`RefreshError` when a step fails. Returns the key checks.
    """
    try:
        build_rides_dwh(wh, full_refresh)
        build_passes_dwh(wh, full_refresh)
        build_mart_table(wh, full_refresh)
    except Exception as exc:
        raise RefreshError(f"model build failed: {exc}") from exc
    checks = quality.key_checks(wh.rides_dwh(), wh.passes_dwh(), wh.mart()).checkpoint()
    for row in checks.where("NOT passed").collect():
        log.warning("key test %s.%s %s failed on %d value(s)", row["model"], row["column_name"],
                    row["test"], row["failures"])
    return checks


@dataclass
class RefreshResult:
    status: int
    report: DataFrame
    checks: DataFrame | None


def refresh(wh: Warehouse, lines: DataFrame, listing: DataFrame, spec: LoadSpec,
            loaded_at: dt.datetime | None = None, full_refresh: bool = False) -> RefreshResult:
    """The whole job: load landing files, then rebuild the models only if the load fully succeeded.

    Status 1 (a feed has no file) loads nothing; status 2 (some file
    rejected) keeps the good files in raw but rebuilds nothing.
    """
    load = run_load(lines, listing, spec, wh.loads, loaded_at)
    if load.status != STATUS_OK:
        log.warning("load ended with status %d; models not rebuilt", load.status)
        return RefreshResult(load.status, load.report, None)
    return RefreshResult(load.status, load.report, build_models(wh, full_refresh))


def refresh_days(wh: Warehouse, new_rides: DataFrame, new_passes: DataFrame) -> None:
    """Fold newly loaded raw rows into the stored tables, reading and writing only the days they change.

    The ride and pass tables get the new rows that they lack (raw only grows, so this
    equals a rebuild), in files of their own until the next build. Mart days are
    rebuilt for the new rides' days and for every day of any ride on a pass
    that gained a ride or a purchase row, since the divisor rewrites the past.
    These days and the divisors come from the stored ride counts per pass and
    day. A batch that stopped half-way can be folded in again.
    """
    checkpoint_root(wh.spark)
    rides_new = new_rides.select(*RIDE_SCHEMA.fieldNames())
    passes_new = new_passes.select(*PASS_SCHEMA.fieldNames())
    new_days = append_missing_by_day(wh.spark, wh.rides_dwh_path, RIDE_SCHEMA, rides_new, "time_ride_start")
    append_missing_by_day(wh.spark, wh.passes_dwh_path, PASS_SCHEMA, passes_new, "time_purchase")
    _write_pass_days(wh, new_days)
    touched = rides_new.select(KEY).unionByName(passes_new.select(KEY)).distinct()
    pass_days = read_by_day(wh.spark, wh.pass_days_path, PASS_DAYS_SCHEMA, keep_day=True)
    days = list({*new_days, *days_in(pass_days.join(touched, KEY, "left_semi"))})
    rides = on_days(read_by_day(wh.spark, wh.rides_dwh_path, RIDE_SCHEMA, keep_day=True), days).drop(PARTITION_DAY)
    rows = mart_rows(rides, wh.passes_dwh(), counts=_pass_counts(wh))
    write_partitioned(rows.select(*MART_COLUMNS), wh.mart_path, "ride_day")


def new_rows_since(raw: DataFrame, since: dt.datetime) -> DataFrame:
    """Raw rows loaded at or after ``since``: the batch an incremental refresh folds in."""
    return raw.where(F.col("loaded_at") >= instant(since))

