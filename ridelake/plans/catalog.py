"""The input tables of a data folder and the derived business tables and mart."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.allocation import build_mart, mart_rows
from ridelake.operators.dedup import distinct_passes, distinct_rides
from ridelake.session import prepare
from ridelake.sources.spec import LoadSpec
from ridelake.sources.tables import read_passes_raw, read_parquet, read_rides_raw

# The report city used when a job is run without naming one: the largest market.
REPORT_CITY = "Velmora"


class RideTables:
    """Tables of one data folder (``<name>.parquet`` each), read with fixed schemas.

    Derived tables (de-duplicated rides and passes, the mart) are lazy
    DataFrames; nothing runs until a job acts on them.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare(spark)
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def rides_raw(self) -> DataFrame:
        return read_rides_raw(self.spark, self.path("rides_raw"))

    def passes_raw(self) -> DataFrame:
        return read_passes_raw(self.spark, self.path("pass_purchases_raw"))

    def rides(self) -> DataFrame:
        return distinct_rides(self.rides_raw())

    def passes(self) -> DataFrame:
        return distinct_passes(self.passes_raw())

    def mart_rows(self) -> DataFrame:
        return mart_rows(self.rides(), self.passes())

    def mart(self) -> DataFrame:
        return build_mart(self.rides(), self.passes())

    def landing_listing(self) -> DataFrame:
        return read_parquet(self.spark, self.path("landing_files"))

    def landing_lines(self) -> DataFrame:
        return read_parquet(self.spark, self.path("landing_lines"))

    def load_sources(self) -> DataFrame:
        return read_parquet(self.spark, self.path("load_sources"))

    @cached_property
    def load_spec(self) -> LoadSpec:
        return LoadSpec.from_tables(self.load_sources(), read_parquet(self.spark, self.path("load_params")))
