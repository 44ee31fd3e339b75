"""Rows of loaded landing files, and the log that says which loads count.

Every load writes its rows to a folder of its own and then adds its files to the
log, in a single file. Rows count only once they are in the log, so a load that fails
half-way leaves the tables as they were and its files are tried again. A load may also
replace a table: what was loaded before then no longer counts, and stays on disk.

Many small loads make a table slow to read. Compacting copies their rows to one
folder, and a single new line in the log makes readers use it in place of those loads.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.tables import path_exists, read_parquet

LOG_SCHEMA = ("load_id string, loaded_at timestamp, table_name string, file_path string, modified_at timestamp, "
              "rows bigint, replaces boolean, compacts_upto string")


class FileLoads:
    """Loads kept below the folder ``root``. Only one load or compaction may run at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def log(self) -> DataFrame:
        """One row per loaded file: its load, table, time stamp and number of rows.

        A row with ``compacts_upto`` stands for no file, but for a copy of all loads up to that one.
        """
        path = f"{self.root}/log"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(path)

    def new_load(self) -> str:
        """An identifier that sorts after those of earlier loads."""
        return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def write(self, load_id: str, table: str, rows: DataFrame, split_by: str | None = None) -> None:
        """Store ``rows`` as a load. With ``split_by``, each value of that column is a load of its own: ``load_id/column=value``."""
        writer = rows.write.mode("append")
        (writer.partitionBy(split_by) if split_by else writer).parquet(self._folder(load_id, table))

    def commit(self, files: DataFrame) -> None:
        """Make the rows of ``files`` count (columns as in :meth:`log`, ``compacts_upto`` left out), all at once."""
        files.coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def current(self, table: str) -> tuple[list[str], dt.datetime | None]:
        """Folders of the loads of ``table`` that count, and when the table was last replaced."""
        ids, replaced_at = self._current(table)
        return [self._folder(load_id, table) for load_id in ids], replaced_at

    def _current(self, table: str) -> tuple[list[str], dt.datetime | None]:
        log = (self.log().where(F.col("table_name") == table).groupBy("load_id")
               .agg(F.bool_or("replaces").alias("replaces"), F.max("loaded_at").alias("loaded_at"),
                    F.max("compacts_upto").alias("upto"), F.sum("rows").alias("n"))
               .select("load_id", "replaces", F.unix_micros("loaded_at").alias("micros"), "upto", "n")
               .orderBy("load_id").collect())  # one row per load
        loads, copies = [r for r in log if r.upto is None], [r for r in log if r.upto is not None]
        last = max((i for i, load in enumerate(loads) if load.replaces), default=None)
        ids = [load.load_id for load in loads[last or 0:]]
        if copies and ids and ids[0] <= copies[-1].upto:  # not replaced since
            ids = [copies[-1].load_id, *[i for i in ids if i > copies[-1].upto]]
        empty = {load.load_id for load in loads if load.n == 0}  # these need no folder
        ids = [i for i in ids if i not in empty]
        return ids, None if last is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=loads[last].micros)

    def compact(self, table: str, schema) -> None:
        """Copy all rows of ``table`` that count to one folder, and switch readers to it.

        Does nothing if they are in one folder already. If it stops half-way, readers still use the old folders.
        These stay on disk, for readers that have begun with them; afterwards they may be archived.
        """
        ids, _ = self._current(table)
        if len(ids) < 2:
            return
        copy = self.new_load()
        # Large files, without regard to where the rows came from.
        self.write(copy, table, self.read(table, schema).hint("rebalance"))
        self.commit(self.spark.createDataFrame([(copy, None, table, None, None, None, None, max(ids))], LOG_SCHEMA))

    def read(self, table: str, schema) -> DataFrame:
        """The rows of ``table`` that count."""
        folders, _ = self.current(table)
        return read_parquet(self.spark, folders, schema) if folders else self.spark.createDataFrame([], schema)

    def _folder(self, load_id: str, table: str) -> str:
        return f"{self.root}/{table}/{load_id}"
