"""Landing files ingested as they arrive, optionally refreshing the mart after each batch.

The stream reads CSV files from a landing folder, or a table of their lines
(file_path, line_no, line). A file's lines arrive in one micro-batch, so a file with a bad
line can be rejected whole. Files belong to a feed by their names, so those that come
after the stream has started count too. Each batch's good rows are written under
``batch=<id>`` of the raw stream folder: a batch replayed after a failure
replaces its own output instead of appending twice, and the checkpoint
records which input has been processed, so no file is lost or repeated
across restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.timecols import instant
from ridelake.plans.warehouse import Warehouse, refresh_days
from ridelake.session import checkpoint_root
from ridelake.streaming.rides import watched_folder
from ridelake.sources.csv_lines import parse_lines
from ridelake.sources.landing import matches_source, text_lines, with_line_numbers
from ridelake.sources.spec import LoadSpec

LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def file_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files that arrive below the folder ``root``, oldest files first.

    Move files in once they are complete. Pass ``root`` to the writers below, which number the lines.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return text_lines(reader, root)


def line_stream(spark: SparkSession, path: str) -> DataFrame:
    """Landing lines arriving as Parquet files under ``path``.

    All files present are one micro-batch, since the lines of a landing file may be spread over several.
    """
    reader = spark.readStream.schema(LINES_SCHEMA)
    return reader.parquet(*watched_folder(spark, reader, path))


def good_file_rows(batch: DataFrame, spec: LoadSpec, prefix: str,
                   loaded_at: dt.datetime) -> DataFrame:
    """Parsed rows of the batch's files of feed ``prefix`` that have no bad line.

    Columns: source_file, line_no, the declared columns, loaded_at. Lines are parsed once, before any row is
    asked for: the rows are stored, and the names of the rejected files are sent to the tasks that have them.
    """
    source = spec.source(prefix)
    checkpoint_root(batch.sparkSession)
    parsed = parse_lines(batch.where(matches_source(F.col("file_path"), prefix, spec.file_extension)), spec, source).checkpoint()
    rejected = parsed.where(~F.col("line_ok")).select("file_path").distinct()
    return (parsed.join(F.broadcast(rejected), "file_path", "left_anti")
            .select(F.col("file_path").alias("source_file"), "line_no", *source.names,
                    instant(loaded_at).alias("loaded_at")))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _lines(batch: DataFrame, root: str | None) -> DataFrame:
    return batch if root is None else with_line_numbers(batch.sparkSession, root, batch)


def ingest_writer(spec: LoadSpec, raw_folder: str, prefix: str = "rides", root: str | None = None):
    """foreachBatch handler appending each batch's good files of one feed under ``batch=<id>``.

    ``root`` is the landing folder when the stream comes from :func:`file_stream`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = good_file_rows(_lines(batch, root), spec, prefix, _now())
        rows.write.mode("overwrite").parquet(f"{raw_folder}/batch={batch_id}")
    return write


def read_ingested(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Rows appended by :func:`ingest_writer`, without the batch column."""
    df = spark.read.parquet(raw_folder)
    return df.drop("batch")


def ingest_and_refresh_writer(wh: Warehouse, spec: LoadSpec, feeds: dict[str, str] | None = None,
                              root: str | None = None):
    """foreachBatch handler: append each feed's good files to raw, then refresh the changed days.

    ``feeds`` maps a feed prefix to its raw table name (default: from ``spec``); ``root`` is the
    landing folder when the stream comes from :func:`file_stream`.
    """
    feeds = feeds or {s.prefix: s.table for s in spec.sources}

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = _lines(batch, root).persist()
        stamp = _now()
        new = {}
        for prefix, table in feeds.items():
            folder = f"{wh.stream_raw_path(table)}/batch={batch_id}"
            good_file_rows(batch, spec, prefix, stamp).write.mode("overwrite").parquet(folder)
            new[table] = wh.spark.read.parquet(folder)
        batch.unpersist()
        refresh_days(wh, new["rides_raw"], new["pass_purchases_raw"])
    return write
