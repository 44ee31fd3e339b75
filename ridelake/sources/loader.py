"""Loading feed files into the raw tables, file by file, with a report per file."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.timecols import instant
from ridelake.session import checkpoint_root
from ridelake.sources.csv_lines import parse_source_lines
from ridelake.sources.csv_records import parse_source_files
from ridelake.sources.file_loads import FileLoads
from ridelake.sources.landing import discover_source_files, source_gate
from ridelake.sources.spec import LoadSpec

# How a load treats the rows a raw table has already.
APPEND, REPLACE = "WRITE_APPEND", "WRITE_TRUNCATE"
STATUS_OK, STATUS_NOT_READY, STATUS_FILE_ERRORS = 0, 1, 2


def bad_line_files(parsed: dict[str, DataFrame], spec: LoadSpec, count_all: bool = False) -> DataFrame:
    """Files with at least one bad line, per feed: file_path, table_name, bad_lines, first_bad_line.

    With ``count_all``, there is a column ``lines`` too, and the files without a bad line come
    as well, with NULL in the other two.
    """
    bad = ~F.col("line_ok")
    counts = [F.nullif(F.count_if(bad), F.lit(0)).alias("bad_lines"), F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line")]
    lines = [F.count("*").alias("lines")] if count_all else []
    parts = [(df if count_all else df.where(bad)).groupBy("file_path").agg(*counts, *lines)
             .withColumns({"table_name": F.lit(spec.source(prefix).table), "source_prefix": F.lit(prefix)})
             .select("file_path", "table_name", "bad_lines", "first_bad_line", "source_prefix", *["lines"] * count_all)
             for prefix, df in parsed.items()]
    return reduce(DataFrame.unionByName, parts)


def parse_all(lines: DataFrame, listing: DataFrame, spec: LoadSpec) -> dict[str, DataFrame]:
    return {s.prefix: parse_source_lines(lines, listing, spec, s.prefix) for s in spec.sources}


def quarantine_bad_files(lines: DataFrame, listing: DataFrame, spec: LoadSpec) -> DataFrame:
    """Feed files that must be rejected whole because a line cannot load."""
    if not spec.sources:
        return listing.sparkSession.createDataFrame(
            [], "file_path string, table_name string, bad_lines bigint, first_bad_line bigint")
    return bad_line_files(parse_all(lines, listing, spec), spec).drop("source_prefix")


def schema_drift_files(lines: DataFrame, listing: DataFrame, spec: LoadSpec) -> DataFrame:
    """Feed files whose header differs from the declared column names (columns bind by position)."""
    spark = listing.sparkSession
    expected = spark.createDataFrame(
        [(s.prefix, spec.field_delimiter.join(s.names)) for s in spec.sources],
        "source_prefix string, expected string")
    files = discover_source_files(listing, spec).select("source_prefix", "file_path")
    header = F.regexp_replace(F.regexp_replace(F.col("line"), "^\\ufeff", ""), r"\r\z", "")
    first = lines.where(F.col("line_no") == 1).select("file_path", header.alias("header"))
    return (files.join(first, "file_path").join(F.broadcast(expected), "source_prefix")
            .where(F.col("header") != F.col("expected"))
            .select("source_prefix", "file_path", "header"))


def _rejection() -> Column:
    """Why a file is rejected; NULL for a file without bad lines."""
    return F.when(F.col("bad_lines").isNotNull(), F.format_string(
        "rejected: %d line(s) cannot be loaded, first at line %d", F.col("bad_lines"), F.col("first_bad_line")))


def load_report(lines: DataFrame, listing: DataFrame, spec: LoadSpec) -> DataFrame:
    """What a first load would report per (feed, matching file): status, file, table, message.

    Empty when a feed has no file (the load does not start). A file with any
    bad line is an 'error' with a message; every other file, zero-byte ones
    included, is 'ok'.
    """
    spark = listing.sparkSession
    if not spec.sources:
        return spark.createDataFrame([], "status string, file string, table string, message string")
    gate = source_gate(listing, spec).select("source_prefix", "all_ready")
    bad = bad_line_files(parse_all(lines, listing, spec), spec)
    tables = spark.createDataFrame([(s.prefix, s.table) for s in spec.sources],
                                   "source_prefix string, table string")
    files = (discover_source_files(listing, spec).join(F.broadcast(gate), "source_prefix")
             .where("all_ready").join(F.broadcast(tables), "source_prefix"))
    joined = files.join(bad.select("source_prefix", "file_path", "bad_lines", "first_bad_line"),
                        ["source_prefix", "file_path"], "left")
    return joined.select(F.when(F.col("bad_lines").isNotNull(), "error").otherwise("ok").alias("status"),
                         F.col("file_path").alias("file"), "table", _rejection().alias("message"))


def consumed_files(report: DataFrame, clean: bool) -> DataFrame:
    """Files a run with clean-up removes from the landing zone: those that loaded."""
    files = report.where(F.col("status") == "ok").select(F.col("file").alias("file_path")).distinct()
    return files if clean else files.where(F.lit(False))


def report_json(report: DataFrame) -> DataFrame:
    """Each report entry as one compact JSON object, NULL written as null."""
    obj = F.to_json(F.struct("status", "file", "table", "message"), {"ignoreNullFields": "false"})
    return report.select("file", obj.alias("report_json"))


@dataclass
class LoadResult:
    """``report`` has one row per (feed, matching file): status, file, table, message and rows_added."""

    status: int
    report: DataFrame


def good_rows(parsed: DataFrame, bad: DataFrame, prefix: str, loaded_at: dt.datetime) -> DataFrame:
    """Rows of the files of ``prefix`` without bad lines, stamped with source file and load time.

    They stay in the tasks that have them; only the names of the rejected files are sent there.
    """
    rejected = bad.where(F.col("source_prefix") == prefix).select("file_path")
    cols = [c for c in parsed.columns if c not in ("file_path", "line_no", "line_ok")]
    return (parsed.join(F.broadcast(rejected), "file_path", "left_anti")
            .select(*cols, F.col("file_path").alias("source_file"),
                    instant(loaded_at).alias("loaded_at")))


def _matching_files(listing: DataFrame, spec: LoadSpec, loads: FileLoads, replaces: bool) -> DataFrame:
    """Each feed's files with ``skipped``: whether an earlier load has this version of the file."""
    tables = listing.sparkSession.createDataFrame([(s.prefix, s.table) for s in spec.sources],
                                                  "source_prefix string, table_name string")
    versions = (loads.log().groupBy("table_name", "file_path")
                .agg(F.max("modified_at").alias("loaded_version")))
    known = F.coalesce(F.col("loaded_version") >= F.col("modified_at"), F.lit(False))
    return (discover_source_files(listing, spec).join(tables, "source_prefix")
            .join(listing.select("file_path", "modified_at"), "file_path")
            .join(versions, ["table_name", "file_path"], "left")
            .select("source_prefix", "table_name", "file_path", "size_bytes", "modified_at",
                    (known & F.lit(not replaces)).alias("skipped")))


def run_load(lines: DataFrame | str, listing: DataFrame, spec: LoadSpec, loads: FileLoads,
             loaded_at: dt.datetime | None = None) -> LoadResult:
    """Load the landing files into their raw tables and report each file.

    ``lines`` holds their lines, in UTF-8 and with one record each. Files that are
    encoded otherwise or have line breaks within quotes are loaded by the path of the landing folder instead.

    Status 1 and nothing written when a feed has no file. Otherwise files with a bad line
    are rejected whole and the others are loaded. With WRITE_APPEND, files that an
    earlier load has are skipped unless they were modified since. With WRITE_TRUNCATE, all
    files are loaded and replace the tables they belong to; a table without a good file stays.
    Status 0 when no file was rejected, else 2. Files are not deleted:
    :func:`consumed_files` lists those that may be.
    """
    if spec.write_disposition not in (APPEND, REPLACE):
        raise ValueError(f"unsupported write disposition {spec.write_disposition!r}")
    spark = listing.sparkSession
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    gate = source_gate(listing, spec).collect()
    if not spec.sources or not all(r["all_ready"] for r in gate):
        empty = spark.createDataFrame(
            [], "status string, file string, table string, message string, rows_added bigint")
        return LoadResult(STATUS_NOT_READY if spec.sources else STATUS_OK, empty)
    checkpoint_root(spark)
    replaces = spec.write_disposition == REPLACE
    files = _matching_files(listing, spec, loads, replaces).checkpoint()
    pending = files.where("not skipped")
    of_source = {s.prefix: pending.where(F.col("source_prefix") == s.prefix) for s in spec.sources}
    if isinstance(lines, str):
        parsed = {prefix: parse_source_files(lines, files, spec, prefix) for prefix, files in of_source.items()}
    else:
        parsed = {prefix: parse_source_lines(lines, files, spec, prefix).checkpoint() for prefix, files in of_source.items()}
    counted = bad_line_files(parsed, spec, count_all=True).checkpoint()
    bad = counted.where("bad_lines IS NOT NULL")
    load_id = loads.new_load()
    for s in spec.sources:
        loads.write(load_id, s.table, good_rows(parsed[s.prefix], bad, s.prefix, loaded_at))
    key = ["source_prefix", "file_path"]
    status = F.when(F.col("skipped"), "skipped").when(F.col("bad_lines").isNotNull(), "error").otherwise("ok")
    outcome = (files.join(counted.drop("table_name"), key, "left")
               .withColumn("status", status)
               .withColumn("rows_added", F.when(F.col("status") == "ok", F.coalesce("lines", F.lit(0))).otherwise(0))
               .checkpoint())
    loads.commit(outcome.where("status = 'ok'").select(
        F.lit(load_id).alias("load_id"), instant(loaded_at).alias("loaded_at"), "table_name", "file_path",
        "modified_at", F.col("rows_added").alias("rows"), F.lit(replaces).alias("replaces")))
    report = outcome.select("status", F.col("file_path").alias("file"), F.col("table_name").alias("table"),
                            _rejection().alias("message"), F.col("rows_added").cast("bigint").alias("rows_added"))
    errors = report.where("status = 'error'").limit(1).count()
    return LoadResult(STATUS_FILE_ERRORS if errors else STATUS_OK, report)
