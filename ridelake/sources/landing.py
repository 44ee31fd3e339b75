"""The landing zone: which files belong to which feed, and whether a load may start."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ridelake.sources.spec import LoadSpec


def matches_source(path, prefix: str, extension: str):
    """The whole relative path starts with the prefix and its last extension is exactly ``.ext``.

    Both tests are case-sensitive, so ``old/rides_x.csv``, ``rides_x.CSV`` and
    ``rides_x.csv.gz`` do not belong to feed ``rides``, while ``rides/x.csv`` does.
    """
    return path.startswith(F.lit(prefix)) & path.endswith(F.lit("." + extension))


def discover_source_files(listing: DataFrame, spec: LoadSpec) -> DataFrame:
    """(source_prefix, file_path, size_bytes) for each feed and matching landing file.

    A file matching two prefixes is listed under both; zero-byte files match
    like any other, since only names are tested.
    """
    spark = listing.sparkSession
    parts = [listing.where(matches_source(F.col("file_path"), s.prefix, spec.file_extension))
             .select(F.lit(s.prefix).alias("source_prefix"), "file_path", "size_bytes")
             for s in spec.sources]
    if not parts:
        return spark.createDataFrame([], "source_prefix string, file_path string, size_bytes bigint")
    return reduce(DataFrame.unionByName, parts)


def source_gate(listing: DataFrame, spec: LoadSpec) -> DataFrame:
    """Per declared feed: matching files, whether it is ready, and whether all are.

    The load may start only when every feed has at least one file (true for
    an empty list of feeds).
    """
    spark = listing.sparkSession
    sources = spark.createDataFrame([(s.prefix,) for s in spec.sources], "source_prefix string")
    counts = discover_source_files(listing, spec).groupBy("source_prefix").agg(F.count("*").alias("n_files"))
    per_source = (sources.join(counts, "source_prefix", "left")
                  .select("source_prefix", F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files")))
    ready = per_source.withColumn("ready", F.col("n_files") > 0)
    all_ready = ready.agg(F.coalesce(F.bool_and("ready"), F.lit(True)).alias("all_ready"))
    # One row on the right: joining on a constant key keeps this an equi-join.
    return (ready.withColumn("_k", F.lit(1))
            .join(F.broadcast(all_ready.withColumn("_k", F.lit(1))), "_k")
            .select("source_prefix", "n_files", "ready", "all_ready"))


def _plain_path(path):
    """A file's URL, as the readers give it, with its escapes (such as %20) undone; a local file's path alone."""
    # url_decode would turn a plus sign into a space.
    return F.url_decode(F.replace(F.regexp_replace(path, "^file:/+", "/"), F.lit("+"), F.lit("%2B")))


def _qualified(spark: SparkSession, root: str) -> str:
    """``root`` with the scheme and host of its file system, written like :func:`_plain_path`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return re.sub("^file:/+", "/", full).rstrip("/") + "/"


def relative_path(spark: SparkSession, root: str):
    """Turns a file's URL into its path below ``root``."""
    base = _qualified(spark, root)
    return lambda path: F.substring(_plain_path(path), len(base) + 1, 1 << 20)


def with_line_numbers(spark: SparkSession, root: str, text: DataFrame) -> DataFrame:
    """file_path (relative to ``root``), line_no (from 1) and line, from ``text`` as :func:`text_lines` selects it.

    Files are read in parallel splits; a line's number is its position within its split plus
    the lines of the earlier splits of the same file.
    """
    raw = text.withColumn("_seq", F.monotonically_increasing_id())
    in_block = Window.partitionBy("_path", "_block").orderBy("_seq")
    numbered = raw.withColumn("_pos", F.row_number().over(in_block))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (numbered.groupBy("_path", "_block").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    return (numbered.join(blocks, ["_path", "_block"])
            .select(relative_path(spark, root)(F.col("_path")).alias("file_path"),
                    (F.col("_before") + F.col("_pos")).cast("bigint").alias("line_no"),
                    F.col("value").alias("line")))


def text_lines(reader: DataFrameReader | DataStreamReader, root: str) -> DataFrame:
    """All lines below ``root`` with the file and split that each comes from."""
    return (reader.option("recursiveFileLookup", "true").text(root)
            .select("value", F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_block_start").alias("_block")))


def read_landing_folder(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """List a landing folder and read its lines, as the two tables the loader takes.

    Returns ``(listing, lines)``: listing has file_path (relative to ``root``,
    '/'-separated), size_bytes and modified_at; lines has file_path, line_no
    (1-based) and line.
    """
    relative = relative_path(spark, root)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    listing = files.select(relative(F.col("_metadata.file_path")).alias("file_path"), F.col("length").alias("size_bytes"),
                           F.col("modificationTime").alias("modified_at"))
    return listing.unionByName(_empty_files(spark, files.inputFiles(), relative, listing)), with_line_numbers(
        spark, root, text_lines(spark.read, root))


def _empty_files(spark: SparkSession, urls: list[str], relative: Callable[[Column], Column], listing: DataFrame) -> DataFrame:
    """Those of ``urls`` that ``listing`` lacks: Spark's sources pass over files without content."""
    known = spark.createDataFrame([(url,) for url in urls], "url string").withColumn("file_path", relative(F.col("url")))
    jvm, rows = spark._jvm, []
    for r in known.join(listing, "file_path", "left_anti").collect():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(r.url))
        status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
        rows.append((r.file_path, status.getLen(), status.getModificationTime()))
    return spark.createDataFrame(rows, "file_path string, size_bytes long, ms long").select(
        "file_path", "size_bytes", F.timestamp_millis("ms").alias("modified_at"))
