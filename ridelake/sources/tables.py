"""Reading the raw tables and writing day-partitioned business and mart tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.timecols import utc_day
from ridelake.schemas import PARTITION_DAY, PASSES_RAW_SCHEMA, RIDES_RAW_SCHEMA
from ridelake.session import checkpoint_root


# Days with more rows are stored by several tasks.
ROWS_PER_TASK = 2_000_000


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_parquet(spark: SparkSession, paths: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """Read one or more Parquet paths, with an explicit schema when given."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def read_rides_raw(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return read_parquet(spark, paths, RIDES_RAW_SCHEMA)


def read_passes_raw(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return read_parquet(spark, paths, PASSES_RAW_SCHEMA)


def _with_day(df: DataFrame, day_of: str | Column) -> DataFrame:
    day = utc_day(day_of) if isinstance(day_of, str) else day_of
    return df.withColumn(PARTITION_DAY, day)


def write_partitioned(df: DataFrame, path: str, column: str, full_refresh: bool = False) -> None:
    """Write ``df`` partitioned by its date ``column``, replacing only the days it holds.

    ``full_refresh`` replaces the whole table instead. Rows are rebalanced by
    the column first: adaptive execution splits a large day over several
    files and packs small days together.
    """
    mode = "static" if full_refresh else "dynamic"
    (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy(column).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, column: str) -> DataFrame:
    """Read a table written by :func:`write_partitioned`, columns in ``schema`` order."""
    others = [f for f in schema.fields if f.name != column]
    part = [f for f in schema.fields if f.name == column]
    return spark.read.schema(T.StructType(others + part)).parquet(path).select(*schema.fieldNames())


def write_by_day(df: DataFrame, path: str, day_of: str | Column, full_refresh: bool = False) -> None:
    """Write ``df`` partitioned by the UTC day of ``day_of`` (a NULL day is its own partition).

    By default only the days present in ``df`` are replaced and every other
    day is kept (dynamic partition overwrite), so a rerun after a failure is
    safe and an empty input changes nothing. ``full_refresh`` replaces the
    whole table.
    """
    write_partitioned(_with_day(df, day_of), path, PARTITION_DAY, full_refresh)


def write_distinct_by_day(df: DataFrame, path: str, day_of: str, full_refresh: bool = False,
                          rows_per_task: int = ROWS_PER_TASK) -> None:
    """:func:`write_by_day` for the distinct rows of ``df`` (NULLs equal), which are moved only once.

    They go straight to the tasks that store their day. A large day has several, and a row's
    fields decide which, so that copies meet.
    """
    dated = _with_day(df, day_of)
    tasks = dated.groupBy(F.col(PARTITION_DAY).alias("_day")).agg(F.ceil(F.count("*") / rows_per_task).alias("_tasks"))
    rows = (dated.join(F.broadcast(tasks), F.col(PARTITION_DAY).eqNullSafe(F.col("_day")))
            .select(*dated.columns, F.pmod(F.xxhash64(*df.columns), "_tasks").alias("_task")))
    mode = "static" if full_refresh else "dynamic"
    (rows.repartition(PARTITION_DAY, "_task").distinct().drop("_task").write.mode("overwrite")
     .option("partitionOverwriteMode", mode).partitionBy(PARTITION_DAY).parquet(path))


def _row_prints(columns: list[str]) -> dict[str, Column]:
    """A short stand-in for a whole row: two hashes, 128 bits in all. Hashes pass over NULLs, so these are marked."""
    fields = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return {"_print_a": F.xxhash64(F.lit(1), *fields), "_print_b": F.xxhash64(F.lit(2), *fields)}


def append_missing_by_day(spark: SparkSession, path: str, schema: T.StructType, new: DataFrame, day_of: str) -> list[dt.date | None]:
    """Add those rows of ``new`` that the table at ``path`` lacks, each once, and return all days of ``new``.

    Stored rows stay where they are: of the days concerned, only hashes of them are compared. A day gets
    further files with each call. If a call stops half-way, the next one with the same ``new`` adds the rest.
    """
    days = days_in(new, utc_day(day_of))
    prints = _row_prints(schema.fieldNames())
    stored = on_days(read_by_day(spark, path, schema, keep_day=True), days).select(*[p.alias(name) for name, p in prints.items()])
    missing = new.distinct().withColumns(prints).join(stored, list(prints), "left_anti").drop(*prints)
    _with_day(missing, day_of).hint("rebalance", PARTITION_DAY).write.mode("append").partitionBy(PARTITION_DAY).parquet(path)
    return days


def read_by_day(spark: SparkSession, path: str, schema: T.StructType, keep_day: bool = False) -> DataFrame:
    """Read a table written by :func:`write_by_day`, without its helper day column."""
    full = T.StructType(schema.fields + [T.StructField(PARTITION_DAY, T.DateType())])
    df = spark.read.schema(full).parquet(path)
    return df if keep_day else df.drop(PARTITION_DAY)


def days_in(df: DataFrame, day: str | Column = PARTITION_DAY) -> list[dt.date | None]:
    """The distinct days of ``df``: few, whatever the number of its rows."""
    return [r[0] for r in df.select(day).distinct().collect()]


def on_days(df: DataFrame, days: list[dt.date | None], column: str = PARTITION_DAY) -> DataFrame:
    """Rows of a day-partitioned table on ``days`` (NULL included if listed); the other days are not read."""
    known = [d for d in days if d is not None]
    day = F.col(column)
    return df.where((day.isin(known) | day.isNull()) if None in days else day.isin(known))


def upsert_by_key(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Old rows whose key the new batch does not have, plus every new row.

    A NULL key never matches, so old rows without a key stay; a key repeated
    in the batch keeps all its new versions.
    """
    new_keys = new.where(F.col(key).isNotNull()).select(key).distinct()
    return old.join(new_keys, key, "left_anti").unionByName(new.select(*old.columns))


def upsert_table(spark: SparkSession, path: str, schema: T.StructType, new: DataFrame, key: str, day_of: str) -> None:
    """Merge ``new`` into the day-partitioned table at ``path`` by ``key``, in place.

    Only days with new or replaced rows are read whole and rewritten. Replaced
    rows are found by reading the key column alone. A day that the merge
    leaves without rows is overwritten with nothing. If the job stops half-way, run it again
    with the same ``new``; only its rows without a key may then be stored twice.
    """
    checkpoint_root(spark)
    stored = read_by_day(spark, path, schema, keep_day=True)
    replaced = days_in(stored.select(key, PARTITION_DAY).join(new.select(key).distinct(), key, "left_semi"))
    days = list({*replaced, *days_in(new, utc_day(day_of))})
    # Computed before the write replaces what it is computed from.
    merged = _with_day(upsert_by_key(on_days(stored, days).drop(PARTITION_DAY), new, key), day_of).checkpoint()
    write_partitioned(merged, path, PARTITION_DAY)
    for day in set(replaced) - set(days_in(merged)):
        folder = f"{path}/{PARTITION_DAY}={'__HIVE_DEFAULT_PARTITION__' if day is None else day}"
        merged.drop(PARTITION_DAY).limit(0).write.mode("overwrite").parquet(folder)
