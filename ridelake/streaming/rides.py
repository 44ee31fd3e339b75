"""Continuous ride metrics over the raw ride loads.

Every job reads raw ride rows as a stream, ignores a row repeating the 12
ride fields of an earlier one and never drops late rows (there is no
watermark: a ride loaded weeks late still counts). Progress and state live
in the checkpoint folder, so a stopped job resumes where it left off with
the same final result. State is kept on the executors' disks (RocksDB), and of
rows seen before only a fingerprint, so memory stays flat as history grows.

Aggregates are emitted as changes and written per micro-batch under ``batch=<id>``;
a replayed batch overwrites its own folder. Now and then all changes so far are
summed up in a snapshot, so readers need only the latest one and the batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ridelake.functions.timecols import MICROS_PER_SECOND
from ridelake.schemas import RIDE_COLUMNS, RIDE_SCHEMA, RIDES_RAW_SCHEMA

LATE_ALERT_HOURS = 24
# Batches between two snapshots of a table of changes.
SNAPSHOT_BATCHES = 20
# Starts further apart than this belong to different usage sessions.
SESSION_GAP_SECONDS = 30 * 60


def watched_folder(spark: SparkSession, reader, path: str) -> tuple[str]:
    """A file stream watches a folder: a table that is a single file is watched through its folder."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(location):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader.option("pathGlobFilter", name)
        return (folder,)
    return (path,)


def ride_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw ride rows arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(RIDES_RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(*watched_folder(spark, reader, path))


def distinct_ride_rows(stream: DataFrame) -> DataFrame:
    """Each distinct 12-field ride row once, the first time it arrives.

    Rows are compared by a 128-bit fingerprint. It includes which fields are
    NULL, since Spark's hashes pass over them.
    """
    fields = [*RIDE_COLUMNS, *[F.col(c).isNull() for c in RIDE_COLUMNS]]
    prints = {"_print_a": F.xxhash64(F.lit(1), *fields), "_print_b": F.xxhash64(F.lit(2), *fields)}
    return stream.select(*RIDE_COLUMNS).withColumns(prints).dropDuplicates(list(prints)).drop(*prints)


def run(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
        processing_time: str | None = None):
    """Start a stream with its checkpoint; with ``available_now`` process what is there and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _last_snapshot(spark: SparkSession, path: str, before: int | None = None) -> int:
    """The last batch that a complete snapshot of the changes at ``path`` covers; -1 without any."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/snapshots/upto=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    batches = [int(status.getPath().getParent().getName().partition("=")[2]) for status in found or []]
    return max((b for b in batches if before is None or b < before), default=-1)


def changelog_writer(path: str, keys: list[str], snapshot_batches: int = SNAPSHOT_BATCHES):
    """foreachBatch sink keeping every batch's changed rows, with a snapshot of all keys every ``snapshot_batches``.

    A replayed batch writes its own rows and snapshot again, from the same earlier ones.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/changes/batch={batch_id}")
        if (batch_id + 1) % snapshot_batches == 0:
            (_current(batch.sparkSession, path, keys, batch_id)
             .write.mode("overwrite").parquet(f"{path}/snapshots/upto={batch_id}"))
    return write


def _current(spark: SparkSession, path: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """Each key's latest row, of all batches or those up to ``upto``."""
    covered = _last_snapshot(spark, path, upto)
    snapshot = spark.read.parquet(f"{path}/snapshots/upto={covered}").withColumn("batch", F.lit(covered)) if covered >= 0 else None
    reader = spark.read.schema(snapshot.schema) if snapshot else spark.read
    # Batches are folders: those that the snapshot covers are not read.
    rows = reader.parquet(f"{path}/changes").where(F.col("batch") > covered)
    if upto is not None:
        rows = rows.where(F.col("batch") <= upto)
    if snapshot:
        rows = rows.unionByName(snapshot)
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
            .select(*keys, "_v.*"))


def read_changelog(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current rows of a table written by :func:`changelog_writer`: per key, the row of the latest batch."""
    return _current(spark, path, keys)


# --- the jobs: each builds its streaming query and returns the writer ---------

CITY_WINDOW = ["city_name", "window_start"]
VEHICLE_SLOT = ["vehicle_id", "slot"]


def distinct_rides_writer(stream: DataFrame, sink: str) -> DataStreamWriter:
    """Append each new distinct ride row to the Parquet table at ``sink``."""
    return (distinct_ride_rows(stream).writeStream.format("parquet").option("path", sink)
            .outputMode("append"))


def city_hour_counts_writer(stream: DataFrame, sink: str) -> DataStreamWriter:
    """Distinct rides per city and UTC start hour, kept current as rows arrive."""
    counts = (distinct_ride_rows(stream)
              .where(F.col("city_name").isNotNull() & F.col("time_ride_start").isNotNull())
              .groupBy("city_name", F.window("time_ride_start", "1 hour").alias("w"))
              .agg(F.count("*").alias("rides"))
              .select("city_name", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "rides"))
    return counts.writeStream.outputMode("update").foreachBatch(changelog_writer(sink, CITY_WINDOW))


def rides_per_pass_writer(stream: DataFrame, sink: str) -> DataStreamWriter:
    """Each pass's count of distinct rides with an id, upserted as it changes."""
    counts = (distinct_ride_rows(stream).where(F.col("pass_purchase_id").isNotNull())
              .groupBy("pass_purchase_id").agg(F.count("ride_id").alias("rides_per_pass")))
    return counts.writeStream.outputMode("update").foreachBatch(changelog_writer(sink, ["pass_purchase_id"]))


def city_revenue_sliding_writer(stream: DataFrame, sink: str) -> DataStreamWriter:
    """Rides and fares per city over one-hour windows sliding every fifteen minutes."""
    sums = (distinct_ride_rows(stream)
            .where(F.col("city_name").isNotNull() & F.col("time_ride_start").isNotNull())
            .groupBy("city_name", F.window("time_ride_start", "1 hour", "15 minutes").alias("w"))
            .agg(F.count("*").alias("rides"), F.sum("gross_amount").cast("double").alias("revenue"))
            .select("city_name", F.col("w.start").alias("window_start"), "rides", "revenue"))
    return sums.writeStream.outputMode("update").foreachBatch(changelog_writer(sink, CITY_WINDOW))


def vehicle_slots_writer(stream: DataFrame, sink: str) -> DataStreamWriter:
    """Each vehicle's rides by half-hour slots, from which :func:`read_vehicle_sessions` makes sessions.

    Starts within a slot always share a session, so a slot needs only its
    first and last start. A vehicle has few slots however many rides it has.
    """
    slots = (distinct_ride_rows(stream)
             .where(F.col("vehicle_id").isNotNull() & F.col("time_ride_start").isNotNull())
             .groupBy("vehicle_id", F.floor(F.unix_micros("time_ride_start") / (SESSION_GAP_SECONDS * MICROS_PER_SECOND)).alias("slot"))
             .agg(F.min("time_ride_start").alias("first_start"), F.max("time_ride_start").alias("last_start"),
                  F.count("*").alias("rides")))
    return slots.writeStream.outputMode("update").foreachBatch(changelog_writer(sink, VEHICLE_SLOT))


def read_vehicle_sessions(spark: SparkSession, sink: str) -> DataFrame:
    """Usage sessions per vehicle: starts less than half an hour apart share a session, which ends half an hour after the last."""
    gap = F.make_dt_interval(secs=F.lit(SESSION_GAP_SECONDS))
    by_slot = Window.partitionBy("vehicle_id").orderBy("slot")
    opens = F.coalesce(F.col("first_start") >= F.lag("last_start").over(by_slot) + gap, F.lit(True))
    return (read_changelog(spark, sink, VEHICLE_SLOT).withColumn("opens", opens.cast("int"))
            .withColumn("session", F.sum("opens").over(by_slot)).groupBy("vehicle_id", "session")
            .agg(F.min("first_start").alias("session_start"), (F.max("last_start") + gap).alias("session_end"),
                 F.sum("rides").alias("rides"))
            .drop("session"))


def late_ride_alerts_writer(stream: DataFrame, sink: str, hours: int = LATE_ALERT_HOURS) -> DataStreamWriter:
    """An alert row for every raw ride row loaded more than ``hours`` after it started."""
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("time_ride_start")
    alerts = (stream.where(F.col("time_ride_start").isNotNull()
                           & (delay_us > F.lit(hours * 3600 * MICROS_PER_SECOND)))
              .select("ride_id", "city_name", "time_ride_start", "loaded_at",
                      (delay_us / F.lit(3600.0 * MICROS_PER_SECOND)).alias("delay_hours")))
    return alerts.writeStream.format("parquet").option("path", sink).outputMode("append")


def read_sink(spark: SparkSession, sink: str, schema=RIDE_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).parquet(sink)
