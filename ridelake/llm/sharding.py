"""Random order for a corpus of any size: scatter into buckets, then shuffle each bucket in memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.session import run_folder

# Bytes of records that one bucket holds on average, so that a task can shuffle it in memory.
BUCKET_BYTES = 32 << 20


def shard_of(key: str | Column, shards: int, seed: int = 0) -> Column:
    """The shard of a key among ``shards``; with one more shard, a key stays or moves into the new one.

    Shard ``i`` takes a key from the shards before it with a chance of 1 in
    ``i + 1``, drawn from a hash of the key, so all shards get equal shares.
    Null keys share one shard.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.array_max(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)),
                                lambda i: F.pmod(F.xxhash64(F.lit(seed), i, key), i + 1) == 0))


def _record_bytes(docs: DataFrame) -> Column:
    """Bytes of a record: the length of its texts, and 8 for every column."""
    texts = [F.coalesce(F.octet_length(f"`{n}`"), F.lit(0)) for n, kind in docs.dtypes if kind in ("string", "binary")]
    return sum(texts, F.lit(8 * len(docs.columns))).cast("long")


def shuffle_into_shards(docs: DataFrame, shards: int, key: str = "doc_id", seed: int = 0,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` in random order: their columns, ``shard`` and ``slot``, the place within the shard from 0.

    The first pass draws a hash for every record and stores the records; the
    second places them with :func:`shuffle_buckets`. A shard has as many buckets as its bytes need, so
    more data means more buckets, not larger ones.

    The key and the number of shards alone decide a record's shard (see
    :func:`shard_of`). Within a shard, records that repeat a key or a whole
    row are spread like any others. Columns of ``docs`` named ``shard`` or
    ``slot`` are replaced. Null values and empty tables need no care.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")
    path = run_folder(spark, "scattered-records")
    row = F.monotonically_increasing_id()
    docs.select(record, shard_of(F.col(f"`{key}`"), shards, seed).alias("shard"), _record_bytes(docs).alias("bytes"),
                row.alias("row"), F.xxhash64(F.lit(seed), F.col(f"`{key}`"), row).alias("draw")).write.parquet(path)
    scattered = spark.read.parquet(path)
    total = scattered.agg(F.sum("bytes")).first()[0] or 0
    return shuffle_buckets(scattered, -(-total // (shards * bucket_bytes)) or 1, seed)


def shuffle_buckets(scattered: DataFrame, buckets: int, seed: int = 0) -> DataFrame:
    """The fields of ``record``, with ``shard`` and ``slot``, after a shuffle within each of a shard's ``buckets``.

    ``scattered`` has ``record``, ``shard``, a random ``draw`` that names the bucket, and ``row``, which is unique.
    Each bucket is shuffled with Fisher-Yates (Spark's ``shuffle``) and numbered behind the shard's earlier buckets. It is
    sorted first, so a task that runs again after a lost executor gives every record the same slot.
    """
    scattered = scattered.select("record", "shard", "draw", "row", F.pmod("draw", F.lit(buckets)).alias("bucket"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = scattered.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"))
    return (scattered.repartition("shard", "bucket").join(ahead, ["shard", "bucket"])
            .sortWithinPartitions("shard", "bucket", "draw", "row")
            .groupBy("shard", "bucket", "ahead").agg(F.shuffle(F.collect_list("record"), seed).alias("records"))
            .select("shard", "ahead", F.posexplode("records").alias("place", "record"))
            .select("record.*", "shard", (F.col("ahead") + F.col("place")).alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`shuffle_into_shards`, one folder per shard, each file in slot order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
