"""The corpus jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import toxicity
from ridelake.llm.decontamination import benchmark_overlaps
from ridelake.llm.lexical_search import best_documents
from ridelake.llm.licenses import licence_notices
from ridelake.llm.mixing import mix_sources, smoothed_weights
from ridelake.llm.near_duplicates import near_duplicate_groups
from ridelake.llm.private_data import FORMS, private_spans
from ridelake.llm.quality import quality_scores
from ridelake.llm.repeated_passages import cut_repeated_passages
from ridelake.llm.sharding import shard_of, shuffle_into_shards
from ridelake.llm.similarity_join import similar_groups
from ridelake.llm.whitening import fit, to_grid, whiten
from ridelake.session import prepare


SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate group: Jaccard similarity of at least 0.85 on three-word shingles."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document keeps when passages of 50 words from documents with smaller ids are cut."""
    docs = _table(spark, data_dir, "documents")

    def digest(text: str) -> list:
        words = F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " "))
        count = F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1)
        return [count.cast("long").alias("n_words"), F.sha2(words, 256).alias("kept_sha256")]
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), *digest("text"))
    cut = cut_repeated_passages(docs).select("doc_id", "text_hash", *digest("kept_text")).select(
        "doc_id", "text_hash", F.col("n_words").alias("n_kept"), F.col("kept_sha256").alias("cut_sha256"))
    return whole.join(cut, ["doc_id", "text_hash"], "left").select(
        "doc_id", "n_words", (F.col("n_words") - F.coalesce("n_kept", "n_words")).alias("n_removed"),
        F.coalesce("cut_sha256", "kept_sha256").alias("kept_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and random place in it, with its size, checksum and shard if one more is added."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return shuffle_into_shards(_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of("doc_id", SHARDS + 1).alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and where it stands."""
    return benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which to read the documents so that small sources get more than their share throughout."""
    docs = _table(spark, data_dir, "documents")
    return mix_sources(docs, smoothed_weights(docs)).select(
        "doc_id", "source", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"), "position", "epoch")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault counts, likelihood score and verdict for every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_scores(docs, _table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a classifier that never sees a fifth of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    classifier = toxicity.fit(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(_table(spark, data_dir, "documents"))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, and of the words that disclose it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.xxhash64("text").alias("text_hash"))
    spans = F.coalesce("spans", F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)"))

    def listed(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return docs.join(private_spans(_table(spark, data_dir, "documents")), ["doc_id", "text_hash"], "left").select(
        "doc_id", *[F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in FORMS],
        F.sha2(listed(F.filter(spans, lambda s: s.kind != "term")), 256).alias("base_sha256"), listed(spans).alias("spans"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of documents that share nine tenths of their three-word shingles, directly or in a chain."""
    return similar_groups(_table(spark, data_dir, "documents"), shingle_words=3, percent=90)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 16 largest principal components, each scaled to unit variance."""
    grid = to_grid(_table(spark, data_dir, "embeddings"))
    return whiten(grid, fit(grid, most=16))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by shared words."""
    return best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
