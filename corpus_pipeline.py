"""Turn raw documents into shuffled, mixed and cleaned training shards.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` holds the
tables ``labels`` and ``benchmark``, and returns a DataFrame. Its result is
stored before the next stage reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.llm.decontamination import drop_contaminated
from ridelake.llm.mixing import mix_sources, smoothed_weights
from ridelake.llm.near_duplicates import drop_near_duplicates
from ridelake.llm.quality import quality_scores
from ridelake.llm.sharding import shuffle_into_shards
from ridelake.session import prepare, run_folder

SHARDS = 24


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the rules on length and repetition and read like trusted text."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_scores(docs, labels).where("kept").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, those of small sources several times, so that each source has its target weight."""
    return mix_sources(docs, smoothed_weights(docs)).select(docs.columns)


def shuffle_and_shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in random order, with their ``shard`` and their ``slot`` in it."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_target_weights),
    ("sharding", shuffle_and_shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = prepare(spark).read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
