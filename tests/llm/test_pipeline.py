"""The corpus pipeline from raw documents to shards, on made-up texts."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import corpus


def test_stages_keep_clean_documents_and_drop_the_rest(spark, scratch):
    item = corpus.text(40, 999)
    clean = [(i, corpus.text(120, i), "web" if i % 4 else "books") for i in range(60)]
    copies = [(100 + i, clean[i][1], "web") for i in range(5)]
    faulty = [(200, "again and again " * 30, "web"), (201, "short", "web"), (202, None, "web"), (203, "", None)]
    leaks = [(300, f"{corpus.text(60, 300)} {item} {corpus.text(60, 301)}", "web")]
    docs = corpus.frame(spark, clean + copies + faulty + leaks).withColumns({"lang": F.lit("en"), "good": F.lit(1)})
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    (spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int")
     .write.parquet(os.path.join(scratch, "labels.parquet")))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), scratch).columns == docs.columns, name
    shards = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in shards.collect()} == {i for i, _, _ in clean}
    assert set(docs.columns) < set(shards.columns)
    # Every shard is numbered without gaps.
    for r in shards.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect():
        assert r.n == r.last + 1 == r.slots
