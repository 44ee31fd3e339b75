"""Toxic texts, by a linear classifier over character n-grams scaled with naive Bayes log-count ratios.

Every distinct word of a text counts once, with the n-grams inside it and at its
edges. An n-gram's feature is how much more often toxic texts have it than
others do (the log ratio of its smoothed counts); logistic regression weighs
these features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.llm.words import NOT_ALPHANUMERIC, map_texts, mix, split_words
from ridelake.session import run_folder

LENGTHS = (4, 5, 6)
BUCKETS = 1 << 20
# Labelled texts that the classifier is fitted on, at most.
FITTED_DOCS = 10_000
# N-grams in fewer of the fitted texts are left out.
LEAST_DOCS = 3
# So are those whose log ratio is nearer to 0 than this, which say little.
LEAST_RATIO = 1.0
# The fit ends when a step changes the loss by less than this share of it; the bound on steps is far beyond that.
_SETTLED = 1e-6
_MOST_STEPS = 1000
_COUNT_TASKS = 6
_DECAY = 1e-4
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each text's distinct words, and the text each belongs to."""
    words = split_words(pc.utf8_lower(pc.fill_null(texts, "")), separators=NOT_ALPHANUMERIC)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    _, first = np.unique(words.hashes ^ mix(text.astype(np.uint64)), return_index=True)
    chars = np.frombuffer(words.data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    before = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]  # characters before each byte
    start, size, text = before[words.start[first]], before[words.end[first]] - before[words.start[first]], text[first]
    # Lay the words out side by side with one 0 between them, which marks their edges.
    place = np.r_[0, np.cumsum(size + 1)]
    laid = np.zeros(place[-1] + 1, np.uint64)
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    laid[np.repeat(place[:-1] + 1, size) + within] = chars[np.repeat(start, size) + within]
    buckets, owners = [], []
    edge = np.repeat(place[1:], size + 1)  # for each position, where its word ends
    owner = np.repeat(text, size + 1)
    for n in LENGTHS:
        at = np.flatnonzero(np.arange(len(edge)) + n - 1 <= edge)
        total = np.full(len(at), n, np.uint64)
        for step in range(n):
            total = total * _FACTOR + laid[at + step]
        buckets.append((mix(total) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32))
        owners.append(owner[at])
    return np.concatenate(buckets), np.concatenate(owners)


class Classifier(NamedTuple):
    """``weights`` has one value per bucket; a text's log-odds are their sum over its n-grams, plus ``bias``."""

    weights: np.ndarray
    bias: float


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, fitted_docs: int = FITTED_DOCS) -> Classifier:
    """Fit on up to ``fitted_docs`` texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks.

    Labels other than 0 and 1 are ignored, and so are those whose document is missing. With only one label
    present, every score is that label's smoothed share.
    """
    sample = (labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(fitted_docs))

    def grams(batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets, text = _ngrams(batch.column("text"))
        order = np.argsort(text, kind="stable")
        parts = np.split(buckets[order], np.searchsorted(text[order], np.arange(1, batch.num_rows)))
        return pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([np.unique(p).tobytes() for p in parts])],
                                          ["toxic", "buckets"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for label, buckets in zip(batch.column("toxic").to_pylist(), batch.column("buckets").to_pylist()):
                seen[label][np.frombuffer(buckets, np.int32)] += 1
        used = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])],
                                         ["bucket", "n_clean", "n_toxic"])
    spark = docs.sparkSession
    path = run_folder(spark, "toxicity-sample")
    (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("toxic").cast("int"), "text")
     .mapInArrow(map_texts(grams), "toxic int, buckets binary").write.parquet(path))
    fitted = spark.read.parquet(path)
    label_counts = dict(fitted.groupBy("toxic").count().collect())
    share = (label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2)
    nothing = Classifier(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    if len(label_counts) < 2:
        return nothing
    counts = (fitted.coalesce(_COUNT_TASKS).mapInArrow(count, "bucket long, n_clean long, n_toxic long")
              .groupBy("bucket").agg(F.sum("n_clean").alias("n_clean"), F.sum("n_toxic").alias("n_toxic")).checkpoint())
    clean, toxic = counts.agg(F.sum("n_clean"), F.sum("n_toxic")).first()
    telling = (counts.where(F.col("n_clean") + F.col("n_toxic") >= LEAST_DOCS)
               .select("bucket", (F.log((F.col("n_toxic") + 1) / F.lit(float(toxic + BUCKETS)))
                                  - F.log((F.col("n_clean") + 1) / F.lit(float(clean + BUCKETS)))).alias("ratio"))
               .where(F.abs("ratio") >= LEAST_RATIO).toPandas())
    if telling.empty:
        return nothing
    ratio = np.zeros(BUCKETS, np.float32)
    ratio[telling.bucket] = telling.ratio

    column = np.cumsum(ratio != 0, dtype=np.int32) - 1  # of each telling bucket in the vectors

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(b, np.int32) for b in batch.column("buckets").to_pylist()]
            texts = [b[ratio[b] != 0] for b in texts]
            offsets = pa.array(np.cumsum([0, *map(len, texts)]), pa.int32())
            buckets = np.concatenate(texts) if texts else np.empty(0, np.int32)
            vectors = pa.StructArray.from_arrays(
                [pa.array(np.zeros(len(texts), np.int8)), pa.array(np.full(len(texts), len(telling), np.int32)),
                 pa.ListArray.from_arrays(offsets, pa.array(column[buckets])),
                 pa.ListArray.from_arrays(offsets, pa.array(ratio[buckets].astype(float)))], ["type", "size", "indices", "values"])
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.float64()), vectors], ["label", "features"])
    # Stored as the parts of sparse vectors, and read as vectors.
    path = run_folder(spark, "toxicity-vectors")
    fitted.mapInArrow(scale, f"label double, features {VectorUDT.sqlType().simpleString()}").write.parquet(path)
    vectors = spark.read.schema(StructType().add("label", "double").add("features", VectorUDT())).parquet(path)
    model = LogisticRegression(regParam=_DECAY, standardization=False, maxIter=_MOST_STEPS, tol=_SETTLED).fit(vectors)
    weights = np.zeros(BUCKETS, np.float32)
    weights[ratio != 0] = model.coefficients.toArray() * ratio[ratio != 0]
    return Classifier(weights, float(model.intercept))


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Columns ``doc_id`` and ``score``, the estimated chance that the text is toxic, for every row of ``docs``.

    Null and empty texts have no n-grams and score the chance of a text without evidence.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets, text = _ngrams(batch.column("text"))
        odds = np.bincount(text, classifier.weights[buckets], batch.num_rows) + classifier.bias
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_logistic(odds))], ["doc_id", "score"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(map_texts(work), f"doc_id {kind}, score double")
