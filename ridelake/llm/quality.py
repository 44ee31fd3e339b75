"""Keep documents whose word statistics look more like trusted text than like the rest of the corpus.

Words and word pairs are hashed into buckets. Two multinomials over the
buckets are counted: one over the whole corpus, one over documents labelled
good. A document's score is its mean log-likelihood ratio per word and pair.
Rules on length and repetition come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.llm.words import Words, map_texts, split_words, word_runs

BUCKETS = 1 << 16
# Labelled documents that the trusted multinomial is counted over, at most.
TRUSTED_DOCS = 20_000
# Documents that score less than this are rejected. Text like the trusted text scores about 0.
LEAST_SCORE = -0.5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs, and the text each belongs to."""
    words = split_words(texts, fold_case=True, marks_apart=True)
    pairs, start = word_runs(words, 2)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    return (np.concatenate([words.hashes, pairs]) >> shift).astype(np.int64), np.concatenate([text, text[start]])


def bucket_counts(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Counts per bucket over all ``docs`` (row 0) and over those whose ``doc_id`` is in ``trusted`` (row 1)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)

        def count(batch: pa.RecordBatch) -> None:
            buckets, text = _features(batch.column("text"))
            good = batch.column("good").is_valid().to_numpy(zero_copy_only=False)
            counts[0] += np.bincount(buckets, minlength=BUCKETS)
            counts[1] += np.bincount(buckets[good[text]], minlength=BUCKETS)
        for _ in map_texts(count)(batches):
            pass
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])],
                                         ["bucket", "n_all", "n_good"])
    marked = docs.select("doc_id", "text").join(F.broadcast(trusted.select("doc_id", F.lit(True).alias("good"))), "doc_id", "left")
    rows = (marked.select("text", "good").mapInArrow(work, "bucket long, n_all long, n_good long")
            .groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_good").alias("n_good")))
    counts = np.zeros((2, BUCKETS))
    for bucket, n_all, n_good in rows.collect():  # BUCKETS rows at most
        counts[:, bucket] = n_all, n_good
    return counts


def trusted_sample(labels: DataFrame, size: int = TRUSTED_DOCS) -> DataFrame:
    """Up to ``size`` distinct ids of documents labelled good, in the order of a hash of the id."""
    return (labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))


def _covered_words(words: Words, length: int) -> np.ndarray:
    """Per text, the words in runs of ``length`` words that the text has twice or more."""
    runs, start = word_runs(words, length)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    order = np.lexsort((runs, text[start]))
    runs, start = runs[order], start[order]
    same = (runs[1:] == runs[:-1]) & (text[start[1:]] == text[start[:-1]])
    repeated = start[np.r_[False, same] | np.r_[same, False]] if len(start) else start
    covered = np.zeros(len(words.hashes), bool)
    for step in range(length):
        covered[repeated + step] = True
    return np.bincount(text[covered], minlength=len(words.first) - 1)


def _repeated_lines(texts: pa.Array, words: Words) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lines = split_words(texts, separators=b"\n")
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    text = np.repeat(np.arange(len(texts)), np.diff(lines.first))[filled]
    order = np.lexsort((lines.hashes[filled], text))
    hashes, text = lines.hashes[filled][order], text[order]
    again = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    return np.bincount(text[1:][again], minlength=len(texts))


def quality_scores(docs: DataFrame, labels: DataFrame, trusted_docs: int = TRUSTED_DOCS,
                   least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with counts of faults, ``score``, ``base_failed`` and ``kept``; their own columns of these names go.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1: good). A document fails the base rules with under 10 words, or if more than 20 % of its words lie in
    5-word runs that it repeats. It is kept if it passes them and scores at least ``least_score``.
    Null and empty texts have no words and fail. Without a document labelled good, scores
    are 0. Repeated rows are scored alike.
    """
    trusted = trusted_sample(labels, trusted_docs)
    everything, good = bucket_counts(docs, trusted)
    # The trusted shares start from those of the corpus, so a few trusted texts reject nothing for lack of evidence.
    share = np.maximum(everything, 1) / max(everything.sum(), 1)
    ratio = np.log((good + BUCKETS * share) / ((good.sum() + BUCKETS) * share))

    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]
    docs = docs.drop(*added, "base_failed", "kept")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        buckets, text = _features(texts)
        total = np.bincount(text, ratio[buckets], minlength=len(texts))
        score = total / np.maximum(np.bincount(text, minlength=len(texts)), 1)
        words = split_words(texts)
        within = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]  # code points before each byte
        chars = np.r_[0, np.cumsum(within[words.end] - within[words.start])]
        symbols = np.r_[0, np.cumsum(np.isin(words.data, list(SYMBOLS)))]
        counts = [np.diff(words.first), np.diff(chars[words.first]), np.diff(symbols[words.offsets]),
                  _repeated_lines(texts, words), _covered_words(words, 5)]
        return pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c, pa.int64()) for c in counts], pa.array(score)],
                                          [*batch.schema.names, *added])
    schema = T.StructType([*docs.schema.fields, *[T.StructField(c, T.LongType()) for c in added[:-1]],
                           T.StructField("score", T.DoubleType())])
    failed = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (docs.mapInArrow(map_texts(work), schema).withColumn("base_failed", F.expr(failed))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score)))
