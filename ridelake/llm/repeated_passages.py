"""Passages that repeat across documents, found by doubling the length of repeated windows.

A passage of 50 words can only repeat if the shorter windows inside it do. So
short windows are counted first, and only around those that repeat in another
document are windows of twice the length looked at, until the full length is
reached. Longer repeats are covered by their windows of full length.

At the short lengths, counting every window would cost as much as the full
length. Of the short windows within each full-length window, only the one with
the smallest hash is counted. Equal passages choose equal windows, so none is
missed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.words import Words, map_texts, split_words, word_runs
from ridelake.session import run_folder


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def _chosen(windows: np.ndarray, width: int) -> np.ndarray:
    """The windows that are the smallest of some ``width`` consecutive ones."""
    if width == 1 or len(windows) < width:
        return windows if width == 1 else windows[:0]
    least = np.pad(_sliding(np.minimum, windows, width), width - 1)
    return windows[_sliding(np.maximum, least, width) == windows]


def _covered(n_words: int, starts: np.ndarray, before: int, after: int) -> np.ndarray:
    """Which words lie within ``before`` words ahead of a start, or ``after`` from it on."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, np.maximum(starts - before, 0), 1)
    np.add.at(change, np.minimum(starts + after, n_words), -1)
    return np.cumsum(change[:-1]) > 0


def _windows_by_text(words: Words, length: int) -> list[np.ndarray]:
    runs, start = word_runs(words, length)
    first = np.searchsorted(start, words.first)
    return [runs[a:b] for a, b in zip(first[:-1], first[1:])]


def _stretches(inside: np.ndarray) -> zip:
    """Start and end of each stretch of true values."""
    change = np.flatnonzero(np.diff(np.r_[False, inside, False].astype(np.int8)))
    return zip(change[::2], change[1::2])


def _hits(windows: np.ndarray, repeated: pa.Scalar) -> np.ndarray:
    """Where a text's windows are among those that repeat."""
    return np.flatnonzero(np.isin(windows, repeated.values.to_numpy().view(np.uint64)))


def _windows(length: int, full: int, before: int | None) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Rows (``window``, ``doc_id``) to count; ``before`` is the length at which ``repeated`` windows were found."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column("text"))
        own = _windows_by_text(words, length)
        shorter = _windows_by_text(words, before) if before else None
        found = []
        for i, windows in enumerate(own):
            if before is None:
                found.append(np.unique(_chosen(windows, full - length + 1)))
                continue
            inside = _covered(int(words.first[i + 1] - words.first[i]), _hits(shorter[i], batch.column("repeated")[i]),
                              full - before, full)
            parts = [_chosen(windows[a:b - length + 1], full - length + 1)
                     for a, b in _stretches(inside) if b - a >= full]
            found.append(np.unique(np.concatenate(parts)) if parts else windows[:0])
        rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(found).view(np.int64)), batch.column("doc_id").take(pa.array(rows))],
            ["window", "doc_id"])
    return work


def _without(full: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """The words of each text that no repeated window covers."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column("text"))
        data, texts = words.data.tobytes(), []
        for i, windows in enumerate(_windows_by_text(words, full)):
            a, b = words.first[i], words.first[i + 1]
            keep = a + np.flatnonzero(~_covered(int(b - a), _hits(windows, batch.column("repeated")[i]), 0, full))
            texts.append(b" ".join(data[s:e] for s, e in zip(words.start[keep], words.end[keep])).decode())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(texts, pa.string())],
                                          ["doc_id", "text_hash", "kept_text"])
    return work


def _later_copies(docs: DataFrame) -> DataFrame:
    """Ids of documents whose whole text also stands under a smaller id."""
    texts = (docs.groupBy("doc_id").agg(F.min(F.struct(F.xxhash64("text"), F.xxhash64(F.lit(1), "text"))).alias("t"),
                                        F.max(F.struct(F.xxhash64("text"), F.xxhash64(F.lit(1), "text"))).alias("u"))
             .where("t = u"))
    first = texts.groupBy("t").agg(F.min("doc_id").alias("first_id"))
    return texts.join(first, "t").where("doc_id > first_id").select("doc_id")


def cut_repeated_passages(docs: DataFrame, length: int = 50, shortest: int = 13,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that repeat a passage of a document with a smaller id, without those passages.

    Words are split at ASCII white space and compared as they are. A word goes
    if it is part of ``length`` consecutive words that also stand in a
    document with a smaller id, judged on the texts as given. Returns
    ``doc_id``, ``text_hash`` (``xxhash64`` of the text it belongs to) and
    ``kept_text``, the words left, joined by single spaces. Documents without such a
    passage, among them null, empty and short texts, are not returned, nor are
    rows with a null id. Rows that repeat an id are one document: they don't
    count against each other, and each is returned with its own text.

    Windows are compared by 64-bit hashes. Lengths double from the first one
    that is at least half of ``shortest`` away from it, such as 13, 25, 50.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    kind = docs.schema["doc_id"].dataType.simpleString()
    lengths = [length]
    while (lengths[0] + 1) // 2 >= shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    texts, before, cut = docs, None, None
    for size in lengths:
        windows = texts.mapInArrow(map_texts(_windows(size, length, before)), f"window long, doc_id {kind}")
        seen = windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        repeated = (windows.join(seen.where("first_id < last_id").select("window", "first_id"), "window")
                    .where(F.lit(True) if size < length else F.col("doc_id") > F.col("first_id"))
                    .groupBy("doc_id").agg(F.collect_list("window").alias("repeated")))
        if before is None:
            # All of a later copy goes: it need not be compared window by window.
            path = run_folder(spark, "repeated-windows")
            repeated.join(_later_copies(docs).withColumn("copy", F.lit(True)), "doc_id", "left").write.parquet(path)
            repeated = spark.read.parquet(path)
            copies = docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(
                repeated.where("copy").select("doc_id"), "doc_id").distinct()
            cut = copies.withColumn("kept_text", F.lit(""))
            repeated = repeated.where("copy is null").select("doc_id", "repeated")
        joined = texts.select("doc_id", "text").join(repeated, "doc_id")
        if size < length:
            path = run_folder(spark, "repeated-passages")
            joined.write.parquet(path)
            texts, before = spark.read.parquet(path), size
    rest = joined.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        map_texts(_without(length)), f"doc_id {kind}, text_hash long, kept_text string")
    return cut.unionByName(rest)
