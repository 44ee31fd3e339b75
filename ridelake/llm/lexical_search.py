"""Ranked full-text search of all documents for many queries at once.

Every document is cut down to the query words it holds, with their counts.
Tasks then search their own documents and return the best of them per query,
from which Spark picks the best of all.

Within a task, a query's lists of documents are treated by length. Short lists
are summed at once, word by word. The sums act as one more list with a known
highest score, next to the long lists. These are read together in order of
documents: lists that can't lift a document into the best on their own are
only looked up for documents found elsewhere.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ridelake.llm.words import NOT_ALPHANUMERIC, map_texts, split_words
from ridelake.session import run_folder

# Queries searched for in one pass over the documents.
BLOCK_ITEMS = 20_000
# Entries of all lists searched at once; each takes about 60 bytes.
SEGMENT_ENTRIES = 4_000_000
# A list is short if it holds at most one document in this many.
SHORT_LIST = 16
# Documents read together from the long lists.
DOCS_AT_ONCE = 4096


def _held_words(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document with its number of words, and which words of ``vocabulary`` (by place) it holds how often."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column("text"), NOT_ALPHANUMERIC, fold_case=True)
        at = np.minimum(np.searchsorted(vocabulary, words.hashes), max(len(vocabulary) - 1, 0))
        known = np.flatnonzero(vocabulary[at] == words.hashes) if len(vocabulary) else at[:0]
        doc = np.searchsorted(words.first, known, side="right") - 1
        held, times = np.unique(doc * len(vocabulary) + at[known], return_counts=True)
        offsets = pa.array(np.searchsorted(held, np.arange(batch.num_rows + 1) * len(vocabulary)), pa.int32())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(words.first)),
             pa.ListArray.from_arrays(offsets, pa.array(held % max(len(vocabulary), 1), pa.int32())),
             pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))], ["doc_id", "n_words", "words", "times"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(map_texts(work), f"doc_id {kind}, n_words long, words array<int>, times array<int>")


class _Segment:
    """Lists of the documents of a few batches: for each word, the documents in order of their ids, with their scores."""

    def __init__(self, rows: pa.Table, weights: np.ndarray, n_docs: int, n_words: int):
        rows = rows.take(pc.sort_indices(rows["doc_id"])).combine_chunks()
        self.ids, lists = rows["doc_id"], rows["words"].combine_chunks()
        word, times = lists.flatten().to_numpy(), rows["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(rows)), pc.list_value_length(lists).to_numpy())
        length = 25 + 75 * rows["n_words"].to_numpy() * n_docs // max(n_words, 1)
        score = weights[word] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
        order = np.argsort(word, kind="stable")
        self.docs, self.scores = doc[order], score[order]
        self.first = np.searchsorted(word[order], np.arange(len(weights) + 1))
        filled = np.flatnonzero(np.diff(self.first))
        self.highest = np.zeros(len(weights), np.int64)
        if len(filled):
            self.highest[filled] = np.maximum.reduceat(self.scores, self.first[filled])

    def best(self, query: Counter, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the ``most`` best, given that ``most`` others reach the score ``least``."""
        words = np.array([w for w in query if self.highest[w]], np.int64)
        length = self.first[words + 1] - self.first[words]
        is_short = length * SHORT_LIST <= len(self.ids)
        # Short lists, summed at once.
        short = [(self.first[w], self.first[w + 1], query[w]) for w in words[is_short].tolist()]
        found, place = np.unique(np.concatenate([self.docs[a:b] for a, b, _ in short]), return_inverse=True) if short else (
            self.docs[:0], self.docs[:0])
        sums = np.zeros(len(found), np.int64)
        if short:
            np.add.at(sums, place, np.concatenate([self.scores[a:b] * times for a, b, times in short]))
        if len(sums) >= most:
            least = max(least, int(np.partition(sums, -most)[-most]))
        # The sums and the long lists, by highest score.
        lists = [(int(self.highest[w]) * query[w], self.docs[self.first[w]:self.first[w + 1]],
                  self.scores[self.first[w]:self.first[w + 1]], query[w]) for w in words[~is_short].tolist()]
        if len(found):
            lists.append((int(sums.max()), found, sums, 1))
        lists.sort(key=lambda one: one[0])
        upto = np.cumsum([one[0] for one in lists])
        best_docs, best_scores = found[:0], sums[:0]
        for start in range(0, len(self.ids), DOCS_AT_ONCE):
            # Documents found only in the first ``optional`` lists stay below ``least``.
            optional = int(np.searchsorted(upto, least, side="left"))
            if optional == len(lists):
                break
            total = np.zeros(DOCS_AT_ONCE, np.int64)
            for _, docs, scores, times in lists[optional:]:
                a, b = np.searchsorted(docs, (start, start + DOCS_AT_ONCE))
                total[docs[a:b] - start] += scores[a:b] * times
            docs = np.flatnonzero(total)
            total, docs = total[docs], docs + start
            for i in range(optional - 1, -1, -1):
                likely = total + upto[i] >= least
                docs, total = docs[likely], total[likely]
                if not len(docs):
                    break
                _, others, scores, times = lists[i]
                at = np.minimum(np.searchsorted(others, docs), len(others) - 1)
                total += np.where(others[at] == docs, scores[at] * times, 0)
            likely = total >= max(least, 1)
            best_docs, best_scores = np.r_[best_docs, docs[likely]], np.r_[best_scores, total[likely]]
            if len(best_docs) > most:
                top = np.sort(np.lexsort((best_docs, -best_scores))[:most])
                best_docs, best_scores = best_docs[top], best_scores[top]
                least = max(least, int(best_scores.min()))
        return best_docs, best_scores


def _search(held: DataFrame, queries: list[Counter], ids: list, id_kind: str, id_type: pa.DataType,
            weights: np.ndarray, n_docs: int, n_words: int, most: int) -> DataFrame:
    """The ``most`` best documents of every task for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in queries]

        def search(rows: list[pa.RecordBatch]) -> None:
            segment = _Segment(pa.Table.from_batches(rows), weights, n_docs, n_words)
            for query, top in zip(queries, best):
                docs, scores = segment.best(query, most, top[-1][0] if len(top) == most else 0)
                if len(docs):
                    top += zip(scores.tolist(), segment.ids.take(pa.array(docs)).to_pylist())
                    top.sort(key=lambda one: one[1])
                    top.sort(key=lambda one: one[0], reverse=True)
                    del top[most:]
        rows, entries, kind = [], 0, None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            rows.append(batch)
            entries += len(batch.column("words").flatten())
            if entries >= SEGMENT_ENTRIES:
                search(rows)
                rows, entries = [], 0
        if rows:
            search(rows)
        found = [(i, *one) for i, top in enumerate(best) for one in top]
        if found:
            place, score, doc = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place, pa.int32()), pa.array([ids[i] for i in place], id_type), pa.array(doc, kind),
                 pa.array(score, pa.int64())], ["query", "item_id", "doc_id", "score"])
    kind = held.schema["doc_id"].dataType.simpleString()
    return held.mapInArrow(run, f"query int, item_id {id_kind}, doc_id {kind}, score long")


def best_documents(docs: DataFrame, items: DataFrame, most: int = 10, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Columns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: the ``most`` best documents for each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored.
    Words are runs of letters and digits, A-Z lower-cased. A word weighs the more, the fewer documents
    hold it; repeats in a document add less and less, and less in long documents (BM25). All of an
    item's words count, repeats included. Scores are whole numbers, equal scores rank by ``doc_id``,
    and documents that share no word of weight with an item are not returned for it.

    Null texts have no words. Documents with a null id are left out. Rows that repeat an id rank as documents of
    their own. Repeated rows of ``items`` count once; an item id with several texts gets a ranking for each.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    items = items.where("text is not null").select("item_id", "text").distinct()
    id_kind = items.schema["item_id"].dataType
    n_blocks = -(-items.count() // block_items) or 1
    found = None
    for i in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == i).collect()
        words = split_words(pa.array([r.text for r in rows], pa.string()), NOT_ALPHANUMERIC, fold_case=True)
        vocabulary, place = np.unique(words.hashes, return_inverse=True)
        queries = [Counter(place[a:b].tolist()) for a, b in zip(words.first[:-1], words.first[1:])]
        path = run_folder(spark, "search-words")
        _held_words(docs, vocabulary).write.parquet(path)
        held = spark.read.parquet(path)
        size = held.agg(F.count_if(F.col("n_words") > 0).alias("docs"), F.coalesce(F.sum("n_words"), F.lit(0)).alias("words")).first()
        weights = np.zeros(len(vocabulary), np.int64)
        for word, count in held.select(F.explode("words").alias("word")).groupBy("word").count().collect():
            weights[word] = floor(1000 * log((2 * size.docs + 2) / (2 * count + 1)))
        part = _search(held.where(F.size("words") > 0), queries, [r.item_id for r in rows], id_kind.simpleString(),
                       to_arrow_type(id_kind), weights, size.docs, size.words, most)
        by_score = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        part = part.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= most).drop("query")
        found = part if found is None else found.unionByName(part)
    return found.select("item_id", "rank", "doc_id", "score")
