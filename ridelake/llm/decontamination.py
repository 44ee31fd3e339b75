"""Find benchmark items in training documents, also where some words were exchanged.

Masks pick some words out of a short run and ignore the others, so a run
whose ignored words differ still has the same hash. Where a document and an
item share such a hash, they are laid side by side and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ridelake.llm.words import NOT_ALPHANUMERIC, Words, map_texts, mix, split_words
from ridelake.session import run_folder

# Words that a mask looks at. Together they find every overlap of 15 words of which 12 are equal.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5))
# The same for whole items of 5 to 14 words, of which 80 % are equal.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
OVERLAP_WORDS = 15
LEAST_WORDS = 5
LEAST_PERCENT = 80
# Items compared with the documents at once; more items take more passes over the documents.
BLOCK_ITEMS = 20_000
_HITS_AT_ONCE = 50_000
_FILTER_BITS = 22
_FACTOR = np.uint64(0xA0761D6478BD642F)


def _masked(words: Words, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words under the mask, and the word it starts at, wherever it fits into a text."""
    room = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.hashes))
    start = np.flatnonzero(room > mask[-1])
    total = np.zeros(len(start), np.uint64)
    for at in mask:
        total = total * _FACTOR + words.hashes[start + at]
    return mix(total), start


def _split(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), separators=NOT_ALPHANUMERIC)


class _Items:
    """The words of a block of items, and where each masked hash occurs in them."""

    def __init__(self, ids: list, texts: list):
        self.ids = ids
        words = _split(pa.array(texts, pa.string()))
        self.hashes, self.first = words.hashes, words.first
        self.of = np.repeat(np.arange(len(ids)), np.diff(words.first))
        self.seeds = []
        size = np.diff(words.first)
        long, short = size >= OVERLAP_WORDS, (size >= LEAST_WORDS) & (size < OVERLAP_WORDS)
        for mask, some in [*((m, long) for m in MASKS), *((m, short) for m in SHORT_MASKS)]:
            hashes, start = _masked(words, mask)
            meant = some[self.of[start]]
            hashes, start = hashes[meant], start[meant]
            if not len(start):
                continue
            order = np.argsort(hashes)
            known = np.zeros(1 << _FILTER_BITS, bool)
            known[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.seeds.append((mask, hashes[order], start[order], known))

    def hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words of documents and of items at which a masked hash is equal."""
        for mask, hashes, places, known in self.seeds:
            found, start = _masked(words, mask)
            likely = known[found >> np.uint64(64 - _FILTER_BITS)]
            found, start = found[likely], start[likely]
            low, high = np.searchsorted(hashes, found), np.searchsorted(hashes, found, side="right")
            some = high > low
            low, high, start = low[some], high[some], start[some]
            ends = np.cumsum(high - low)
            for a in range(0, int(ends[-1]) if len(ends) else 0, _HITS_AT_ONCE):
                hit = np.arange(a, min(a + _HITS_AT_ONCE, ends[-1]))
                row = np.searchsorted(ends, hit, side="right")
                yield start[row], places[high[row] - (ends[row] - hit)]


def _overlaps(words: Words, items: _Items) -> list[tuple[int, int, int, int]]:
    """(text, item, first word, equal words) of the best overlap of each text and item, if it is good enough."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    around = np.arange(1 - OVERLAP_WORDS, OVERLAP_WORDS)
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for at, place in items.hits(words):
        doc, item = text[at], items.of[place]
        i, j = at[:, None] + around, place[:, None] + around
        inside = ((i >= words.first[doc][:, None]) & (i < words.first[doc + 1][:, None])
                  & (j >= items.first[item][:, None]) & (j < items.first[item + 1][:, None]))
        equal = inside & (words.hashes[np.where(inside, i, 0)] == items.hashes[np.where(inside, j, 0)])
        upto = np.pad(np.cumsum(equal, axis=1), ((0, 0), (1, 0)))
        run = upto[:, OVERLAP_WORDS:] - upto[:, :-OVERLAP_WORDS]
        size = np.minimum(OVERLAP_WORDS, items.first[item + 1] - items.first[item])
        most = run.max(axis=1)
        for k in np.flatnonzero(100 * most >= LEAST_PERCENT * size):
            start = int(i[k, run[k].argmax()] - words.first[doc[k]])
            key, value = (int(doc[k]), int(item[k])), (int(most[k]), -max(start, 0))
            best[key] = max(best.get(key, value), value)
    return [(doc, item, -start, equal) for (doc, item), (equal, start) in best.items()]


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Columns ``doc_id``, ``item_id``, ``first_word`` and ``equal_words``, one row per document and item found in it.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are ignored.
    Words are runs of letters and digits, lower-cased. An item is found
    where 15 consecutive words, or the whole item if it is shorter, agree
    with the document in at least 80 % of places. ``first_word`` counts the document's words from 0.

    Items under 5 words are too common to be evidence and are never found, nor are null and empty texts.
    Repeated rows of ``docs`` give repeated rows. The items are read in blocks of bounded size, each
    compared with all documents.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    n_blocks = -(-items.count() // block_items) or 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType
    id_type = to_arrow_type(item_kind)

    def against(block: _Items) -> DataFrame:
        ids = block.ids

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = _overlaps(_split(batch.column("text")), block)
            rows = [list(c) for c in zip(*found)] or [[], [], [], []]
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows[0], pa.int64())), pa.array([ids[i] for i in rows[1]], id_type),
                 pa.array(rows[2], pa.int64()), pa.array(rows[3], pa.int64())],
                ["doc_id", "item_id", "first_word", "equal_words"])
        return docs.select("doc_id", "text").mapInArrow(
            map_texts(work), f"doc_id {kind}, item_id {item_kind.simpleString()}, first_word long, equal_words long")

    found = None
    for i in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == i).collect()
        part = against(_Items([r.item_id for r in rows], [r.text for r in rows]))
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents in which :func:`benchmark_overlaps` finds an item; rows with a null id stay."""
    # Stored first, so that the size of the list is known when the join is planned.
    path = run_folder(docs.sparkSession, "contaminated-documents")
    benchmark_overlaps(docs, benchmark).select("doc_id").distinct().write.parquet(path)
    return docs.join(docs.sparkSession.read.parquet(path), "doc_id", "left_anti").select(docs.columns)
