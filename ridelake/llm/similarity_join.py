"""Exact similarity join of documents on their word shingles, by T-occurrence search.

Two sets that share enough must share one of their rarest shingles. The join
therefore works on inverted lists, one per shingle, and treats short and long
lists differently:

1. Documents with enough shingles that no other text has can't be linked with
   anything. Counting a fifth of all shingles is enough to drop most documents.
2. The rest are counted in full. Documents that meet in one of their short
   lists form a region, and every link lies within a region.
3. Each region is searched where its documents are: short lists are merged,
   and documents that occur often enough there are looked up in the long lists.

A region too large for one task is divided into blocks, which are searched one
by one for the documents not yet linked with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.words import map_texts, mix, shingle_sets
from ridelake.operators.graph import connected_components
from ridelake.session import run_folder

# Share of all shingles that the first count looks at.
FIRST_SHARE = 0.2
# Shingles searched at once; the search takes about 100 bytes for each.
BLOCK_SHINGLES = 2_000_000


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One hash per set."""
    return mix(np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)).view(np.int64)


def _lists(sets: list[np.ndarray], present: np.ndarray | None = None) -> pa.ListArray:
    offsets = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32(), mask=None if present is None else np.r_[~present, False])
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets).view(np.int64)))


def _summaries(docs: DataFrame, width: int) -> DataFrame:
    """Size and key of each document's set, and its lowest shingles (null where the task has met the set before)."""
    limit = np.uint64(int(FIRST_SHARE * 2**64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = shingle_sets(batch.column("text"), width)
            keys = set_keys(sets)
            new = np.zeros(len(sets), bool)
            for i, key in enumerate(keys.tolist()):
                if len(sets[i]) and key not in met:
                    met.add(key)
                    new[i] = True
            low = [s[:np.searchsorted(s, limit)] if n else s[:0] for s, n in zip(sets, new)]
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys), _lists(low, new)],
                ["doc_id", "n_shingles", "set_key", "low"])
        yield from map_texts(work)(batches)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_shingles long, set_key long, low array<long>")


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """``set_key``, ``n`` and all ``shingles`` of the documents, which carry the key wanted of them.

    A repeated row gives a repeated set. It shares all its shingles with itself, which can only keep it in.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"), width)
        keys = set_keys(sets)
        rows = pa.RecordBatch.from_arrays([pa.array(keys), pa.array([len(s) for s in sets], pa.int64()), _lists(sets)],
                                          ["set_key", "n", "shingles"])
        return rows.filter(pa.array(keys == batch.column("set_key").to_numpy()))
    return docs.mapInArrow(map_texts(work), "set_key long, n long, shingles array<long>")


def _short_lists(n: str, percent: int) -> Column:
    """Any set similar to one of ``n`` shingles holds one of this many given ones of them."""
    return F.expr(f"{n} - ({percent} * {n} + 99) div 100 + 1")


def _shared(held: DataFrame) -> DataFrame:
    """The rows (``set_key``, ``shingle``) whose shingle another row has too, with the ``length`` of its list."""
    lists = held.groupBy("shingle").agg(F.count("*").alias("length")).where("length > 1")
    # A shuffle join at every size: both sides grow with the corpus.
    return held.join(lists.hint("merge"), "shingle")


def _linkable(summaries: DataFrame, percent: int) -> DataFrame:
    """One ``doc_id`` for each ``set_key`` that has too few shingles of its own to rule out links."""
    new = summaries.where("low is not null")
    # A set that several tasks met shares its shingles with itself here, which can only keep it in.
    shared = _shared(new.select("set_key", F.explode("low").alias("shingle"))).groupBy("set_key").count()
    own = F.col("n_low") - F.coalesce("count", F.lit(0))
    return (new.select("doc_id", "set_key", "n_shingles", F.size("low").alias("n_low")).join(shared, "set_key", "left")
            .where(own < _short_lists("n_shingles", percent))
            .groupBy("set_key").agg(F.min("doc_id").alias("doc_id")))


def _regions(sets: DataFrame, percent: int) -> DataFrame:
    """Columns ``set_key`` and ``region`` of sets that meet others in their short lists, directly or in a chain."""
    by_length = (_shared(sets.select("set_key", F.explode("shingles").alias("shingle"))).groupBy("set_key")
                 .agg(F.array_sort(F.collect_list(F.struct("length", "shingle"))).alias("lists"))
                 .join(sets.select("set_key", "n").distinct(), "set_key"))
    # Lists with nothing but the set itself are the shortest.
    left = _short_lists("n", percent) - (F.col("n") - F.size("lists"))
    short = (by_length.withColumn("left", left).where("left > 0")
             .select("set_key", F.explode(F.slice("lists", F.lit(1), F.col("left").cast("int"))).alias("list"))
             .select("set_key", F.col("list.shingle").alias("shingle")))
    short = _stored(short, "similar-short-lists")
    first = short.groupBy("shingle").agg(F.min("set_key").alias("first"))
    links = short.join(first, "shingle").where("set_key != first").select("set_key", "first").distinct()
    return connected_components(links, "set_key", "first").toDF("set_key", "region")


class _Index:
    """Inverted lists over some sets, which are kept in order of their sizes."""

    def __init__(self, keys: np.ndarray, labels: np.ndarray, sets: list[np.ndarray], percent: int):
        order = np.argsort([len(s) for s in sets], kind="stable")
        self.keys, self.percent = keys[order], percent
        self.size = np.array([len(sets[i]) for i in order])
        shingles, at = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
        self.shingles, self.starts = shingles, np.r_[0, np.cumsum(self.size)]
        self.lists_of = at  # set i has the lists lists_of[starts[i]:starts[i + 1]]
        holder = np.repeat(np.arange(len(order)), self.size)
        self.entries = np.sort(at * len(order) + holder)  # by list, then by set
        self.first = np.searchsorted(self.entries, np.arange(len(shingles) + 1) * len(order))
        _, self.label = np.unique(labels[order], return_inverse=True)
        self.names = labels
        self.members = {}
        for i, label in enumerate(self.label.tolist()):
            self.members.setdefault(label, []).append(i)

    def similar(self, lists: np.ndarray, n: int, least: int, later_than: int, label: int) -> np.ndarray:
        """Sets after ``later_than``, not labelled ``label``, similar to one with ``n`` shingles that shares at least ``least``."""
        count = len(self.size)
        length = self.first[lists + 1] - self.first[lists]
        by_length = np.argsort(length, kind="stable")
        lists, total = lists[by_length], np.cumsum(length[by_length])
        # Lists beyond the first ``short`` are long. Merging more lists than needed is worth it while they are tiny.
        short = min(len(lists), max(len(lists) - least + 1, int(np.searchsorted(total, 2 * n))))
        if short <= 0:
            return lists[:0]
        merged = np.concatenate([self.entries[self.first[i]:self.first[i + 1]] for i in lists[:short]]) % count
        found, shared = np.unique(merged[merged > later_than], return_counts=True)
        long = lists[short:]
        needed = -(-self.percent * (n + self.size[found]) // (100 + self.percent))
        maybe = (shared + len(long) >= needed) & (self.label[found] != label) & (needed <= np.minimum(n, self.size[found]))
        found, shared, needed = found[maybe], shared[maybe], needed[maybe]
        if len(long) and len(found):
            if len(found) * len(long) * 4 < total[-1] - total[short - 1]:
                probes = long[:, None] * count + found
                at = np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)
                shared += (self.entries[at] == probes).sum(axis=0)
            else:  # so many sets are left that reading the lists costs less than looking each of them up
                rest = np.concatenate([self.entries[self.first[i]:self.first[i + 1]] for i in long]) % count
                shared += np.bincount(rest, minlength=count)[found]
        return found[shared >= needed]

    def _join(self, a: int, b: int) -> None:
        if len(self.members[a]) < len(self.members[b]):
            a, b = b, a
        moved = self.members.pop(b)
        self.label[moved] = a
        self.members[a] += moved

    def links_within(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of keys that connect all similar sets of this index."""
        for i, n in enumerate(self.size.tolist()):
            least = -(-2 * self.percent * n // (100 + self.percent))  # others are at least as large
            lists = self.lists_of[self.starts[i]:self.starts[i + 1]]
            for j in self.similar(lists, n, least, i, self.label[i]).tolist():
                if self.label[i] != self.label[j]:
                    self._join(int(self.label[i]), int(self.label[j]))
        groups = [m for m in self.members.values() if len(m) > 1]
        return (np.concatenate([self.keys[m[1:]] for m in groups]) if groups else self.keys[:0],
                np.concatenate([np.repeat(self.keys[m[0]], len(m) - 1) for m in groups]) if groups else self.keys[:0])

    def links_to(self, shingles: np.ndarray, name: int) -> np.ndarray:
        """Keys of similar sets, one for each label other than ``name``."""
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        lists, n = at[self.shingles[at] == shingles], len(shingles)
        least = -(-self.percent * n // 100)
        names = np.unique(self.names)
        label = int(np.searchsorted(names, name)) if name in names else -1
        found = self.similar(lists, n, least, -1, label)
        return self.keys[found[np.unique(self.label[found], return_index=True)[1]]]


def _search(rows: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Links (``a``, ``b``) between sets of one region and block.

    Sets with ``asks`` look for sets of their block that have another ``label``;
    without any of them, the sets of a block are compared with each other.
    """
    def unpack(column: pa.ListArray) -> list[np.ndarray]:
        offsets, values = column.offsets.to_numpy(), column.values.to_numpy().view(np.uint64)
        return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]

    def links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, labels, sets, size, unit, index, asked = [], [], [], 0, None, None, False
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("region", "block", "asks", "set_key", "label")]
            for region, block, asks, key, label, shingles in zip(*columns, unpack(batch.column("shingles"))):
                if (region, block) != unit and sets and (asked or size >= block_shingles):
                    if not asked:
                        yield links(*_Index(np.array(keys), np.array(labels), sets, percent).links_within())
                    keys, labels, sets, size, index, asked = [], [], [], 0, None, False
                unit = (region, block)
                if asks is None or not asks:
                    keys.append(key)
                    labels.append(label)
                    sets.append(shingles.copy())
                    size += len(shingles)
                    asked = asks is not None
                elif sets:
                    index = index or _Index(np.array(keys), np.array(labels), sets, percent)
                    found = index.links_to(shingles, label)
                    if len(found):
                        yield links(np.repeat(key, len(found)), found)
        if sets and not asked:
            yield links(*_Index(np.array(keys), np.array(labels), sets, percent).links_within())
    order = ["region", "block", "asks"]
    return (rows.select(*order, "set_key", "label", "shingles").repartition("region", "block").sortWithinPartitions(*order)
            .mapInArrow(run, "a long, b long"))


def _between_blocks(members: DataFrame, links: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """``links``, and those between blocks of one region.

    One set of each group found so far asks all blocks of its region first, then every
    set outside the region's largest group. What is left lies within one group.
    """
    members = members.where("blocks > 1")
    for everyone in (False, True):
        groups = connected_components(links, "a", "b").toDF("set_key", "label")
        known = _stored(members.drop("label").join(groups, "set_key", "left")
                        .withColumn("label", F.coalesce("label", "set_key")), "similar-blocks")
        if everyone:
            sizes = known.groupBy("region", "label").count()
            largest = sizes.groupBy("region").agg(F.max_by("label", F.struct("count", "label")).alias("largest"))
            asking = known.join(largest, "region").where("label != largest").drop("largest")
        else:
            asking = known.where("set_key = label")
        asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        rows = known.withColumn("asks", F.lit(False)).unionByName(asking.withColumn("asks", F.lit(True)))
        links = _stored(links.union(_search(rows, percent, block_shingles)), "similar-links")
    return links


def similar_links(sets: DataFrame, percent: int, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Pairs (``a``, ``b``) of keys that connect all similar sets, directly or in a chain.

    ``sets`` is a stored table with ``set_key``, ``n`` and ``shingles``, as :func:`full_sets` gives them.
    """
    regions = _regions(sets, percent)
    blocks = (sets.select("set_key", "n").join(regions, "set_key").groupBy("region")
              .agg(F.ceil(F.sum("n") / block_shingles).alias("blocks")))
    places = _stored(regions.join(blocks, "region").select(
        "set_key", "region", "blocks", F.pmod(F.xxhash64("set_key"), F.col("blocks")).alias("block")), "similar-places")
    members = sets.join(places.hint("merge"), "set_key").withColumn("label", F.col("set_key"))
    links = _stored(_search(members.withColumn("asks", F.lit(None).cast("boolean")), percent, block_shingles), "similar-links")
    if not places.where("blocks > 1").isEmpty():
        links = _between_blocks(members, links, percent, block_shingles)
    return links


def similar_groups(docs: DataFrame, shingle_words: int = 3, percent: int = 90,
                   id_col: str = "doc_id", text_col: str = "text", block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Columns ``doc_id``, ``n_shingles`` and ``component_id``, one row per distinct id.

    Documents are linked when their sets of ``shingle_words``-word shingles
    (words split at ASCII white space, A-Z lower-cased) have a Jaccard
    similarity of at least ``percent`` / 100. ``component_id`` is the smallest
    id reachable over links, the document's own where it has none. No link is
    missed, apart from collisions of 64-bit hashes.

    A text with fewer words than a shingle is a single shingle; one without
    words, or a null text, has no shingles and is linked with nothing. Rows
    with a null id are left out. An id with several texts gets the largest of
    their set sizes and the smallest of their components. Other columns are ignored.

    ``block_shingles`` bounds what a task searches at once, apart from a single longer document.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    summaries = _stored(_summaries(docs, shingle_words), "similar-summaries")
    # The list of these documents grows with the corpus: a shuffle join at every size.
    linkable = _linkable(summaries, percent).hint("merge")
    sets = _stored(full_sets(docs.join(linkable, "doc_id"), shingle_words), "similar-sets")
    links = similar_links(sets, percent, block_shingles)
    groups = connected_components(links, "a", "b").toDF("set_key", "label")
    # A document without shingles is a group of its own.
    grouped = (summaries.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
               .withColumn("label", F.when(F.col("n_shingles") > 0, F.coalesce("label", "set_key"))))
    least = grouped.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("least"))
    return (grouped.join(least, "label", "left").groupBy("doc_id")
            .agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("least", "doc_id")).alias("component_id")))
