"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document gets a MinHash signature of its word shingles. The signatures
are sorted in several orders, each starting with other hash functions, and
neighbours in an order that share a long enough prefix are candidates. How
deep two neighbours agree depends on how crowded their region is: among
thousands of copies the sort brings together those that agree furthest. Each
candidate is then confirmed on the full shingle sets. Where neighbours end up in
different groups, others may stand between two linked documents in every order.
An exact similarity join searches these groups, usually a small part of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.similarity_join import full_sets, set_keys, similar_links
from ridelake.llm.words import map_texts, mix, shingle_sets
from ridelake.operators.graph import connected_components
from ridelake.session import run_folder

# Hash functions in a signature, of which each keeps one byte.
HASHES = 128
# Sorted orders, and how many hash functions each compares.
ORDERS = 32
DEPTH = 24
# Neighbours must agree on this many leading hash functions.
LEAST_PREFIX = 4
# Each document meets this many followers in each order.
FOLLOWERS = 2
# Shingles hashed at once, which bounds memory for very long documents.
_BLOCK = 4096

_SEEDS = np.random.default_rng(20240229)
_FACTORS = _SEEDS.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PICKS = np.stack([_SEEDS.permutation(HASHES)[:DEPTH] for _ in range(ORDERS)])


def _signature(shingles: np.ndarray) -> bytes:
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), _BLOCK):
        np.minimum(least, (shingles[at:at + _BLOCK, None] * _FACTORS).min(axis=0), out=least)
    return (mix(least) >> np.uint64(56)).astype(np.uint8).tobytes()


def signatures(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``n_shingles``, ``set_hash`` and ``set_key`` (128 and 64 bits of the set as a whole) and ``signature``."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"), shingle_words)
        set_hashes = [int(s.sum(dtype=np.uint64)).to_bytes(8, "little")
                      + int(mix(s).sum(dtype=np.uint64)).to_bytes(8, "little") for s in sets]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(set_hashes, pa.binary()),
             pa.array(set_keys(sets)), pa.array([_signature(s) if len(s) else None for s in sets], pa.binary())],
            ["doc_id", "n_shingles", "set_hash", "set_key", "signature"])
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(map_texts(work), f"doc_id {kind}, n_shingles long, set_hash binary, set_key long, signature binary")


def _sorted_orders(signed: DataFrame) -> DataFrame:
    """One row per document and order, keyed so that sorting puts like signatures side by side."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                bytes_ = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint8).reshape(-1, HASHES)
                keys = np.concatenate([np.full((len(bytes_), ORDERS, 1), 0, np.uint8), bytes_[:, _PICKS]], axis=2)
                keys[:, :, 0] = np.arange(ORDERS)
                offsets = np.arange(len(bytes_) * ORDERS + 1, dtype=np.int32) * (DEPTH + 1)
                key = pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                            [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(keys.tobytes())])
                rows = pa.array(np.repeat(np.arange(part.num_rows), ORDERS))
                yield pa.RecordBatch.from_arrays(
                    [key, part.column("doc_id").take(rows), part.column("n_shingles").take(rows)],
                    ["key", "doc_id", "n_shingles"])
    kind = signed.schema["doc_id"].dataType.simpleString()
    return signed.select("doc_id", "n_shingles", "signature").mapInArrow(
        work, f"key binary, doc_id {kind}, n_shingles long")


def _neighbours(ordered: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of near rows in sorted partitions, plus the rows at the partitions' edges."""
    def pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        key = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint8).reshape(-1, DEPTH + 1)
        size = batch.column("n_shingles").to_numpy()
        left, right = [], []
        for step in range(1, FOLLOWERS + 1):
            same = (key[:-step, :LEAST_PREFIX + 1] == key[step:, :LEAST_PREFIX + 1]).all(axis=1)
            small, large = np.minimum(size[:-step], size[step:]), np.maximum(size[:-step], size[step:])
            at = np.flatnonzero(same & (100 * small >= percent * large))  # else the sets differ too much in size
            left.append(at)
            right.append(at + step)
        ids = batch.column("doc_id")
        a, b = ids.take(pa.array(np.concatenate(left))), ids.take(pa.array(np.concatenate(right)))
        none = pa.nulls(len(a), pa.binary())
        return pa.RecordBatch.from_arrays([a, b, none, pa.nulls(len(a), pa.int64())], ["a", "b", "key", "n_shingles"])

    def edge(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column("doc_id")
        return pa.RecordBatch.from_arrays([ids, pa.nulls(len(ids), ids.type), batch.column("key"),
                                           batch.column("n_shingles")], ["a", "b", "key", "n_shingles"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if before is None:
                yield edge(batch.slice(0, FOLLOWERS))
            else:
                batch = pa.Table.from_batches([before, batch]).combine_chunks().to_batches()[0]
            if batch.num_rows > FOLLOWERS:
                yield pairs(batch)
            before = batch.slice(max(0, batch.num_rows - FOLLOWERS))
        if before is not None:
            yield edge(before)
    kind = ordered.schema["doc_id"].dataType.simpleString()
    return ordered.mapInArrow(work, f"a {kind}, b {kind}, key binary, n_shingles long")


def candidate_pairs(signed: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (``a`` < ``b``) of documents that are neighbours in some sorted order."""
    spark = signed.sparkSession
    found = run_folder(spark, "near-duplicate-neighbours")
    ordered = _sorted_orders(signed).repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    _neighbours(ordered, percent).write.parquet(found)
    found = spark.read.parquet(found)
    # A few rows per partition: neighbours that a partition boundary separates meet here.
    edges = (found.where("b is null").select("key", F.col("a").alias("doc_id"), "n_shingles").distinct()
             .coalesce(1).sortWithinPartitions("key", "doc_id"))
    pairs = found.where("b is not null").select("a", "b").union(
        _neighbours(edges, percent).where("b is not null").select("a", "b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()


def _confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have a Jaccard similarity of at least ``percent`` / 100."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"), shingle_words)
        offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        values = np.concatenate(sets).view(np.int64) if sets else np.empty(0, np.int64)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
            ["doc_id", "shingles"])
    spark = docs.sparkSession
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    kind = docs.schema["doc_id"].dataType.simpleString()
    path = run_folder(spark, "near-duplicate-shingles")
    # A shuffle join at every size: the list of candidates grows with the corpus.
    docs.join(wanted.hint("merge"), "doc_id").mapInArrow(map_texts(work), f"doc_id {kind}, shingles array<long>").write.parquet(path)
    sets = spark.read.parquet(path)
    both = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b")
            .where(100 * both >= percent * (F.size("sa") + F.size("sb") - both)).select("a", "b"))


def _joined_groups(signed: DataFrame, pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Columns ``node`` and ``component`` for groups that an exact search joins.

    ``signed`` has each document's ``component`` so far, and ``pairs`` the candidates it came from. Only groups
    with a candidate in another group are searched: where a link was missed, other documents stood between its
    two ends in every sorted order, and they are candidates of both.
    """
    groups = signed.select("doc_id", "component")
    apart = (pairs.join(groups.toDF("a", "from"), "a").join(groups.toDF("b", "to"), "b").where("from != to")
             .select(F.explode(F.array("from", "to")).alias("component")).distinct())
    again = signed.join(apart, "component").select("doc_id", "set_key", "component").checkpoint()
    path = run_folder(docs.sparkSession, "near-duplicate-groups-apart")
    # A shuffle join at every size: the list of these documents grows with the corpus.
    full_sets(docs.join(again.select("doc_id", "set_key").hint("merge"), "doc_id"), shingle_words).write.parquet(path)
    links = similar_links(docs.sparkSession.read.parquet(path), percent)
    groups = again.select("set_key", "component")
    return connected_components(links.join(groups.toDF("a", "from"), "a").join(groups.toDF("b", "to"), "b"), "from", "to")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``n_shingles`` and ``component_id``, one row per distinct id.

    Documents are linked when their sets of ``shingle_words``-word shingles
    (words split at ASCII white space, A-Z lower-cased) have a Jaccard
    similarity of at least ``percent`` / 100. ``component_id`` is the smallest
    id reachable over links, the document's own where it has none. Copies
    share one signature, so a group of any size is compared once.

    A text with fewer words than a shingle is a single shingle; one without
    words, or a null text, has no shingles and is linked with nothing. Rows
    that repeat an id count as one document, which any of its texts can link;
    a null id is never linked and keeps a null component. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    path = run_folder(spark, "near-duplicate-signatures")
    signatures(docs, shingle_words).write.parquet(path)
    signed = spark.read.parquet(path)
    linkable = signed.where("doc_id is not null and n_shingles > 0")
    classes = linkable.groupBy("set_hash").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("set_key").alias("set_key"), F.first("signature").alias("signature"))
    copies = (linkable.select("set_hash", F.col("doc_id").alias("a"))
              .join(classes.select("set_hash", F.col("doc_id").alias("b")), "set_hash").where("a != b").select("a", "b"))
    pairs = candidate_pairs(classes, percent).checkpoint()
    components = connected_components(_confirmed(pairs, docs, shingle_words, percent).unionByName(copies))

    def with_component(rows: DataFrame) -> DataFrame:
        return (rows.join(components, F.col("doc_id") == F.col("node"), "left")
                .select(*rows.columns, F.coalesce("component", "doc_id").alias("component")))
    joined = _joined_groups(with_component(classes.select("doc_id", "set_key")).checkpoint(), pairs, docs, shingle_words, percent)
    sizes = signed.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return (with_component(sizes).join(joined.toDF("component", "component_id"), "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "component").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Columns and the rules for odd rows are those of :func:`near_duplicate_groups`;
    rows with a null id stay.
    """
    # Stored first, so that the size of the list is known when the join is planned.
    path = run_folder(docs.sparkSession, "near-duplicates-to-drop")
    (near_duplicate_groups(docs, shingle_words, percent, id_col, text_col)
     .where("doc_id != component_id").select(F.col("doc_id").alias(id_col)).write.parquet(path))
    return docs.join(docs.sparkSession.read.parquet(path), id_col, "left_anti").select(docs.columns)
