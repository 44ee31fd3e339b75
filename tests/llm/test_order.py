"""Sharding and source mixing: nothing lost, laws kept."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ridelake.llm.mixing import block_schedule, mix_sources, smoothed_weights
from ridelake.llm.sharding import shard_of, shuffle_buckets, shuffle_into_shards, write_shards
from tests.llm import corpus


def _rows():
    rows = [(i, corpus.text(5, i), "abc"[min(i % 7, 2)]) for i in range(300)]
    return rows + rows[:20] + [(None, "no id", None)] * 15 + corpus.odd_rows()


def test_every_record_gets_its_own_slot(spark, scratch):
    docs = corpus.frame(spark, _rows()).withColumn("slot", F.lit("old")).withColumn("bucket", F.lit(1))
    sharded = shuffle_into_shards(docs, shards=5, bucket_bytes=2_000).select("doc_id", "text", "source", "bucket", "shard", "slot")
    write_shards(sharded, f"{scratch}/shards")
    got = spark.read.parquet(f"{scratch}/shards").collect()
    assert Counter((r.doc_id, r.text, r.source) for r in got) == Counter(_rows())
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append((r.slot, r.doc_id))
    assert set(slots) <= set(range(5))
    for places in slots.values():
        places.sort(key=lambda p: p[0])
        assert [s for s, _ in places] == list(range(len(places)))
        ids = [i for _, i in places if i is not None]
        assert ids != sorted(ids)
    assert shuffle_into_shards(docs.limit(0), 5).count() == 0


def test_slots_do_not_depend_on_the_order_of_arrival(spark):
    rows = spark.range(2_000).select(F.struct("id").alias("record"), (F.col("id") % 5).cast("int").alias("shard"),
                                     F.xxhash64(F.col("id") % 700).alias("draw"), F.col("id").alias("row"))
    orders = [rows, rows.orderBy(F.desc("row")), rows.repartition(7, F.rand(3))]
    first, *others = [{r.id: (r.shard, r.slot) for r in shuffle_buckets(some, 3).collect()} for some in orders]
    assert len(first) == len(set(first.values())) == 2_000 and all(other == first for other in others)


def test_one_more_shard_takes_keys_only_into_itself(spark):
    rows = spark.range(4000).select(*[shard_of("id", n).alias(f"s{n}") for n in (7, 8)]).collect()
    assert all(r.s8 in (r.s7, 7) for r in rows)
    assert all(400 < n < 620 for n in Counter(r.s8 for r in rows).values())


def _schedule(spark, sources):
    """The source of each block in turn, after checking that blocks and times have no gaps."""
    plan = block_schedule(spark.createDataFrame(sources, "source string, weight double, blocks long")).collect()
    plan.sort(key=lambda r: r.time)
    assert [r.time for r in plan] == list(range(len(plan)))
    had = Counter()
    for r in plan:
        assert r.block == had[r.source]
        had[r.source] += 1
    return [r.source for r in plan]


def test_schedule_stays_within_a_block_of_every_weight(spark):
    weights = {"a": 50, "b": 30, "c": 13, None: 7}
    order = _schedule(spark, [(s, float(n), n) for s, n in weights.items()])
    assert len(order) == 100 and Counter(order) == weights
    for source, n in weights.items():
        had = 0
        for t in range(100):
            had += order[t] == source
            assert abs(had - n * (t + 1) / 100) < 1


def test_schedule_keeps_small_and_uneven_weights_to_its_end(spark):
    weights = {"most": 7_000.4, "some": 2_996.6, "few": 3.0}  # "few" has one block in 3,333
    order = _schedule(spark, [(s, w, int(w)) for s, w in weights.items()])
    had, total = Counter(), sum(weights.values())
    for t, source in enumerate(order):
        had[source] += 1
        assert all(abs(had[s] - w * (t + 1) / total) < 1 for s, w in weights.items())


def test_schedule_of_many_stretches_is_the_one_made_in_one_go(spark):
    rng = random.Random(4)
    weights = {f"s{i:02}": rng.paretovariate(0.5) for i in range(25)}
    total = sum(weights.values())
    order = _schedule(spark, [(s, w, int(w * 9_000 / total) + 1) for s, w in weights.items()])
    assert len(order) > 9_000
    had, ranked = Counter(), sorted(weights, key=lambda s: (weights[s], s))
    total = sum(weights[s] for s in ranked)
    for t, source in enumerate(order):
        due = {s: (math.floor(had[s] * total / weights[s]) > t, math.ceil((had[s] + 1) * total / weights[s])) for s in ranked}
        assert source == min(ranked, key=due.get)
        had[source] += 1
        assert all(abs(had[s] - w * (t + 1) / total) < 1 for s, w in weights.items())


def test_mixture_leaves_no_gap_for_a_source_without_documents(spark):
    docs = corpus.frame(spark, [(i, "text", "ab"[i % 2]) for i in range(100)])
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("none", 3.0), ("never", 0.0)], "source string, weight double")
    assert sorted(r.position for r in mix_sources(docs, weights).collect()) == list(range(mix_sources(docs, weights).count()))


def test_mixture_has_all_documents_and_no_gaps(spark):
    docs = corpus.frame(spark, _rows()).withColumn("rank", F.lit(0)).withColumn("position", F.lit(-1))
    mixed = mix_sources(docs, smoothed_weights(docs), block_docs=4)
    rows = mixed.collect()
    assert sorted(r.position for r in rows) == list(range(len(rows)))
    assert Counter((r.doc_id, r.text, r.source) for r in rows if r.epoch == 0) == Counter(_rows())
    empty = docs.limit(0)
    assert mix_sources(empty, smoothed_weights(empty)).count() == 0
    only = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    assert {r.source for r in mix_sources(docs, only).collect()} == {"a"}


def test_mixing_moves_each_document_once(spark, capsys):
    docs = corpus.frame(spark, _rows())
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables too large to broadcast
    try:
        mix_sources(docs, smoothed_weights(docs)).explain("formatted")
    finally:
        spark.conf.set(threshold, before)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*record#", capsys.readouterr().out)
    assert len(moved) == 1
