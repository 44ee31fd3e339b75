"""Interleave the sources of a corpus so that every stretch of it has the target mix.

Sources are read in blocks. A source with weight w should have had w * t
blocks after t of them. Its block number i is released at i / w and due
by (i + 1) / w, both rounded outwards to whole blocks. Of the blocks released,
the one due first goes next. All deadlines can be met, so no source is ever a
whole block ahead of or behind its weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.session import run_folder

# Documents in a block.
BLOCK_DOCS = 8
# Documents of a source that are put in order together.
_RUN_DOCS = 2_000
# Consecutive blocks of the schedule that are put in order together, and how many such stretches one task takes.
_STRETCH = 1_000
_STRETCHES_PER_TASK = 4


def smoothed_weights(docs: DataFrame, exponent: float = 0.7, source_col: str = "source") -> DataFrame:
    """Columns ``source`` and ``weight``: each source's number of documents to the power of ``exponent``.

    An exponent under 1 gives small sources more than their share of the corpus.
    """
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def _guess_start(stretches: DataFrame) -> DataFrame:
    """``start``: how many blocks each source has probably had before the stretch.

    All those due by then, and of the others released, those due first.
    """
    before = f"stretch * {_STRETCH}"
    return (stretches.withColumn("had", F.expr(f"transform(sources, s -> floor({before} * s.weight / total))"))
            .withColumn("next", F.expr(f"""transform(sources, (s, i) -> struct(
                floor(had[i] * total / s.weight) >= {before} as early, ceil((had[i] + 1) * total / s.weight) as due, i as source_at))"""))
            .withColumn("last", F.expr(f"get(array_sort(next), cast({before} - aggregate(had, 0L, (n, h) -> n + h) - 1 as int))"))
            .withColumn("start", F.expr("transform(had, (h, i) -> if(coalesce(next[i] <= last, false), h + 1, h))"))
            .drop("had", "next", "last"))


def _schedule_stretch(stretches: DataFrame) -> DataFrame:
    """``run``: the ``plan`` of each stretch from its ``start``, and how many blocks each source has had after it (``done``)."""
    # The next block is the one due first among those released.
    step = """
        transform(array(array_min(transform(sources, (s, i) -> struct(
            floor(state.done[i] * total / s.weight) > t as early,
            ceil((state.done[i] + 1) * total / s.weight) as due, i as source_at))).source_at), chosen ->
        struct(transform(state.done, (n, i) -> if(i = chosen, n + 1, n)) as done,
               concat(state.plan, array(struct(chosen as source_at, state.done[chosen] as block))) as plan))[0]"""
    return stretches.withColumn("run", F.expr(f"""
        aggregate(sequence(stretch * {_STRETCH}, least(length, (stretch + 1) * {_STRETCH}) - 1),
                  struct(start as done, cast(array() as array<struct<source_at:int,block:bigint>>) as plan), (state, t) -> {step})"""))


def block_schedule(sources: DataFrame) -> DataFrame:
    """Which block comes when: ``source``, its ``block`` and the ``time``, both from 0.

    ``sources`` has ``source``, ``weight`` (above 0) and ``blocks``; the schedule ends when each source must have had that many.
    Weights are not rounded, so the mix is as close to them after millions of blocks as at the start.

    Stretches of the schedule are made side by side, each from a guess of what came before it. Those whose guess differs
    from where the stretch before ended are made again from there, until all fit together. The result is the schedule made
    in one go. A wrong guess is forgotten once the blocks concerned are due, so few stretches need another try.
    """
    spark = sources.sparkSession
    path = run_folder(spark, "mixture-sources")
    (sources.agg(F.sort_array(F.collect_list(F.struct(F.col("weight").cast("double").alias("weight"), "source", "blocks"))).alias("sources"))
     .where("size(sources) > 0").withColumn("total", F.expr("aggregate(sources, 0D, (n, s) -> n + s.weight)"))
     .withColumn("length", F.expr("array_max(transform(sources, s -> ceil(s.blocks * total / s.weight)))"))
     .withColumn("stretches", F.expr(f"(length + {_STRETCH - 1}) div {_STRETCH}")).write.parquet(path))
    listed = spark.read.parquet(path)
    count = listed.agg(F.max("stretches")).first()[0] or 0
    tasks = count // _STRETCHES_PER_TASK + 1
    stretches = listed.where("length > 0").select(
        "sources", "total", "length", F.explode(F.expr("sequence(0L, stretches - 1)")).alias("stretch"))
    made = _schedule_stretch(_guess_start(stretches.repartition(tasks, "stretch")))
    while True:
        path = run_folder(spark, "mixture-stretches")
        made.write.parquet(path)
        made = spark.read.parquet(path)
        ended = made.select((F.col("stretch") + 1).alias("stretch"), F.col("run.done").alias("right_start"))
        misfits = made.select("stretch", "start").join(ended, "stretch").where("start != right_start").select("stretch", "right_start")
        if misfits.isEmpty():
            break
        again = (made.drop("run", "start").join(misfits, "stretch").withColumnRenamed("right_start", "start").repartition(tasks, "stretch"))
        made = made.join(misfits, "stretch", "left_anti").unionByName(_schedule_stretch(again))
    return (made.select("sources", "stretch", F.posexplode("run.plan").alias("at", "turn"))
            .select(F.expr("sources[turn.source_at].source").alias("source"), "turn.block",
                    (F.col("stretch") * _STRETCH + F.col("at")).alias("time")))


def mix_sources(docs: DataFrame, weights: DataFrame, key: str = "doc_id", source_col: str = "source",
                block_docs: int = BLOCK_DOCS, seed: int = 0) -> DataFrame:
    """``docs`` with ``position``, their place in the mixture from 0, and ``epoch``, how often they came before.

    Every document of a weighted source appears. Where a source runs out
    before the last one has been read once, it starts anew, so the mix holds to the end. Documents
    within a source are in random order. Positions have no gaps.

    ``weights`` has ``source`` and ``weight``; null is a source like any other. Sources that it lacks, or
    gives no positive weight, have no place in the mixture. Repeated rows count separately.
    Columns of ``docs`` named ``position`` or ``epoch`` are replaced.
    """
    docs = docs.drop("position", "epoch")
    docs = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"),
                       F.col(f"`{source_col}`").alias("source"), F.xxhash64(F.lit(seed), F.col(f"`{key}`")).alias("draw"))
    sizes = docs.groupBy("source").agg(F.count("*").alias("n"))
    weighted = (weights.where("weight > 0").groupBy(F.col("source").alias("of")).agg(F.sum("weight").alias("weight"))
                .join(sizes, F.expr("source <=> of")).select("source", "weight", F.expr(f"(n + {block_docs - 1}) div {block_docs}").alias("blocks")))
    path = run_folder(docs.sparkSession, "mixture-schedule")
    block_schedule(weighted).write.parquet(path)
    schedule = docs.sparkSession.read.parquet(path).toDF("of", "at", "time")
    plan = (schedule.groupBy("of").agg(((F.max("at") + 1) * block_docs).alias("places"))
            .join(sizes, F.expr("source <=> of")).select("source", "n", "places")
            .withColumn("number", F.row_number().over(Window.orderBy("source"))))  # one row per source
    # Order each source by its draws in runs of bounded size; a run starts where those before it end.
    placed = (docs.join(F.broadcast(plan.withColumnRenamed("source", "of")), F.expr("source <=> of"))
              .select("record", "draw", "number", "n", "places", F.expr(f"pmod(draw, greatest(1L, n div {_RUN_DOCS}))").alias("run")))
    run = ["number", "run"]
    earlier = Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy(*run, "n", "places").agg(F.count("*").alias("docs"))
            .withColumn("ahead", F.coalesce(F.sum("docs").over(earlier), F.lit(0))))
    # Each run gets the times of its blocks, by epoch, so that documents are moved once only.
    numbered = (schedule.join(F.broadcast(plan.select("source", "number")), F.expr("source <=> of"))
                .select("number", F.col("at").alias("block"), "time"))
    times = (runs.withColumn("epoch", F.explode(F.expr("sequence(0L, (places - 1 - ahead) div n)")))
             .withColumn("first", F.expr("ahead + epoch * n"))
             .withColumn("block", F.explode(F.expr(
                 f"sequence(first div {block_docs}, least(first + docs - 1, places - 1) div {block_docs})")))
             .join(numbered, ["number", "block"])
             .groupBy(*run, "ahead", "epoch").agg(F.sort_array(F.collect_list(F.struct("block", "time"))).alias("blocks"))
             .groupBy(*run, "ahead").agg(F.sort_array(F.collect_list(F.struct("epoch", "blocks"))).alias("epochs")))
    rank = F.row_number().over(Window.partitionBy(*run).orderBy("draw")) - 1
    return (placed.withColumn("rank", rank).join(times, run)
            .withColumn("rank", F.col("ahead") + F.col("rank"))
            .withColumn("epoch", F.explode(F.expr("sequence(0L, (places - 1 - rank) div n)")))
            .withColumn("nth", F.expr("rank + epoch * n"))
            .withColumn("blocks", F.expr("epochs[cast(epoch as int)].blocks"))
            .withColumn("time", F.expr(f"blocks[cast(nth div {block_docs} - blocks[0].block as int)].time"))
            .withColumn("position", F.expr(f"time * {block_docs} + nth % {block_docs}"))
            .select("record.*", "position", "epoch"))
