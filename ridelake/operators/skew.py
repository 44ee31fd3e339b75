"""Joins and rankings that stay balanced when one key holds a large share of rows.

A corporate pass, a big city or a placeholder vehicle id can hold a third of
all rows. A plain shuffle join or window on such a key sends them all to one
task. The helpers below split those keys over several tasks and only ever
broadcast tables whose row count has a fixed upper bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.session import checkpoint_root

# A key counts as hot when it holds at least this many rows ...
HOT_KEY_ROWS = 200_000
# ... and only the hottest keys up to this many are salted; the broadcast list
# of hot keys therefore never exceeds this many rows. Keys beyond it fall back
# to the adaptive skew-join split.
MAX_HOT_KEYS = 10_000


def hot_keys(counts: DataFrame, key: str, count_col: str,
             threshold: int = HOT_KEY_ROWS, limit: int = MAX_HOT_KEYS) -> DataFrame:
    """At most ``limit`` keys with ``count_col >= threshold``, and how many tasks to spread each over.

    A task gets about ``threshold`` rows of a key, however many the key has.
    """
    return (counts.where(F.col(key).isNotNull() & (F.col(count_col) >= threshold))
            .orderBy(F.desc(count_col), F.asc(key))
            .limit(limit)
            .select(key, F.ceil(F.col(count_col) / threshold).cast("int").alias("_fanout")))


def salted_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame,
                how: str = "left") -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``key``, spreading hot keys over tasks.

    ``hot`` lists hot keys with a ``_fanout`` (see :func:`hot_keys`); it is
    bounded, so it is broadcast. Rows of ``big`` with a hot key get a salt from
    a hash of the whole row, and the matching rows of ``small`` are copied once
    per salt value, so each (key, salt) pair meets exactly once.
    """
    hot_b = F.broadcast(hot)
    big_s = (big.join(hot_b, key, "left")
             .withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]),
                                         F.coalesce(F.col("_fanout"), F.lit(1))))
             .drop("_fanout"))
    small_s = (small.join(hot_b, key, "left")
               .withColumn("_salt", F.explode(F.sequence(
                   F.lit(0), F.coalesce(F.col("_fanout"), F.lit(1)) - 1)))
               .drop("_fanout"))
    return big_s.join(small_s, [key, "_salt"], how).drop("_salt")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", buckets: int = 16,
                    bucket_key: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a deterministic total order).

    Ranks first inside (group, hash bucket) so a huge group is sorted by many
    tasks, keeps k candidates per bucket, then ranks the candidates per group.
    """
    bucket_cols = [F.col(c) for c in (bucket_key or df.columns)]
    staged = df.withColumn("_bucket", F.pmod(F.xxhash64(*bucket_cols), F.lit(buckets)))
    w1 = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = (staged.withColumn("_r", F.row_number().over(w1))
                  .where(F.col("_r") <= k).drop("_r", "_bucket"))
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(w2))
            .where(F.col(rank_col) <= k))


# monotonically_increasing_id keeps the row index within a partition in its low 33 bits.
_ROW_INDEX_BITS = 33


def positions_within(df: DataFrame, group: list[str], order: list[str],
                     name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row within its group, by ``order``.

    A window over the group would sort a group holding a third of all rows in
    one task. Instead the rows are range-partitioned on (group, order), which
    splits a big group over many tasks, and sorted within each partition; a
    row's id then counts its place in the partition. The ids are fixed by a
    checkpoint, and a table with one row per (partition, group) run gives the
    number of the group's rows in earlier partitions.
    """
    checkpoint_root(df.sparkSession)
    keys = [*group, *order]
    ranged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", _ROW_INDEX_BITS))
              .checkpoint())
    runs = ranged.groupBy("_part", *group).agg(F.count("*").alias("_n"),
                                               F.min("_mid").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*[F.col(c).alias(f"_r_{c}") for c in ["_part", *group]], "_first",
                       F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    cond = F.col("_part") == F.col("_r__part")
    for c in group:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    # One row per (partition, group) run: adaptive execution broadcasts it when
    # its measured size is small, else the join stays a shuffle join.
    joined = ranged.join(runs, cond)
    pos = F.col("_before") + F.col("_mid") - F.col("_first") + 1
    return joined.select(*df.columns, pos.alias(name))


def skew_safe_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                   threshold: int = HOT_KEY_ROWS, limit: int = MAX_HOT_KEYS) -> DataFrame:
    """Join ``big`` to a table with few rows per ``key``, salting the hottest keys of ``big``.

    Counts ``big`` per key (aggregated before the shuffle) to find the hot keys.
    """
    counts = big.groupBy(key).agg(F.count("*").alias("_rows"))
    hot = hot_keys(counts, key, "_rows", threshold, limit)
    return salted_join(big, small, key, hot, how)


def running_totals(rows: DataFrame, group: list[str], part: str | None, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add running totals of each group by ``part`` and ``order``: each row's value and all before it.

    ``part`` divides a group into stretches that follow each other in ``order``, such as
    days. Each is added up on its own and starts from the sum of the earlier
    ones, so a group with a large share of all rows is split over many tasks. Group columns aren't NULL.
    Without a ``part``, each group is added up by one task, and rows that are already together by group aren't moved.
    """
    if part is None:
        whole = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumns({name: F.sum(value).over(whole) for name, value in totals.items()})
    values = {f"_v_{name}": value for name, value in totals.items()}
    rows = rows.withColumns(values)
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*group, part).agg(*[F.sum(v).alias(v) for v in values])
              .select(*group, part, *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_b{v}") for v in values]))
    within = Window.partitionBy(*group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumns({name: F.sum(f"_v_{name}").over(within) for name in totals}).join(before, [*group, part])
    return summed.withColumns({name: F.col(name) + F.col(f"_b_v_{name}") for name in totals}).drop(
        *values, *[f"_b{v}" for v in values])
