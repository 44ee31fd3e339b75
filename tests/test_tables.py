"""Day-partitioned writes: keep other days, full rebuilds, keyed upserts and incremental refresh."""

import os

from pyspark.sql import functions as F

from ridelake.operators.allocation import build_mart
from ridelake.operators.dedup import distinct_passes, distinct_rides
from ridelake.plans.warehouse import Warehouse, build_models, refresh_days
from ridelake.schemas import MART_COLUMNS, RIDE_SCHEMA
from ridelake.sources.tables import read_by_day, upsert_table, write_by_day, write_distinct_by_day
from tests import fixtures as fx


def _ids(df):
    return sorted((r["ride_id"] or "") for r in df.collect())


def test_dynamic_overwrite_keeps_other_days(spark, scratch):
    path = os.path.join(scratch, "rides")
    rides = distinct_rides(fx.rides_raw(spark))
    write_by_day(rides, path, "time_ride_start")
    only_r03 = rides.where("ride_id = 'r03'")
    write_by_day(only_r03, path, "time_ride_start")
    # 2024-03-02 now holds r03 alone; 2024-03-01 and the NULL day are untouched.
    assert _ids(read_by_day(spark, path, RIDE_SCHEMA)) == ["r01", "r02", "r03", "r05", "r10"]
    write_by_day(only_r03, path, "time_ride_start")
    assert _ids(read_by_day(spark, path, RIDE_SCHEMA)) == ["r01", "r02", "r03", "r05", "r10"]
    write_by_day(rides.limit(0), path, "time_ride_start")
    assert read_by_day(spark, path, RIDE_SCHEMA).count() == 5
    write_by_day(only_r03, path, "time_ride_start", full_refresh=True)
    assert _ids(read_by_day(spark, path, RIDE_SCHEMA)) == ["r03"]


def test_upsert_by_key(spark, scratch):
    path = os.path.join(scratch, "rides")
    rides = distinct_rides(fx.rides_raw(spark))
    write_by_day(rides, path, "time_ride_start")
    new = distinct_rides(fx.rides_raw(spark, [
        ("r05", "v3", "ebike", "2024-03-04 10:00:00", "2024-03-04 10:05:00", 4.1, 52.1, 52.2, 4.2,
         "7.00", None, "Alba")]))
    upsert_table(spark, path, RIDE_SCHEMA, new, "ride_id", "time_ride_start")
    stored = read_by_day(spark, path, RIDE_SCHEMA)
    assert stored.count() == 10
    r05 = stored.where("ride_id = 'r05'").collect()
    assert len(r05) == 1 and str(r05[0]["gross_amount"]) == "7.00"


def test_incremental_refresh_equals_rebuild(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    first = fx.RIDES[:6]
    later = fx.RIDES[6:] + [("r11", "v7", "bike", "2024-03-03 09:00:00", "2024-03-03 09:05:00",
                             4.1, 52.1, 52.2, 4.2, "1.00", "p1", "Alba")]
    fx.rides_raw(spark, first).write.mode("append").parquet(wh.raw_path("rides_raw"))
    fx.passes_raw(spark, fx.PASSES[:2]).write.mode("append").parquet(wh.raw_path("pass_purchases_raw"))
    build_models(wh)
    new_rides, new_passes = fx.rides_raw(spark, later), fx.passes_raw(spark, fx.PASSES[2:])
    new_rides.write.mode("append").parquet(wh.raw_path("rides_raw"))
    new_passes.write.mode("append").parquet(wh.raw_path("pass_purchases_raw"))
    refresh_days(wh, new_rides, new_passes)
    expected = build_mart(distinct_rides(wh.rides_raw()), distinct_passes(wh.passes_raw()))
    got = sorted(tuple(r) for r in wh.mart().select(*MART_COLUMNS).collect())
    assert got == sorted(tuple(r) for r in expected.collect())


def _files(path):
    return {os.path.join(folder, f): os.path.getmtime(os.path.join(folder, f))
            for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_upsert_rewrites_only_days_it_changes(spark, scratch):
    path = os.path.join(scratch, "rides")
    write_by_day(distinct_rides(fx.rides_raw(spark)), path, "time_ride_start")
    before = _files(path)
    # r10 had no start, so its old day is left empty; r03's day keeps other rides; 1 March is not touched.
    new = distinct_rides(fx.rides_raw(spark, [
        ("r10", "v6", "scooter", "2024-03-05 10:00:00", None, 4.1, 52.1, 52.2, 4.2, "1.50", None, "Alba"),
        ("r03", "v2", "scooter", "2024-03-05 08:05:00", None, 4.1, 52.1, 52.2, 4.2, "1.00", "p1", "Alba"),
        (None, "v2", "scooter", "2024-03-05 08:05:00", None, 4.1, 52.1, 52.2, 4.2, "1.00", "p1", "Alba")]))
    for _ in range(2):  # the second run finds its own rows and replaces them; only the ride without an id is added again
        upsert_table(spark, path, RIDE_SCHEMA, new, "ride_id", "time_ride_start")
    stored = read_by_day(spark, path, RIDE_SCHEMA, keep_day=True)
    days = {str(r["partition_day"]): r["n"] for r in stored.groupBy("partition_day").agg(F.count("*").alias("n")).collect()}
    assert days == {"2024-03-01": 3, "2024-03-02": 5, "2024-03-05": 4}
    kept = {f for f, changed in _files(path).items() if before.get(f) == changed}
    assert kept == {f for f in before if "2024-03-01" in f}


def test_refresh_reads_and_writes_only_days_it_changes(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))

    def rides(*rows):
        return fx.rides_raw(spark, [(i, "v1", "bike", f"{day} 09:00:00", f"{day} 09:05:00", 4.1, 52.1, 52.2, 4.2, "1.00", p, "Alba")
                                    for i, day, p in rows])
    history = rides(("a", "2024-03-01", "p1"), ("b", "2024-03-02", "p2"), ("c", "2024-03-03", None), ("d", "2024-03-04", "p1"))
    history.write.parquet(wh.raw_path("rides_raw"))
    fx.passes_raw(spark, fx.PASSES[:3]).write.parquet(wh.raw_path("pass_purchases_raw"))
    build_models(wh)
    # A day the batch has nothing to do with can't even be read.
    for name in _files(wh.rides_dwh_path):
        if "2024-03-02" in name or "2024-03-03" in name:
            with open(name, "wb") as file:
                file.write(b"not a table")
    batch = rides(("e", "2024-03-04", "p1"))
    for _ in range(2):  # a batch that is folded in again changes nothing
        refresh_days(wh, batch, fx.passes_raw(spark, []))
    expected = build_mart(distinct_rides(history.unionByName(batch)), distinct_passes(wh.passes_raw()))
    assert sorted(map(str, wh.mart().select(*MART_COLUMNS).collect())) == sorted(map(str, expected.collect()))


def test_a_refresh_leaves_stored_rides_where_they_are(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    fx.rides_raw(spark).write.parquet(wh.raw_path("rides_raw"))
    fx.passes_raw(spark).write.parquet(wh.raw_path("pass_purchases_raw"))
    build_models(wh)
    before = _files(wh.rides_dwh_path)
    # Made up for the test: two rides that differ only in which of two fields is missing, one of them twice.
    new = [("n1", "x", None, "2024-03-01 09:00:00", None, 4.1, 52.1, 52.2, 4.2, "1.00", None, "Alba"),
           ("n1", None, "x", "2024-03-01 09:00:00", None, 4.1, 52.1, 52.2, 4.2, "1.00", None, "Alba")]
    batch = fx.rides_raw(spark, [*fx.RIDES, *new, new[0]])
    for _ in range(2):
        refresh_days(wh, batch, fx.passes_raw(spark))
    assert before.items() <= _files(wh.rides_dwh_path).items()
    expected = distinct_rides(fx.rides_raw(spark, [*fx.RIDES, *new]))
    assert sorted(map(str, wh.rides_dwh().collect())) == sorted(map(str, expected.collect()))


def test_a_large_day_is_stored_by_several_tasks_without_copies(spark, scratch):
    # Made up for the test: 600 rides of one day and 30 without a start, each twice.
    rows = [(f"r{i}", None, "bike", "2024-03-01 09:00:00" if i < 600 else None, None, 4.1, 52.1, 52.2, 4.2, "1.00", None, "Alba")
            for i in range(630)]
    rides = fx.rides_raw(spark, rows + rows).select(*RIDE_SCHEMA.fieldNames())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_distinct_by_day(rides, os.path.join(scratch, "rides"), "time_ride_start", rows_per_task=100)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = read_by_day(spark, os.path.join(scratch, "rides"), RIDE_SCHEMA)
    assert stored.count() == stored.distinct().count() == 630
    assert len([f for f in _files(os.path.join(scratch, "rides")) if "2024-03-01" in f]) > 1
