"""The mart's pass-share allocation and the city reports on a hand-checked ten-ride example."""

import datetime as dt
from decimal import Decimal

from ridelake.operators import allocation, quality, reports
from ridelake.operators.dedup import distinct_passes, distinct_rides
from tests import fixtures as fx


def _tables(spark, rides=fx.RIDES, passes=fx.PASSES):
    return (distinct_rides(fx.rides_raw(spark, rides)), distinct_passes(fx.passes_raw(spark, passes)))


def _mart(spark, **kw):
    r, p = _tables(spark)
    return {row["ride_id"]: row for row in allocation.build_mart(r, p, **kw).collect()}


def test_mart_rows(spark):
    m = _mart(spark)
    assert len(m) == 10
    assert m["r01"]["amount_pass"] == Decimal("0") and m["r01"]["ride_mins"] == 10
    assert m["r02"]["ride_mins"] == 4 and m["r02"]["amount_pass"] == Decimal("3")
    assert m["r03"]["ride_day"] == dt.date(2024, 3, 2) and m["r03"]["amount_pass"] == Decimal("3")
    assert m["r04"]["amount_pass"] is None
    assert m["r05"]["ride_day"] == dt.date(2024, 3, 1) and m["r05"]["ride_hour"] == 23
    assert m["r06"]["amount_ride"] is None and m["r06"]["amount_pass"] == Decimal("5")
    assert m["r07"]["ride_mins"] is None and m["r07"]["amount_pass"] == Decimal("3")
    assert m["r08"]["ride_mins"] == -1
    assert m["r09"]["amount_pass"] is None
    assert m["r10"]["ride_day"] is None and m["r10"]["amount_pass"] == Decimal("0")


def test_salted_join_gives_the_same_mart(spark):
    # Every pass counts as hot here, so all pass rides take the salted path.
    assert _mart(spark, hot_threshold=1) == _mart(spark)


def test_repeated_pass_row_multiplies_rides(spark):
    passes = fx.PASSES + [("p1", "2024-03-01 07:00:00", "12.00")]
    r, p = _tables(spark, passes=passes)
    mart = allocation.build_mart(r, p)
    assert mart.count() == 13
    shares = sorted(x["amount_pass"] for x in mart.where("ride_id = 'r02'").collect())
    assert shares == [Decimal("3"), Decimal("4")]


def test_late_ride_rewrites_old_shares(spark):
    rides = fx.RIDES + [("r11", "v7", "bike", "2024-03-03 09:00:00", "2024-03-03 09:05:00",
                         4.1, 52.1, 52.2, 4.2, "1.00", "p1", "Alba")]
    r, p = _tables(spark, rides=rides)
    m = {x["ride_id"]: x["amount_pass"] for x in allocation.build_mart(r, p).collect()}
    assert m["r02"] == m["r03"] == m["r07"] == m["r11"] == Decimal("2.25")


def test_city_report(spark):
    r, p = _tables(spark)
    mart = allocation.build_mart(r, p)
    alba = {x["vehicle_type"]: x for x in reports.city_report(mart, "Alba").collect()}
    assert alba["ebike"]["number_of_rides"] == 2
    assert alba["ebike"]["revenue_from_rides"] == 5.0 and alba["ebike"]["revenue_from_pass_purchases"] == 5.0
    assert alba["ebike"]["avg_total_revenue_per_ride"] == 3.0
    assert alba["ebike"]["avg_ride_duration_mins"] == 11.0
    assert alba["scooter"]["number_of_rides"] == 3 and alba["scooter"]["peak_hour"] == 8
    assert alba["ebike"]["peak_hour"] is None
    brio = {x["vehicle_type"]: x for x in reports.city_report(mart, "Brio").collect()}
    assert brio["ebike"]["avg_ride_duration_mins"] == -1.0
    assert brio["scooter"]["avg_ride_duration_mins"] is None and brio["scooter"]["avg_total_revenue_per_ride"] == 4.0
    assert reports.city_report(mart, "alba").count() == 0


def test_per_group_peak_and_map(spark):
    r, p = _tables(spark)
    mart = allocation.build_mart(r, p)
    peaks = {x["vehicle_type"]: x["peak_hour"] for x in reports.city_report_per_group_peak(mart, "Alba").collect()}
    assert peaks == {"ebike": 17, "scooter": 8}
    row = reports.city_report_map(mart, "Brio").collect()[0]
    assert set(row["report"]) == {"ebike", "scooter"}
    assert row["report"]["ebike"]["number_of_rides"] == 1


def test_cities_and_checks(spark):
    r, p = _tables(spark)
    mart = allocation.build_mart(r, p)
    assert reports.cities_array(mart).collect()[0]["cities"] == ["Alba", "Brio", None]
    checks = {(x["model"], x["test"]): x["passed"] for x in quality.key_checks(r, p, mart).collect()}
    assert all(checks.values()) and len(checks) == 6
    refs = [x["ride_id"] for x in quality.unknown_pass_refs(r, p).collect()]
    assert refs == ["r04"]


def test_two_versions_of_a_ride_both_stay(spark):
    rides = fx.RIDES + [("r01", "v1", "scooter", "2024-03-01 08:00:00", "2024-03-01 08:10:00",
                         4.1, 52.1, 52.2, 4.2, "2.50", None, "Alba")]
    r, p = _tables(spark, rides=rides)
    assert r.count() == 11
    dup = quality.duplicate_ride_ids(r).collect()
    assert [(x["ride_id"], x["n"]) for x in dup] == [("r01", 2)]
    versions = quality.ride_versions(r).collect()[0]
    assert versions["differing_columns"] == ["gross_amount"]


def test_ride_versions_name_every_differing_field(spark):
    # Invented versions: one pair differs in fare and end (once NULL), another is a plain repeat.
    first = fx.RIDES[3]
    changed = (*first[:4], None, *first[5:9], "7.00", *first[10:])
    rides = distinct_rides(fx.rides_raw(spark, [first, changed, fx.RIDES[0], fx.RIDES[0]]))
    got = [(r["ride_id"], r["versions"], r["differing_columns"]) for r in quality.ride_versions(rides).collect()]
    assert got == [("r03", 2, ["time_ride_end", "gross_amount"])]


def test_report_map_has_a_key_for_rides_without_a_type(spark):
    untyped = ("u1", "v9", None, *fx.RIDES[0][3:])
    mart = allocation.build_mart(distinct_rides(fx.rides_raw(spark, [untyped])), distinct_passes(fx.passes_raw(spark)))
    assert list(reports.city_report_map(mart, "Alba").collect()[0]["report"]) == ["unknown"]
