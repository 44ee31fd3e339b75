"""Whole jobs and learned outputs checked against brute-force versions, rebuilds and held-out error."""

import csv
import datetime as dt
import decimal
import math
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from ridelake.operators import fares, learning, zones
from ridelake.operators.allocation import build_mart
from ridelake.operators.dedup import distinct_passes, distinct_rides
from ridelake.plans import analytics, ingest
from ridelake.plans.catalog import RideTables
from ridelake.schemas import MART_COLUMNS, RIDE_SCHEMA
from ridelake.sources.csv_lines import parse_source_lines
from ridelake.streaming import jobs as streams
from tests import fixtures as fx

# Accepted text forms of the declared column types, as the loader accepts them.
TIMESTAMP_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?( UTC|[+-]\d{2}:\d{2})?$")
NUMERIC_TEXT = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)$")
FLOAT_TEXT = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def _timestamp(text):
    if not TIMESTAMP_TEXT.match(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace(" UTC", "+00:00").replace("T", " "))
    except ValueError:
        return None
    if value.tzinfo:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _convert(text, kind):
    """(ok, value) of one field under a declared type."""
    if kind == "TIMESTAMP":
        value = _timestamp(text)
        return value is not None, value
    if kind in ("FLOAT", "FLOAT64"):
        return (True, float(text)) if FLOAT_TEXT.match(text) else (False, None)
    if kind == "NUMERIC":
        if not NUMERIC_TEXT.match(text):
            return False, None
        return True, float(decimal.Decimal(text).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP))
    return True, text


def _python_parse(data_dir, spec, prefix):
    """Every data line of a feed parsed with the csv module: {(file, line_no): (ok, values)}."""
    source = spec.source(prefix)
    con = duckdb.connect()
    lines = con.execute(f"SELECT file_path, line_no, line FROM '{data_dir}/landing_lines.parquet'").fetchall()
    out = {}
    for path, line_no, line in lines:
        if not (path.startswith(prefix) and path.endswith("." + spec.file_extension)):
            continue
        if line_no <= spec.skip_leading_rows:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        fields = next(csv.reader([text], delimiter=spec.field_delimiter))
        ok = len(fields) == len(source.columns)
        values = []
        if ok:
            for raw, col in zip(fields, source.columns):
                if raw == "":
                    ok &= col.mode != "REQUIRED"
                    values.append(None)
                    continue
                good, value = _convert(raw, col.type)
                ok &= good
                values.append(value)
        out[(path, line_no)] = (ok, tuple(values) if ok else None)
    return out


def _plain(v):
    return float(v) if isinstance(v, decimal.Decimal) else v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_parsing_matches_csv_module(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    spec = RideTables(spark, data_dir).load_spec
    for prefix, job in (("rides", ingest.parse_ride_lines), ("pass_purchases", ingest.parse_pass_lines)):
        expected = _python_parse(data_dir, spec, prefix)
        got = {}
        for r in job(spark, data_dir).collect():
            values = tuple(_plain(v) for v in r[2:-1])
            got[(r["file_path"], r["line_no"])] = (r["line_ok"], values if r["line_ok"] else None)
        assert got == expected, prefix


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_report_rejects_files_with_bad_lines(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    spec = RideTables(spark, data_dir).load_spec
    bad, seen = set(), set()
    for s in spec.sources:
        for (path, _), (ok, _) in _python_parse(data_dir, spec, s.prefix).items():
            seen.add(path)
            if not ok:
                bad.add(path)
    report = {r["file"]: r for r in ingest.load_landing_files(spark, data_dir).collect()}
    assert seen <= set(report)
    for path, row in report.items():
        assert row["status"] == ("error" if path in bad else "ok"), path
        assert (row["message"] is None) == (path not in bad)
    assert {r["file_path"] for r in ingest.consumed_files(spark, data_dir).collect()} == set(report) - bad
    as_json = {r["file"]: r["report_json"] for r in ingest.load_report_json(spark, data_dir).collect()}
    assert set(as_json) == set(report)
    assert all(j.startswith('{"status":') and '"message":' in j for j in as_json.values())


def _good_lines(spark, data_dir):
    t = RideTables(spark, data_dir)
    good, any_bad = {}, False
    for prefix, table in (("rides", "rides_raw"), ("pass_purchases", "pass_purchases_raw")):
        parsed = parse_source_lines(t.landing_lines(), t.landing_listing(), t.load_spec, prefix)
        bad = parsed.where("NOT line_ok").select("file_path").distinct()
        any_bad |= bad.count() > 0
        good[table] = parsed.join(bad, "file_path", "left_anti").drop("file_path", "line_no", "line_ok")
    return t, good, any_bad


def _rows(df):
    return sorted((tuple(r) for r in df.select(*MART_COLUMNS).collect()), key=str)


def test_whole_jobs_match_rebuilds(spark, small_dir):
    t, good, any_bad = _good_lines(spark, small_dir)
    rides = t.rides_raw().select(*good["rides_raw"].columns).unionByName(good["rides_raw"])
    passes = t.passes_raw().select(*good["pass_purchases_raw"].columns).unionByName(good["pass_purchases_raw"])
    with_new = build_mart(distinct_rides(rides), distinct_passes(passes))
    # The batch job rebuilds only after a clean load; otherwise the mart stays as built from raw.
    after_batch = t.mart() if any_bad else with_new
    assert _rows(ingest.refresh_all(spark, small_dir)) == _rows(after_batch)
    # Streaming ingestion keeps the good files of each batch and refreshes after every batch.
    assert _rows(streams.stream_ingest_and_refresh(spark, small_dir)) == _rows(with_new)
    cols = good["rides_raw"].columns
    appended = streams.ingest_on_arrival(spark, small_dir).select(*cols)
    assert appended.exceptAll(good["rides_raw"]).count() == 0
    assert appended.count() == good["rides_raw"].count()


def test_fare_flags_find_planted_fares(spark):
    # Invented rides: 1.00 and 0.25 per started minute, on passes 0.00 or 1.00, in a big and some small cities.
    def ride(name, seconds, fare, covered=False, city="Alba", kind="scooter"):
        start = dt.datetime(2024, 3, 1, 8)
        return (name, "v1", kind, start, seconds and start + dt.timedelta(seconds=seconds), 4.1, 52.1, 52.1, 4.1,
                fare and decimal.Decimal(fare), "p1" if covered else None, city)

    def price(seconds):
        return f"{1 + 0.25 * math.ceil(seconds / 60):.2f}"
    rows = []
    for i in range(200):
        seconds = 61 + 37 * i % 2400
        rows.append(ride(f"full{i}", seconds, price(seconds), city=["Alba", " alba", "Brio"][i % 3] if i % 20 else f"c{i}",
                         kind="Scooter" if i % 7 == 0 else "scooter"))
        rows.append(ride(f"pass{i}", seconds, "1.00" if i % 5 == 0 else "0.00", covered=True))
    rows.append(ride("day", 86_000, price(86_000)))
    planted = [ride("over", 600, "35.00"), ride("over_small", 600, "35.00", city="c0"), ride("on_pass", 1800, "8.50", covered=True),
               ride("negative", 600, "-1.00"), ride("backwards", -60, "3.00"), ride("short", 20, "1.25"),
               ride("no_end", None, "3.00"), ride("no_fare", 600, None)]
    got = {r["ride_id"]: r["reason"] for r in fares.fare_anomaly_flags(spark.createDataFrame(rows + planted, RIDE_SCHEMA)).collect()}
    assert got == {"over": "unusual_for_group", "over_small": "unusual_for_group", "on_pass": "unusual_for_group",
                   "negative": "negative_fare", "backwards": "fare_without_ride"}


def test_fares_are_compared_without_gathering_the_rides_of_a_group(spark, capsys):
    fares.fare_anomaly_flags(fx.rides_raw(spark).select(*RIDE_SCHEMA.fieldNames())).explain()
    plan = capsys.readouterr().out
    assert re.search(r"BroadcastHashJoin \[on_pass#\d+, type_key#\d+, city_key#\d+\]", plan)
    assert not re.search(r"SortMergeJoin \[on_pass#\d+, type_key#\d+, city_key#\d+\]", plan)


def _blob_ride(rid, lat, lng, city):
    return (rid, "v1", "scooter", "2024-03-01 08:00:00", "2024-03-01 08:10:00",
            lng, lat, lat, lng, "1.00", None, city)


def test_zones_split_separated_blobs(spark):
    # Invented starts: two groups in one city, one cell in another, and unusable rows.
    rows = [_blob_ride(f"n{i}", 52.105 + (i % 3) * 0.01, 4.105 + (i % 2) * 0.01, ["Alba", "alba "][i % 2]) for i in range(30)]
    rows += [_blob_ride(f"s{i}", 52.305 + (i % 2) * 0.01, 4.205, "ALBA") for i in range(10)]
    rows += [_blob_ride(f"b{i}", 48.805, 2.305, "Brio") for i in range(4)]
    faulty = [_blob_ride("x0", 0.0, 0.0, "Alba"), _blob_ride("x1", 4.1, 52.1, "Alba"), _blob_ride("x2", 48.8, 2.3, None),
              _blob_ride("x3", None, 2.3, "Brio")]
    rides = fx.rides_raw(spark, rows + faulty)
    got = {(r["city_key"], r["zone"]): r for r in zones.ride_zone_clusters(rides, zones_per_city=2).collect()}
    assert sorted((k[0], r["rides"], r["cells"]) for k, r in got.items()) == [("alba", 10, 2), ("alba", 30, 6), ("brio", 4, 1)]
    north = next(r for r in got.values() if r["rides"] == 30)
    assert abs(north["center_lat"] - 52.115) < 1e-9 and abs(north["center_lng"] - 4.11) < 1e-9
    of = {r["ride_id"]: (r["city_key"], r["zone"]) for r in zones.ride_zone_assignments(rides, zones_per_city=2).collect()}
    assert len(of) == len(rows) + 4
    assert of["x0"] == of["x1"] == ("alba", None) and of["x2"] == (None, None) and of["x3"] == ("brio", None)
    assert {got[of[f"n{i}"]]["rides"] for i in range(30)} == {30}


def test_duration_model_beats_group_median(spark, data_root):
    mart = RideTables(spark, os.path.join(data_root, "sf0.01")).mart()
    scored = learning.ride_duration_model(mart, analytics.DURATION_TEST_START)
    usable = mart.where("ride_day IS NOT NULL AND ride_mins BETWEEN 0 AND 180")
    cut = F.lit(analytics.DURATION_TEST_START).cast("date")
    train = usable.where(F.col("ride_day") < cut)
    test = usable.where(F.col("ride_day") >= cut)
    medians = {(r["city_name"], r["vehicle_type"]): r["m"] for r in train.groupBy("city_name", "vehicle_type")
               .agg(F.median("ride_mins").alias("m")).collect()}
    overall = train.agg(F.median("ride_mins")).first()[0]
    held_out = [(r["city_name"], r["vehicle_type"], r["ride_mins"]) for r in test.collect()]
    baseline = sum(abs(m - medians.get((c, v), overall)) for c, v, m in held_out) / len(held_out)
    rows = scored.collect()
    assert len(rows) == len(held_out)
    mae = sum(abs(r["ride_mins"] - r["predicted_mins"]) for r in rows) / len(rows)
    assert mae < baseline
