"""Feed discovery, the readiness gate, CSV line parsing and the file loader."""

import dataclasses
import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ridelake.sources import landing, loader
from ridelake.sources.csv_lines import parse_lines, parse_source_lines
from ridelake.sources.file_loads import FileLoads
from ridelake.schemas import RIDES_RAW_SCHEMA
from ridelake.sources.spec import ColumnSpec, LoadSpec, SourceSpec

RIDE_COLS = ["ride_id", "vehicle_id", "vehicle_type", "time_ride_start", "time_ride_end", "lng_start",
             "lat_start", "lat_end", "lng_end", "gross_amount", "pass_purchase_id", "city_name"]
RIDE_TYPES = ["STRING", "STRING", "STRING", "TIMESTAMP", "TIMESTAMP", "FLOAT", "FLOAT", "FLOAT", "FLOAT",
              "NUMERIC", "STRING", "STRING"]

SPEC = LoadSpec(sources=(
    SourceSpec("pass_purchases", "pass_purchases_raw",
               (ColumnSpec("pass_purchase_id", "STRING", "REQUIRED"), ColumnSpec("time_purchase", "TIMESTAMP"),
                ColumnSpec("gross_amount", "NUMERIC"))),
    SourceSpec("rides", "rides_raw",
               tuple(ColumnSpec(n, t, "REQUIRED" if n == "ride_id" else "NULLABLE")
                     for n, t in zip(RIDE_COLS, RIDE_TYPES))),
))

HEADER = ",".join(RIDE_COLS)
GOOD = 'r1,v1,scooter,2024-03-01 08:00:00,2024-03-01 08:10:00.5 UTC,4.1,52.1,52.2,4.2,2.005,p1,"Alba, North"'
QUOTES = 'r2,v1,ebike,2024-03-01T08:00:00+02:00,,4.1,52.1,52.2,4.2,1.00,,"say ""hi"""\r'


def _listing(spark, files):
    rows = [(f, size, dt.datetime(2024, 7, 1)) for f, size in files]
    return spark.createDataFrame(rows, "file_path string, size_bytes bigint, modified_at timestamp")


def _lines(spark, content):
    rows = [(f, i + 1, line) for f, lines in content.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def test_discovery_rules(spark):
    listing = _listing(spark, [("rides_a.csv", 10), ("rides/x.csv", 10), ("old/rides_b.csv", 10),
                               ("rides_c.CSV", 10), ("rides_d.csv.gz", 10), ("pass_purchases_e.csv", 0),
                               ("notes.txt", 5)])
    found = {(r["source_prefix"], r["file_path"]) for r in landing.discover_source_files(listing, SPEC).collect()}
    assert found == {("rides", "rides_a.csv"), ("rides", "rides/x.csv"),
                     ("pass_purchases", "pass_purchases_e.csv")}
    gate = {r["source_prefix"]: (r["n_files"], r["ready"], r["all_ready"])
            for r in landing.source_gate(listing, SPEC).collect()}
    assert gate == {"rides": (2, True, True), "pass_purchases": (1, True, True)}
    only_rides = _listing(spark, [("rides_a.csv", 10)])
    assert {r["all_ready"] for r in landing.source_gate(only_rides, SPEC).collect()} == {False}


def test_parse_lines_types_and_quoting(spark):
    # Made-up feed lines covering quoting, CR line ends, offsets and bad values.
    lines = _lines(spark, {"rides_a.csv": [
        "﻿" + HEADER, GOOD, QUOTES, "", "\r",
        GOOD.replace("2.005", "oops"), "r9,v1,scooter", GOOD.replace("r1,", ",", 1),
        GOOD.replace("2024-03-01 08:00:00", "2024-02-30 08:00:00")]})
    parsed = {r["line_no"]: r for r in parse_lines(lines, SPEC, SPEC.source("rides")).collect()}
    assert sorted(parsed) == [2, 3, 6, 7, 8, 9]
    good = parsed[2]
    assert good["line_ok"] and good["city_name"] == "Alba, North"
    assert good["gross_amount"] == Decimal("2.01")
    assert good["time_ride_end"] == dt.datetime(2024, 3, 1, 8, 10, 0, 500000)
    quoted = parsed[3]
    assert quoted["line_ok"] and quoted["city_name"] == 'say "hi"'
    assert quoted["time_ride_start"] == dt.datetime(2024, 3, 1, 6, 0) and quoted["time_ride_end"] is None
    assert quoted["pass_purchase_id"] is None
    for bad in (6, 7, 8, 9):
        assert not parsed[bad]["line_ok"] and parsed[bad]["ride_id"] is None


def test_load_report_and_rejection(spark, scratch):
    listing = _listing(spark, [("rides_a.csv", 100), ("rides_b.csv", 100), ("pass_purchases_e.csv", 0)])
    lines = _lines(spark, {"rides_a.csv": [HEADER, GOOD, QUOTES],
                           "rides_b.csv": [HEADER, GOOD.replace("r1,", "r5,", 1), GOOD.replace("2.005", "oops")]})
    loads = FileLoads(spark, scratch)
    result = loader.run_load(lines, listing, SPEC, loads, dt.datetime(2024, 7, 1, 3))
    assert result.status == loader.STATUS_FILE_ERRORS
    report = {r["file"]: (r["status"], r["table"], r["message"]) for r in result.report.collect()}
    assert report["rides_a.csv"] == ("ok", "rides_raw", None)
    assert report["pass_purchases_e.csv"] == ("ok", "pass_purchases_raw", None)
    assert report["rides_b.csv"][0] == "error" and report["rides_b.csv"][2]
    stored = loads.read("rides_raw", RIDES_RAW_SCHEMA)
    assert sorted(r["ride_id"] for r in stored.collect()) == ["r1", "r2"]
    assert {r["source_file"] for r in stored.collect()} == {"rides_a.csv"}
    consumed = {r["file_path"] for r in loader.consumed_files(result.report, True).collect()}
    assert consumed == {"rides_a.csv", "pass_purchases_e.csv"}
    assert loader.consumed_files(result.report, False).count() == 0
    js = {r["file"]: r["report_json"] for r in loader.report_json(result.report).collect()}
    assert js["rides_a.csv"] == '{"status":"ok","file":"rides_a.csv","table":"rides_raw","message":null}'


def test_gate_failure_loads_nothing(spark, scratch):
    listing = _listing(spark, [("rides_a.csv", 100)])
    lines = _lines(spark, {"rides_a.csv": [HEADER, GOOD]})
    result = loader.run_load(lines, listing, SPEC, FileLoads(spark, scratch))
    assert result.status == loader.STATUS_NOT_READY and result.report.count() == 0
    assert os.listdir(scratch) == []


def test_read_landing_folder(spark, scratch):
    root = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(root, "rides"))
    with open(os.path.join(root, "rides_a.csv"), "w") as f:
        f.write("\n".join([HEADER, GOOD, QUOTES.rstrip("\r")]) + "\n")
    with open(os.path.join(root, "rides", "x.csv"), "w") as f:
        f.write(HEADER + "\n" + GOOD + "\n")
    listing, lines = landing.read_landing_folder(spark, root)
    assert {r["file_path"] for r in listing.collect()} == {"rides_a.csv", "rides/x.csv"}
    got = {(r["file_path"], r["line_no"]): r["line"] for r in lines.collect()}
    assert got[("rides_a.csv", 1)] == HEADER and got[("rides_a.csv", 3)].startswith("r2,")
    assert got[("rides/x.csv", 2)] == GOOD
    parsed = parse_source_lines(lines, listing, SPEC, "rides")
    assert parsed.where(F.col("line_ok")).count() == 3


def test_landing_tables_parse(spark, small_dir):
    from ridelake.plans import ingest
    bad = ingest.quarantine_bad_files(spark, small_dir).collect()
    assert bad and all(r["bad_lines"] >= 1 and r["table_name"] == "rides_raw" for r in bad)
    spec = ingest.validate_load_spec(spark, small_dir)
    assert spec.where("NOT valid").count() == 0


def test_file_names_with_spaces_and_escapes_keep_their_lines(spark, tmp_path):
    from ridelake.sources.landing import read_landing_folder
    names = ["rides_a b.csv", "rides_50%.csv", "rides_é+1.csv", "rides_%20.csv"]
    for name in names:
        (tmp_path / name).write_text("head\nline\n", encoding="utf-8")
    for root in (str(tmp_path), f"file://{tmp_path}/"):
        listing, lines = read_landing_folder(spark, root)
        assert sorted(r.file_path for r in listing.collect()) == sorted(names)
        assert sorted((r.file_path, r.line_no) for r in lines.collect()) == sorted((n, i) for n in names for i in (1, 2))


def test_ratios_are_rounded_once(spark):
    from pyspark.sql import functions as F
    from ridelake.functions.money import rounded_ratio
    rows = spark.createDataFrame([(114999999, 10000000), (115, 10), (-115, 10), (5, 0), (None, 1), (-4, 10)], "n long, d long")
    got = [r[0] for r in rows.select(rounded_ratio(F.col("n").cast("decimal(38,0)"), F.col("d"))).collect()]
    assert got == [11.0, 12.0, -12.0, None, None, 0.0]


def test_files_load_once_unless_modified_or_replaced(spark, scratch):
    loads = FileLoads(spark, scratch)
    listing = _listing(spark, [("rides_a.csv", 100), ("rides_b.csv", 100), ("pass_purchases_e.csv", 0)])
    lines = _lines(spark, {"rides_a.csv": [HEADER, GOOD, GOOD], "rides_b.csv": [HEADER, "oops"]})

    def load(files=listing, **changes):
        result = loader.run_load(lines, files, dataclasses.replace(SPEC, **changes), loads)
        report = {r["file"]: (r["status"], r["rows_added"]) for r in result.report.collect()}
        return report, loads.read("rides_raw", RIDES_RAW_SCHEMA).count()

    assert load() == ({"rides_a.csv": ("ok", 2), "rides_b.csv": ("error", 0), "pass_purchases_e.csv": ("ok", 0)}, 2)
    assert load() == ({"rides_a.csv": ("skipped", 0), "rides_b.csv": ("error", 0),
                       "pass_purchases_e.csv": ("skipped", 0)}, 2)
    later = listing.withColumn("modified_at", F.expr("modified_at + interval 1 second"))
    assert load(later)[1] == 4
    for _ in range(2):
        report, rows = load(write_disposition="WRITE_TRUNCATE")
        assert report["rides_a.csv"] == ("ok", 2) and rows == 2


def test_line_ends_inside_fields_are_kept(spark):
    # Made-up lines: a doubled carriage return at the end, and quoted fields holding line separators.
    city = ['"a\rb"', '"a\u2028b"', '"c\r"', 'd\r']
    lines = _lines(spark, {"rides_a.csv": [HEADER, *(GOOD.rsplit(',"', 1)[0] + "," + c + "\r" for c in city)]})
    got = [r["city_name"] for r in parse_lines(lines, SPEC, SPEC.source("rides")).orderBy("line_no").collect()]
    assert got == ["a\rb", "a\u2028b", "c\r", "d\r"]


def test_quarantine_names_the_first_bad_line(spark):
    # Made-up lines: a word for an amount, too few fields, and one good file.
    listing = _listing(spark, [("rides_a.csv", 100), ("rides_b.csv", 100), ("pass_purchases_e.csv", 0)])
    lines = _lines(spark, {"rides_a.csv": [HEADER, GOOD, GOOD.replace("2.005", "oops"), "", "r9,v1"], "rides_b.csv": [HEADER, GOOD]})
    assert [tuple(r) for r in loader.quarantine_bad_files(lines, listing, SPEC).collect()] == [("rides_a.csv", "rides_raw", 2, 3)]
