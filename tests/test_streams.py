"""Streaming jobs stop and resume from their checkpoints with the batch job's result."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ridelake.operators.allocation import rides_per_pass
from ridelake.operators.dedup import distinct_rides
from ridelake.sources.spec import ColumnSpec, LoadSpec, SourceSpec
from ridelake.streaming import landing, rides
from tests import fixtures as fx


def _feed(spark, folder, part, rows):
    fx.rides_raw(spark, rows).write.mode("overwrite").parquet(os.path.join(folder, f"part{part}"))


def _source(spark, folder):
    return rides.ride_stream(spark, os.path.join(folder, "*"), max_files_per_trigger=1)


def test_resume_after_stop(spark, scratch):
    feed = os.path.join(scratch, "feed")
    distinct_out, per_pass_out = os.path.join(scratch, "distinct"), os.path.join(scratch, "per_pass")
    hours_out = os.path.join(scratch, "hours")
    first, second = fx.RIDES[:5], fx.RIDES[3:] + fx.RIDES[:2]

    def run_all():
        rides.run(rides.distinct_rides_writer(_source(spark, feed), distinct_out), distinct_out + "_ckpt")
        rides.run(rides.rides_per_pass_writer(_source(spark, feed), per_pass_out), per_pass_out + "_ckpt")
        rides.run(rides.city_hour_counts_writer(_source(spark, feed), hours_out), hours_out + "_ckpt")

    _feed(spark, feed, 1, first)
    run_all()
    _feed(spark, feed, 2, second)
    run_all()
    run_all()
    batch = distinct_rides(fx.rides_raw(spark))
    streamed = rides.read_sink(spark, distinct_out)
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    counts = {r["pass_purchase_id"]: r["rides_per_pass"]
              for r in rides.read_changelog(spark, per_pass_out, ["pass_purchase_id"]).collect()}
    assert counts == {r["pass_purchase_id"]: r["rides_per_pass"] for r in rides_per_pass(batch).collect()}
    hours = rides.read_changelog(spark, hours_out, ["city_name", "window_start"])
    assert hours.agg(F.sum("rides")).first()[0] == batch.where(
        "city_name IS NOT NULL AND time_ride_start IS NOT NULL").count()


def test_rows_that_differ_in_which_fields_are_null_stay_apart(spark, scratch):
    row = list(fx.RIDES[0])
    rows = [tuple(row), tuple([None, *row[1:]]), (row[1], None, *row[2:]), (None, row[1], *row[2:])]
    rows = [r[:12] for r in rows] * 2
    _feed(spark, os.path.join(scratch, "feed"), 1, rows)
    out = os.path.join(scratch, "out")
    rides.run(rides.distinct_rides_writer(_source(spark, os.path.join(scratch, "feed")), out), out + "_ckpt")
    assert rides.read_sink(spark, out).count() == len(set(rows))


def test_changes_are_read_from_the_last_snapshot_on(spark, scratch):
    path = os.path.join(scratch, "changes")
    write = rides.changelog_writer(path, ["k"], snapshot_batches=3)
    rows = [[(1, "a"), (2, "a")], [(2, "b")], [(3, "c"), (4, None)], [(1, "d")], [(5, "e")], [(3, "f")], [(2, "g")]]
    frames = [spark.createDataFrame(r, "k int, v string") for r in rows]
    for i, frame in enumerate(frames):
        write(frame, i)
        expected = {k: v for batch in rows[:i + 1] for k, v in batch}
        assert dict(map(tuple, rides.read_changelog(spark, path, ["k"]).collect())) == expected
    write(frames[5], 5)  # replayed after a failure
    write(frames[6], 6)
    current = rides.read_changelog(spark, path, ["k"])
    assert dict(map(tuple, current.collect())) == expected
    # What the snapshot covers isn't read: its batches could be archived.
    for name in os.listdir(f"{path}/changes/batch=0"):
        if name.endswith(".parquet"):
            with open(f"{path}/changes/batch=0/{name}", "wb") as file:
                file.write(b"not a table")
    assert dict(map(tuple, rides.read_changelog(spark, path, ["k"]).collect())) == expected


def test_vehicle_sessions_match_a_plain_version(spark, scratch):
    # Invented starts: a placeholder vehicle in use all day, gaps of exactly half an hour, and late arrivals.
    start = dt.datetime(2024, 3, 1, 22)
    steps = {"busy": range(0, 20_000, 37), "gaps": [0, 1799, 3599, 5400, 7200, 9001], "late": [90_000, 0, 88_300, 1700, 86_600]}
    rows = [(f"{v}{s}", v, "scooter", str(start + dt.timedelta(seconds=s)), None, 4.1, 52.1, 52.2, 4.2, "1.00", None, "Alba")
            for v, all_steps in steps.items() for s in all_steps]
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "sessions")
    for part in range(3):
        _feed(spark, feed, part, rows[part::3] + rows[:5])
        rides.run(rides.vehicle_slots_writer(_source(spark, feed), out), out + "_ckpt")
    expected = []
    for vehicle, all_steps in steps.items():
        before = None
        for s in sorted(all_steps):
            if before is None or s - before >= 1800:
                expected.append([vehicle, s, s + 1800, 0])
            expected[-1][2:], before = [s + 1800, expected[-1][3] + 1], s
    got = [[r.vehicle_id, (r.session_start - start).total_seconds(), (r.session_end - start).total_seconds(), r.rides]
           for r in rides.read_vehicle_sessions(spark, out).collect()]
    assert sorted(got) == sorted(expected)


def test_a_table_of_part_files_streams_like_a_single_file(spark, small_dir, tmp_path):
    from ridelake.streaming import jobs
    spark.read.parquet(f"{small_dir}/rides_raw.parquet").repartition(3).write.parquet(f"{tmp_path}/rides_raw.parquet")
    one, parts = (sorted(map(str, jobs.stream_city_hour_counts(spark, d).collect())) for d in (small_dir, str(tmp_path)))
    assert one and one == parts


def test_csv_files_are_ingested_as_they_land(spark, tmp_path):
    # Made-up feed files; the bad one has a word for an amount.
    spec = LoadSpec(sources=(SourceSpec("passes", "passes_raw", (
        ColumnSpec("pass_id", "STRING", "REQUIRED"), ColumnSpec("amount", "NUMERIC"))),))
    root, out = tmp_path / "landing", str(tmp_path / "raw")
    (root / "passes").mkdir(parents=True)

    def run():
        stream = landing.file_stream(spark, str(root), max_files_per_trigger=1)
        rides.run(stream.writeStream.foreachBatch(landing.ingest_writer(spec, out, "passes", str(root))), out + "_ckpt")
        return sorted((r["source_file"], r["line_no"], r["pass_id"]) for r in landing.read_ingested(spark, out).collect())

    (root / "passes_a b.csv").write_text("pass_id,amount\np1,1.00\np2,2.00\n")
    (root / "notes.txt").write_text("p8,8.00\np9,9.00\n")
    first = [("passes_a b.csv", 2, "p1"), ("passes_a b.csv", 3, "p2")]
    assert run() == first
    (root / "passes_bad.csv").write_text("pass_id,amount\np3,3.00\np4,oops\n")
    (root / "passes" / "c.csv").write_text("pass_id,amount\np5,5.00\n")
    assert run() == [("passes/c.csv", 2, "p5"), *first]
    assert run() == [("passes/c.csv", 2, "p5"), *first]


def test_landing_lines_are_parsed_once(spark, capsys):
    # Made-up lines: the second file has an amount that is no number.
    spec = LoadSpec(sources=(SourceSpec("notes", "notes_raw", (ColumnSpec("id"), ColumnSpec("amount", "NUMERIC"))),), skip_leading_rows=1)
    lines = [("notes_a.csv", 1, "id,amount"), ("notes_a.csv", 2, "a,1"), ("notes_b.csv", 1, "id,amount"), ("notes_b.csv", 2, "b,1"),
             ("notes_b.csv", 3, "c,oops")]
    rows = landing.good_file_rows(spark.createDataFrame(lines, landing.LINES_SCHEMA), spec, "notes", dt.datetime(2024, 3, 2))
    rows.explain()
    assert "RLIKE" not in capsys.readouterr().out  # amounts are recognised by their form
    assert [(r.source_file, r.line_no, r.id) for r in rows.collect()] == [("notes_a.csv", 2, "a")]
