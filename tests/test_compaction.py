"""Compacting many small loads of a raw table (all rows are made up)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ridelake.sources.file_loads import FileLoads
from ridelake.sources.loader import REPLACE, run_load
from ridelake.sources.spec import ColumnSpec, LoadSpec, SourceSpec

SPEC = LoadSpec(sources=(SourceSpec("notes", "notes_raw", (ColumnSpec("id"),)),))
SCHEMA = "id string, source_file string, loaded_at timestamp"


def _load(spark, loads, name, ids, spec=SPEC):
    lines = spark.createDataFrame([(name, i, text) for i, text in enumerate(["id", *ids], 1)], "file_path string, line_no long, line string")
    listing = spark.createDataFrame([(name, 9, dt.datetime(2024, 3, 1))], "file_path string, size_bytes long, modified_at timestamp")
    return {r.status for r in run_load(lines, listing, spec, loads, dt.datetime(2024, 3, 2)).report.collect()}


def _ids(loads):
    return sorted(r.id for r in loads.read("notes_raw", SCHEMA).collect())


def test_compacting_keeps_every_row_in_one_folder(spark, scratch):
    loads = FileLoads(spark, os.path.join(scratch, "loads"))
    loads.compact("notes_raw", SCHEMA)
    for i in range(4):
        assert _load(spark, loads, f"notes_{i}.csv", [f"a{i}", "same", "same"]) == {"ok"}
    before = _ids(loads)
    # A compaction that stops before its last step changes nothing for readers.
    loads.write(loads.new_load(), "notes_raw", loads.read("notes_raw", SCHEMA))
    assert _ids(loads) == before and len(loads.current("notes_raw")[0]) == 4
    loads.compact("notes_raw", SCHEMA)
    folders, _ = loads.current("notes_raw")
    assert _ids(loads) == before and len(folders) == 1
    loads.compact("notes_raw", SCHEMA)
    assert loads.current("notes_raw")[0] == folders
    # Its files still count as loaded, later loads add to it, and it can be compacted again.
    assert _load(spark, loads, "notes_1.csv", ["a1"]) == {"skipped"}
    _load(spark, loads, "notes_5.csv", ["a5"])
    assert _ids(loads) == sorted([*before, "a5"]) and len(loads.current("notes_raw")[0]) == 2
    loads.compact("notes_raw", SCHEMA)
    assert _ids(loads) == sorted([*before, "a5"]) and len(loads.current("notes_raw")[0]) == 1


def test_a_replaced_table_stays_replaced(spark, scratch):
    loads = FileLoads(spark, os.path.join(scratch, "loads"))
    replacing = LoadSpec(sources=SPEC.sources, write_disposition=REPLACE)
    _load(spark, loads, "notes_1.csv", ["old"])
    _load(spark, loads, "notes_2.csv", ["old"])
    loads.compact("notes_raw", SCHEMA)
    _load(spark, loads, "notes_3.csv", ["new"], replacing)
    assert _ids(loads) == ["new"]
    replaced_at = loads.current("notes_raw")[1]
    _load(spark, loads, "notes_4.csv", ["newer"])
    loads.compact("notes_raw", SCHEMA)
    assert _ids(loads) == ["new", "newer"]
    assert loads.current("notes_raw")[1] == replaced_at is not None
    assert loads.log().where(F.col("compacts_upto").isNull()).count() == 4


def test_many_loads_can_be_written_at_once(spark, scratch):
    loads = FileLoads(spark, os.path.join(scratch, "loads"))
    first = loads.new_load()
    at = dt.datetime(2024, 3, 2)
    rows = spark.createDataFrame([("a", "f1", at, 1), ("b", "f1", at, 1), ("c", "f2", at, 2), ("d", "f3", at, 3)], f"{SCHEMA}, load int")
    loads.write(first, "notes_raw", rows, split_by="load")
    # The third load is not committed, and the fourth has no rows.
    loads.commit(spark.createDataFrame(
        [(f"{first}/load={i}", at, "notes_raw", f"f{i}", at, n, False) for i, n in [(1, 2), (2, 1), (4, 0)]],
        "load_id string, loaded_at timestamp, table_name string, file_path string, modified_at timestamp, rows bigint, replaces boolean"))
    assert _ids(loads) == ["a", "b", "c"] and len(loads.current("notes_raw")[0]) == 2
    loads.compact("notes_raw", SCHEMA)
    assert _ids(loads) == ["a", "b", "c"] and len(loads.current("notes_raw")[0]) == 1
