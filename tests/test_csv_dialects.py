"""Loading files whose encoding, delimiter, quotes and NULL marker the load request declares (all rows are made up)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ridelake.sources.csv_lines import parse_lines
from ridelake.sources.csv_records import parse_source_files
from ridelake.sources.file_loads import FileLoads
from ridelake.sources.landing import read_landing_folder
from ridelake.sources.loader import bad_line_files, good_rows, run_load
from ridelake.sources.spec import ColumnSpec, LoadSpec, SourceSpec

COLUMNS = (ColumnSpec("id", "STRING", "REQUIRED"), ColumnSpec("note"), ColumnSpec("amount", "NUMERIC"))
FOREIGN = LoadSpec(sources=(SourceSpec("notes", "notes_raw", COLUMNS),), encoding="UTF-16LE", field_delimiter=";",
                   quote_character="'", null_marker=r"\N", skip_leading_rows=2, quoted_line_breaks=True)
TEXTS = ["plain", "", "it's", "x;y", "two\nlines", "cr\r\nlf", "\r", "\\", "ends in \\", "  spaces  ", "'", "''", "üı\U0001f600",
         'a "b" c', "# no comment", None]


def _write(folder, name, text, encoding="utf-16-le"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(text.encode(encoding))


def _line(*fields):
    return ";".join(r"\N" if f is None else "'" + f.replace("'", "''") + "'" for f in fields) + "\n"


HEADER = _line("id", "note", "amount") + "'first\nlast';'text';'EUR'\n"


def test_values_survive_another_dialect(spark, scratch):
    rows = [(str(i), text, None if i % 3 else f"{i}.50") for i, text in enumerate(TEXTS)]
    _write(scratch, "notes/a [1]*.csv", HEADER + "".join(_line(*r) for r in rows[:9]))
    _write(scratch, "notes_2+%20.csv", HEADER + "".join(_line(*r) for r in rows[9:]) + "u;unquoted text;1\ne;;\\N\n")
    _write(scratch, "other.csv", "not; of this feed")
    listing, _ = read_landing_folder(spark, scratch)
    got = parse_source_files(scratch, listing, FOREIGN, "notes").collect()
    assert all(r.line_ok for r in got)
    expected = rows + [("u", "unquoted text", "1.00"), ("e", "", None)]
    assert {(r.id, r.note, r.amount and str(r.amount)) for r in got} == set(expected) and len(got) == len(expected)
    assert {r.file_path for r in got} == {"notes/a [1]*.csv", "notes_2+%20.csv"}
    assert sorted(r.line_no for r in got if r.file_path.startswith("notes/")) == list(range(3, 12))


def test_files_with_a_faulty_record_are_rejected_whole(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _write(landing, "notes_good.csv", HEADER + _line("1", "a\nb", "1"))
    _write(landing, "notes_empty.csv", "")
    for name, record in (("short", "'2';'a'\n"), ("long", "'2';'a';'1';'b'\n"), ("typed", _line("2", "a", "oops")),
                         ("required", _line(None, "a", "1")), ("not_null", _line("2", "a", ""))):
        _write(landing, f"notes_{name}.csv", HEADER + _line("1", "fine", "1") + record)
    listing, _ = read_landing_folder(spark, landing)
    loads = FileLoads(spark, os.path.join(scratch, "loads"))
    result = run_load(landing, listing, FOREIGN, loads)
    report = {r.file: (r.status, r.rows_added, r.message) for r in result.report.collect()}
    assert result.status == 2
    assert {f for f, (status, _, _) in report.items() if status == "ok"} == {"notes_good.csv", "notes_empty.csv"}
    assert report["notes_short.csv"][2] == "rejected: 1 line(s) cannot be loaded, first at line 4"
    raw = loads.read("notes_raw", "id string, note string, amount decimal(18,2), source_file string, loaded_at timestamp")
    assert [(r.id, r.note) for r in raw.collect()] == [("1", "a\nb")]
    # All good files are in the log by now: nothing is read again.
    assert {r.status for r in run_load(landing, listing, FOREIGN, loads).report.collect()} == {"skipped", "error"}


def test_quotes_and_null_marker_of_single_lines(spark):
    spec = LoadSpec(sources=FOREIGN.sources, field_delimiter="|", quote_character="'", null_marker="NULL", skip_leading_rows=0)
    lines = ["1|'a|b'|2", "2|'it''s'|NULL", '3|"|1', "4||NULL", "5|NULL|NULL", "6|a|", "7|'NULL'|1\r"]
    rows = spark.createDataFrame([("notes.csv", i + 1, line) for i, line in enumerate(lines)], "file_path string, line_no long, line string")
    got = {r.line_no: (r.id, r.note, r.line_ok) for r in parse_lines(rows, spec, spec.sources[0]).collect()}
    assert got == {1: ("1", "a|b", True), 2: ("2", "it's", True), 3: ("3", '"', True), 4: ("4", "", True), 5: ("5", None, True),
                   6: (None, None, False), 7: ("7", None, True)}
    plain = LoadSpec(sources=FOREIGN.sources, quote_character="", skip_leading_rows=0)
    row = parse_lines(spark.createDataFrame([("n", 1, '1,"a",2')], rows.schema), plain, plain.sources[0]).first()
    assert row.note == '"a"'


def test_repeated_columns_are_refused(spark):
    source = SourceSpec("notes", "notes_raw", (ColumnSpec("id"), ColumnSpec("tags", "STRING", "REPEATED")))
    lines = spark.createDataFrame([], "file_path string, line_no long, line string")
    with pytest.raises(ValueError, match="REPEATED"):
        parse_lines(lines, LoadSpec(sources=(source,)), source)


def test_dialect_comes_from_the_load_request(spark):
    params = {"encoding": "UTF-16LE", "quote_character": "'", "null_marker": r"\N", "allow_quoted_newlines": "TRUE", "field_delimiter": ";"}
    sources = spark.createDataFrame([], "source_prefix string, table_name string, table_columns array<struct<name:string,type:string,mode:string>>")
    spec = LoadSpec.from_tables(sources, spark.createDataFrame(list(params.items()), "param_name string, param_value string"))
    assert (spec.encoding, spec.quote_character, spec.null_marker, spec.quoted_line_breaks) == ("UTF-16LE", "'", r"\N", True)


# The last text has the bytes of a line feed across its two characters, so that its file is read by one task.
@pytest.mark.parametrize("end, last, splits", [("\n", "ü", True), ("\r\n", "ü", True), ("\r", "ü", False), ("\n", "\u0a4d\u0100", False)])
def test_a_large_file_is_read_in_parts_with_the_same_records(spark, scratch, end, last, splits):
    # Texts made up for the test: quotes, line breaks and half-quoted fields fall on every place of a part.
    texts = [*TEXTS, "\n'\n;'\n", "x\n" * 400, last]
    rows = [_line(str(i), texts[i * 7 % len(texts)], f"{i}.5")[:-1] for i in range(400)]
    rows[50:50] = ["u;it's;1", "", "v;a 'b';2", "'w'x;'c' ;3", "y;';';\\N"]
    _write(scratch, "notes.csv", end.join([*HEADER.splitlines()[:1], "'first\nlast';'text';'EUR'", *rows, ""]))
    listing, _ = read_landing_folder(spark, scratch)
    whole = parse_source_files(scratch, listing, FOREIGN, "notes").collect()
    assert len(whole) == 404 and all(r.line_ok for r in whole)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "999b")
    try:
        parts = parse_source_files(scratch, listing, FOREIGN, "notes", large_file=1000)
        got = parts.collect()
        tasks = {r[0] for r in parts.select(F.spark_partition_id()).distinct().collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got, key=lambda r: r.line_no) == sorted(whole, key=lambda r: r.line_no)
    assert (len(tasks) > 10) == splits


def test_loaded_records_are_not_moved_by_file(spark, scratch, capsys):
    # All records of a large file would meet in one task.
    _write(scratch, "notes.csv", HEADER + _line("1", "a", "1"))
    parsed = parse_source_files(scratch, read_landing_folder(spark, scratch)[0], FOREIGN, "notes")
    bad = bad_line_files({"notes": parsed}, FOREIGN).checkpoint()
    good = good_rows(parsed, bad, "notes", dt.datetime(2024, 3, 2))
    good.explain()
    assert "hashpartitioning(file_path" not in capsys.readouterr().out
    assert [(r.id, r.source_file) for r in good.collect()] == [("1", "notes.csv")]
