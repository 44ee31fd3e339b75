"""Typed parsing of feed CSV lines against the declared columns, flagging lines that cannot load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.text import csv_fields, csv_value
from ridelake.sources.landing import discover_source_files
from ridelake.sources.spec import LoadSpec, SourceSpec

# Accepted text forms. Timestamps: date, space or 'T', time, up to six fraction
# digits, then optionally ' UTC' or a +HH:MM / -HH:MM offset; no suffix means UTC.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?( UTC|[+-]\d{2}:\d{2})?$"
DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
TIME_TEXT = r"^\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
FLOAT_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)$"
INTEGER_TEXT = r"^[+-]?\d+$"
BOOLEAN_TEXT = r"^(?i)(true|false)$"

_CONVERSIONS = {
    "STRING": (None, T.StringType()),
    "BYTES": (None, T.StringType()),
    "TIME": (TIME_TEXT, T.StringType()),
    "TIMESTAMP": (TIMESTAMP_TEXT, T.TimestampType()),
    "DATETIME": (DATETIME_TEXT, T.TimestampNTZType()),
    "DATE": (DATE_TEXT, T.DateType()),
    "FLOAT": (FLOAT_TEXT, T.DoubleType()),
    "FLOAT64": (FLOAT_TEXT, T.DoubleType()),
    "NUMERIC": (DECIMAL_TEXT, T.DecimalType(18, 2)),
    "BIGNUMERIC": (DECIMAL_TEXT, T.DecimalType(38, 9)),
    "INTEGER": (INTEGER_TEXT, T.LongType()),
    "INT64": (INTEGER_TEXT, T.LongType()),
    "BOOLEAN": (BOOLEAN_TEXT, T.BooleanType()),
    "BOOL": (BOOLEAN_TEXT, T.BooleanType()),
}


def spark_type(declared: str) -> T.DataType:
    """The Spark type a declared column type loads as."""
    try:
        return _CONVERSIONS[declared.upper()][1]
    except KeyError as exc:
        raise ValueError(f"unsupported column type {declared!r}") from exc


def convert(text: Column, declared: str) -> Column:
    """Typed value of a field text, or NULL when it does not convert."""
    pattern, dtype = _CONVERSIONS[declared.upper()]
    if pattern is None:
        return text
    return F.when(text.rlike(pattern), text.try_cast(dtype))


def source_lines(lines: DataFrame, listing: DataFrame, spec: LoadSpec, source: SourceSpec) -> DataFrame:
    """Lines of the files that belong to ``source``, with the file's listing row."""
    files = (discover_source_files(listing, spec).where(F.col("source_prefix") == source.prefix)
             .select("file_path"))
    return lines.join(files, "file_path", "left_semi")


def parse_lines(lines: DataFrame, spec: LoadSpec, source: SourceSpec) -> DataFrame:
    """One row per data line: file_path, line_no, the declared columns typed, and line_ok.

    Header lines (the first ``skip_leading_rows``) and lines that are empty
    once a trailing carriage return is removed are skipped. Fields bind to the
    declared columns by position. A line is bad when its field count differs,
    a value does not convert to its declared type, or a REQUIRED column is
    empty; bad lines carry NULL in every column.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    n = len(source.columns)
    data = (lines.where(F.col("line_no") > spec.skip_leading_rows)
            .select("file_path", "line_no", text.alias("_text"))
            .where(F.col("_text") != "")
            .select("file_path", "line_no", csv_fields(F.col("_text"), spec.field_delimiter, spec.quote_character).alias("_f")))
    # One projection per step, so each field is unquoted and converted once.
    raw = data.select("file_path", "line_no", F.size("_f").alias("_n"),
                      *[csv_value(F.try_element_at(F.col("_f"), F.lit(i + 1)), spec.quote_character, spec.null_marker)
                        .alias(f"_r{i}") for i in range(n)])
    return typed_fields(raw, source)


def typed_fields(raw: DataFrame, source: SourceSpec) -> DataFrame:
    """The declared columns and ``line_ok``, from the number of fields ``_n`` and their texts ``_r0``, ``_r1`` and so on."""
    repeated = [c.name for c in source.columns if c.mode == "REPEATED"]
    if repeated:
        raise ValueError(f"a CSV field holds one value; columns {repeated} of {source.prefix!r} are declared REPEATED")
    n = len(source.columns)
    typed = raw.select("*", *[convert(F.col(f"_r{i}"), c.type).alias(f"_t{i}")
                              for i, c in enumerate(source.columns)])
    problems = [F.col("_n") != n]
    for i, c in enumerate(source.columns):
        problems.append(F.col(f"_r{i}").isNotNull() & F.col(f"_t{i}").isNull())
        if c.mode == "REQUIRED":
            problems.append(F.col(f"_r{i}").isNull())
    judged = typed.withColumn("line_ok", F.coalesce(~reduce(lambda a, b: a | b, problems), F.lit(False)))
    return judged.select(
        "file_path", "line_no",
        *[F.when(F.col("line_ok"), F.col(f"_t{i}")).cast(spark_type(c.type)).alias(c.name)
          for i, c in enumerate(source.columns)],
        "line_ok")


def parse_source_lines(lines: DataFrame, listing: DataFrame, spec: LoadSpec, prefix: str) -> DataFrame:
    """Parse the lines of every file belonging to feed ``prefix``."""
    source = spec.source(prefix)
    return parse_lines(source_lines(lines, listing, spec, source), spec, source)
