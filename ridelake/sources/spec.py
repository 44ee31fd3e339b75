"""The load request: declared feeds, their columns and the reader options."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Column types a load request may declare (compared case-insensitively).
KNOWN_TYPES = ["STRING", "BYTES", "INTEGER", "INT64", "FLOAT", "FLOAT64", "NUMERIC",
               "BIGNUMERIC", "BOOLEAN", "BOOL", "TIMESTAMP", "DATE", "TIME", "DATETIME"]
KNOWN_MODES = ["NULLABLE", "REQUIRED", "REPEATED"]


def _is_true(text: str | None) -> bool:
    return (text or "").strip().lower() == "true"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str = "STRING"
    mode: str = "NULLABLE"


@dataclass(frozen=True)
class SourceSpec:
    prefix: str
    table: str
    columns: tuple[ColumnSpec, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


@dataclass(frozen=True)
class LoadSpec:
    """Feeds to load and the options shared by all of them."""

    sources: tuple[SourceSpec, ...]
    file_extension: str = "csv"
    skip_leading_rows: int = 1
    field_delimiter: str = ","
    quote_character: str = '"'
    null_marker: str = ""
    encoding: str = "UTF-8"
    quoted_line_breaks: bool = False
    write_disposition: str = "WRITE_APPEND"
    clean_files: bool = False
    params: dict = field(default_factory=dict)

    def source(self, prefix: str) -> SourceSpec:
        for s in self.sources:
            if s.prefix == prefix:
                return s
        raise KeyError(f"no declared source with prefix {prefix!r}")

    @staticmethod
    def from_tables(load_sources: DataFrame, load_params: DataFrame) -> "LoadSpec":
        """Read a load request kept as two small tables (a few rows each).

        The request shapes the parsing expressions, so it is read on the driver.
        """
        params = {r["param_name"]: r["param_value"] for r in load_params.collect()}
        sources = []
        for r in load_sources.orderBy("source_prefix").collect():
            cols = tuple(ColumnSpec(c["name"], (c["type"] or "STRING").upper(),
                                    (c["mode"] or "NULLABLE").upper())
                         for c in (r["table_columns"] or []))
            sources.append(SourceSpec(r["source_prefix"], r["table_name"], cols))
        return LoadSpec(
            sources=tuple(sources),
            file_extension=params.get("file_extension", "csv"),
            skip_leading_rows=int(params.get("skip_leading_rows", "1")),
            field_delimiter=params.get("field_delimiter", ","),
            quote_character=params.get("quote_character", '"'),
            null_marker=params.get("null_marker", ""),
            encoding=params.get("encoding", "UTF-8"),
            quoted_line_breaks=_is_true(params.get("allow_quoted_newlines")),
            write_disposition=params.get("write_disposition", "WRITE_APPEND"),
            clean_files=_is_true(params.get("clean_blobs")),
            params=params,
        )


def validate_load_spec(load_sources: DataFrame) -> DataFrame:
    """One row per declared column with its resolved type and mode and whether it is valid.

    Valid: a non-empty name used once in its source, a known type and a known
    mode. A NULL type means STRING and a NULL mode NULLABLE.
    """
    cols = load_sources.select("source_prefix", F.posexplode("table_columns").alias("_pos", "c"))
    resolved = cols.select(
        "source_prefix", (F.col("_pos") + 1).cast("bigint").alias("position"),
        F.col("c.name").alias("column_name"),
        F.upper(F.coalesce(F.col("c.type"), F.lit("STRING"))).alias("column_type"),
        F.upper(F.coalesce(F.col("c.mode"), F.lit("NULLABLE"))).alias("column_mode"))
    uses = F.count("*").over(Window.partitionBy("source_prefix", "column_name"))
    valid = (F.col("column_name").isNotNull() & (F.col("column_name") != "") & (uses == 1)
             & F.col("column_type").isin(KNOWN_TYPES) & F.col("column_mode").isin(KNOWN_MODES))
    return resolved.select("*", valid.alias("valid"))
