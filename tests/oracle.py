"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["rides_raw", "pass_purchases_raw", "landing_files", "landing_lines", "load_sources", "load_params"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), round(x, 6) if isinstance(x, float) else x)
                 for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result, as readable lines (empty if equal)."""
    cols, expected = duckdb_rows(data_dir, sql)
    actual_df = spark_df.select(*cols) if set(cols) <= set(spark_df.columns) else spark_df
    problems = []
    if list(actual_df.columns) != cols:
        problems.append(f"columns {actual_df.columns} != {cols}")
        return problems
    actual = sorted((tuple(_norm(v) for v in r) for r in actual_df.collect()), key=_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != {len(expected)}")
    for a, e in zip(actual, expected):
        if not _close(a, e):
            problems.append(f"spark {a}\n      sql   {e}")
            if len(problems) >= limit:
                break
    return problems
