"""Helpers comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["genome_metadata", "lineage_calls", "sample_lists", "zip_case_reports", "zip_areas",
          "state_case_files", "ww_qpcr", "ww_lineage_shares", "mpox_case_totals", "sgtf_tests",
          "variant_list_lines", "lineage_groups", "events", "growth_rates", "ww_growth_rates"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    """Sort key; floats are rounded so that last-digit differences between
    engines do not reorder rows."""
    return tuple((0, "") if v is None else
                 (1, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def close(a, b, tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same(spark_rows: list[tuple], sql_rows: list[tuple], what: str) -> None:
    assert len(spark_rows) == len(sql_rows), f"{what}: {len(spark_rows)} rows vs {len(sql_rows)}"
    for i, (a, b) in enumerate(zip(spark_rows, sql_rows)):
        assert len(a) == len(b), f"{what}: row width differs"
        if not all(close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"{what}: row {i} differs\n spark {a}\n sql   {b}")
