"""Comparing a Spark result with a DuckDB statement over the same extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

from staffline.sources.tables import HR_TABLES, OTHER_TABLES


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (no default)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_for(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in HR_TABLES + OTHER_TABLES:
        path = f"{source_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        return value
    if hasattr(value, "item"):
        return value.item()
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-9) -> int:
    """Same columns and the same multiset (or sequence) of rows; returns the row count."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duckdb(con, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}"
    if not ordered:
        s_rows = sorted(s_rows, key=_key)
        d_rows = sorted(d_rows, key=_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            raise AssertionError(f"row {i} differs:\n spark  {a}\n duckdb {b}")
    return len(s_rows)
