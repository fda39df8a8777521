"""Helpers for comparing a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

INPUT_TABLES = ("train", "accounts", "subscriptions", "tickets", "concerts", "zipcodes")


def data_dir(scale: str) -> str:
    """Folder of one test scale ('sf0.001', 'sf0.01', 'sf0.1' or 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    return v


def normalise(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, tables_dir: str, digits: int = 9) -> int:
    """Assert that a Spark DataFrame and a DuckDB query return the same
    column names and the same multiset of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    assert s_cols == d_cols, f"columns differ:\n spark  {s_cols}\n duckdb {d_cols}"
    a, b = normalise(s_rows, digits), normalise(d_rows, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    if a != b:
        diff = [(x, y) for x, y in zip(a, b) if x != y][:3]
        raise AssertionError(f"rows differ, first differences: {diff}")
    return len(a)
