"""Comparison helpers for tests: Spark results against DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from ledgerlake.sources.tables import SCHEMAS, table_path


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, source_dir: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, source_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    a = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    assert len(a) == len(b), f"{len(a)} spark rows vs {len(b)} reference rows"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark     {x}\n reference {y}"
