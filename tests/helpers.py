"""Comparison of Spark results with DuckDB reference SQL, ignoring row order.

Rows are compared as collected Python values, so NULL (None) and NaN stay
distinct; doubles agree within a relative 1e-9.
"""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ("year_file_lines", "station_file_lines", "series_files")


def duck(tables_dir: Path | str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _is_nan(v) -> bool:
    return isinstance(v, float) and math.isnan(v)


def _plain(v):
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _key(row: tuple) -> str:
    return repr(tuple("\0null" if x is None else "\0nan" if _is_nan(x) else x for x in row))


def _close(x, y) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if _is_nan(x) or _is_nan(y):
        return _is_nan(x) and _is_nan(y)
    if isinstance(x, float) or isinstance(y, float):
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The Spark DataFrame ``df`` holds the rows of ``sql``, as a multiset."""
    got = sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=_key)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = sorted((tuple(_plain(v) for v in r) for r in cur.fetchall()), key=_key)
    assert df.columns == cols
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
