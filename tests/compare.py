"""Row-set comparison between Spark results and DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

FEED_TABLES = (
    "order_feed",
    "order_item_feed",
    "return_feed",
    "customer_feed",
    "order_arrival_feed",
    "return_line_feed",
    "customer_change_feed",
)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per stored feed of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in FEED_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key_part(x):
    if isinstance(x, float):
        return (False, "float", float(f"{x:.6g}"))
    if isinstance(x, tuple):
        return (False, "tuple", repr(tuple(_key_part(y) for y in x)))
    return (x is None, repr(type(x)), x)


def _sort_key(row):
    # Floats are rounded only for ordering; values are compared unrounded.
    return tuple(_key_part(x) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    """Equal as multisets, floats compared with a relative tolerance."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{label}: row width {len(x)} != {len(y)}"
        assert all(_close(p, q) for p, q in zip(x, y)), f"{label}: row {i} differs:\n  {x}\n  {y}"
