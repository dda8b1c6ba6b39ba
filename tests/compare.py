"""Compare a Spark DataFrame with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from vigil.sources.topics import TOPICS


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for topic in TOPICS:
        path = os.path.join(sf_dir, f"{topic}.parquet")
        con.execute(f"CREATE VIEW {topic} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def normalize(value, digits: int = 6):
    """A hashable, order-free form of a result value."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits + 3}g}")
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, bytearray):
        return bytes(value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sf_dir: str, sql: str, digits: int = 6) -> int:
    """Assert the DataFrame equals the SQL result as a multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sf_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    left = sorted((normalize(r, digits) for r in s_rows), key=repr)
    right = sorted((normalize(r, digits) for r in d_rows), key=repr)
    if left != right:
        only_left = [r for r in left if r not in right][:3]
        only_right = [r for r in right if r not in left][:3]
        raise AssertionError(
            f"{len(left)} vs {len(right)} rows; only in Spark: {only_left}; "
            f"only in SQL: {only_right}")
    return len(left)
