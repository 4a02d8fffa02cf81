"""Helpers that compare a Spark result with DuckDB reference SQL row for row."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("schedule_lines", "dept_lines", "rooms", "room_term_seats", "terms")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the data folder's tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def rows_of_duck(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    got = rel.columns
    index = [got.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in index) for row in rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of the first differences."""
    a = rows_of_spark(spark_df)
    b = rows_of_duck(con, sql, spark_df.columns)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark {sum(a.values())} rows, reference {sum(b.values())} rows; "
        f"only in spark: {only_a}; only in reference: {only_b}"
    )
