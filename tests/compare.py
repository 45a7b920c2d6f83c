"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("quotes", "asset_registry", "daily_bars", "price_payloads", "landing_files", "quote_corrections")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall())


def duck_columns(con, sql: str) -> list[str]:
    return [c for c in con.sql(sql).columns]


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nduckdb-only {sum((b - a).values())}: {only_b}"
