"""Compare a Spark DataFrame with a DuckDB statement over the same feed tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

FEED_TABLES = ("order_docs", "restaurant_docs", "user_docs", "courier_api", "delivery_api", "bonus_events",
               "bonus_users", "bonus_ranks")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_s = spark_rows - duck_rows
    only_d = duck_rows - spark_rows
    if not only_s and not only_d:
        return ""
    lines = [f"spark-only {sum(only_s.values())}, duck-only {sum(only_d.values())}"]
    lines += [f"  S {r}" for r in list(only_s)[:limit]]
    lines += [f"  D {r}" for r in list(only_d)[:limit]]
    return "\n".join(lines)
