"""Comparing a Spark result with rows produced by DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "post_json", "tweet_cells", "counter_cells", "text_lines", "movies", "raters", "ratings",
    "accounts", "follows", "site_names", "site_visits",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        return (2, float(v) if isinstance(v, Decimal) else v)
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, round(v, 6) if abs(v) < 1e12 else v)
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    if hasattr(v, "toArray"):
        return (5, tuple(_norm(float(x)) for x in v.toArray()))
    return (6, str(v))


def normalize(rows) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df) -> list:
    return normalize([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list:
    return normalize(con.execute(sql).fetchall())


def diff(a: list, b: list, limit: int = 3) -> str:
    sa, sb = set(a), set(b)
    return f"spark-only={sorted(sa - sb)[:limit]} sql-only={sorted(sb - sa)[:limit]} sizes={len(a)},{len(b)}"
