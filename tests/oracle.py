"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
from decimal import Decimal

TABLES = (
    "trips", "stations", "user_accounts", "purchases", "baskets", "text_lines", "inbox_files",
    "api_responses", "ride_accounts", "station_changes", "customer", "supplier", "part", "orders", "lineitem", "nation", "region",
)


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return str(a)[:26] == str(b)[:26]
    return a == b


def compare(spark_df, sql: str, base_dir: str) -> list[str]:
    """Multiset comparison; returns a list of human-readable differences (empty if equal)."""
    cur = duckdb_frame(sql, base_dir)
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    problems = []
    if spark_df.columns != want_cols:
        problems.append(f"columns differ: {spark_df.columns} vs {want_cols}")
        return problems
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    want = [tuple(_norm(x) for x in r) for r in want]
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    if len(g) != len(w):
        problems.append(f"row counts differ: spark {len(g)} vs duckdb {len(w)}")
    for a, b in zip(g, w):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"first differing row: spark {a} vs duckdb {b}")
            break
    return problems
