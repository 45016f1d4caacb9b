"""Result comparison: Spark rows against DuckDB rows as multisets, floats with tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["price_history", "fetch_files", "trends_archive", "leaders_archive", "liquidity_archive", "longlist_history", "loaded_prices"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{v:.9g}")
    if isinstance(v, tuple):
        return (3, tuple(sort_key(x) for x in v))
    return (4, str(v))


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    left = sorted((norm(tuple(r)) for r in spark_rows), key=sort_key)
    right = sorted((norm(tuple(r)) for r in duck_rows), key=sort_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs expected {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if not close(a, b):
            return False, f"row {i} differs:\n spark {a}\n   expected {b}"
    return True, ""
