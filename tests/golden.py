"""A small hand-made snapshot history with known gold results.

Four assets over three days, with a second fetch on the last day, a zero
cap, a zero price, missing volumes and prices, and two assets sharing a
symbol.  The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

ROWS = [
    ("2026-03-01 08:00:01", "alpha", "alp", "Alpha", 100, 1000000, 50000),
    ("2026-03-01 08:00:01", "beta", "bet", "Beta", 2.5, 500000, 250000),
    ("2026-03-01 08:00:01", "gamma", "gam", "Gamma", 0, 0, 10),
    ("2026-03-01 08:00:01", "delta", "dlt", "Delta", None, 20000, None),
    ("2026-03-02 08:00:02", "alpha", "alp", "Alpha", 110, 1100000, None),
    ("2026-03-02 08:00:02", "beta", "bet", "Beta", 2, 400000, 100000),
    ("2026-03-02 08:00:02", "gamma", "gam", "Gamma", 0.5, 1000, 0),
    ("2026-03-02 08:00:02", "delta", "dlt", "Delta", 4, 40000, 6),
    ("2026-03-03 08:00:03", "alpha", "alp", "Alpha", 121, 1210000, 60500),
    ("2026-03-03 08:00:03", "beta", "bet", "Beta", 3, 600000, 30000),
    ("2026-03-03 08:00:03", "gamma", "gam", "Gamma", 1, 0, 5),
    ("2026-03-03 08:00:03", "beta-two", "bet", "Beta Two", 7, 600000, 90000),
    ("2026-03-03 09:30:00", "alpha", "alp", "Alpha", 120, 1200000, 60000),
]

RUN_AT = dt.datetime(2026, 3, 4, 0, 0, 0)


def landed_files(spark: SparkSession):
    """One fetch file per distinct fetch time, as landing rows."""
    fetches: dict[str, list] = {}
    for ts, coin, sym, name, price, cap, vol in ROWS:
        fetches.setdefault(ts, []).append(
            {"id": coin, "symbol": sym, "name": name, "current_price": price, "market_cap": cap, "total_volume": vol}
        )
    rows = []
    for i, (ts, items) in enumerate(sorted(fetches.items())):
        t = dt.datetime.fromisoformat(ts)
        key = f"raw/{t:%Y/%m/%d}/top_100_crypto_{t:%H%M%S}.json"
        rows.append((i + 1, key, t + dt.timedelta(seconds=5), json.dumps(items)))
    return spark.createDataFrame(rows, "file_id BIGINT, object_key STRING, landed_at TIMESTAMP, body STRING")


def silver(spark: SparkSession):
    from marketlake.plans.silver_jobs import load_batch

    return load_batch(landed_files(spark), RUN_AT)
