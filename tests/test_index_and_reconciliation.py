"""The market index on a hand-computed case, and loads reconciled with their files, against plain Python."""

import datetime as dt
import json
import math
import os
from collections import Counter

import pytest

from marketlake.functions.timecols import instant_literal
from marketlake.operators.audit import reconcile_loads
from marketlake.operators.bronze import bronze_rows
from marketlake.operators.market import market_index
from marketlake.operators.silver import to_silver
from marketlake.plans import runs
from tests import bodies
from tests.compare import duck

PRICES = "coin_id STRING, snapshot_ts TIMESTAMP_NTZ, processed_at TIMESTAMP, snapshot_date DATE, price_usd DOUBLE, market_cap_usd DOUBLE"


def quotes(spark, rows):
    at = [(c, dt.datetime(2025, m, d, 12), dt.datetime(2026, 1, 1), dt.date(2025, m, d), p, cap) for m, d, c, p, cap in rows]
    return spark.createDataFrame(at, PRICES)


def test_index_renews_members_and_keeps_last_prices(spark):
    rows = [
        (1, 5, "a", 10.0, 300.0),
        (1, 5, "b", 1.0, 100.0),
        (1, 5, "small", 1.0, 50.0),
        (1, 5, "unpriced", math.nan, 900.0),
        (1, 6, "a", 20.0, 1.0),
        (1, 7, "b", 3.0, 1.0),
        # The new month is still measured with the old members, then has its own.
        (2, 1, "a", 10.0, 100.0),
        (2, 1, "small", 2.0, 300.0),
        (2, 3, "small", 4.0, 300.0),
        (2, 3, None, 9.0, 900.0),
    ]
    levels = {r.snapshot_date: (r.index_level, r.n_members) for r in market_index(quotes(spark, rows), n=2).collect()}
    on_renewal = 100 * (300 * 1 + 100 * 3) / 400
    assert levels == {
        dt.date(2025, 1, 5): (100.0, 2),
        dt.date(2025, 1, 6): (pytest.approx(100 * (300 * 2 + 100) / 400), 2),
        dt.date(2025, 1, 7): (pytest.approx(100 * (300 * 2 + 100 * 3) / 400), 2),
        dt.date(2025, 2, 1): (pytest.approx(on_renewal), 2),
        dt.date(2025, 2, 3): (pytest.approx(on_renewal * (100 + 300 * 2) / 400), 2),
    }


def test_index_stands_still_without_members(spark):
    rows = [(1, 1, "a", None, 1.0), (1, 2, "a", 5.0, 1.0), (2, 1, "a", 6.0, 1.0), (2, 2, "a", 9.0, 1.0)]
    found = sorted(tuple(r)[1:] for r in market_index(quotes(spark, rows)).collect())
    assert found == [(100.0, 0), (100.0, 0), (100.0, 1), (150.0, 1)]
    assert market_index(quotes(spark, [])).count() == 0


def test_lost_cut_altered_and_repeated_loads(spark):
    # Invented assets; each file's fault is in its name.
    body = json.dumps([{"id": c, "symbol": c, "name": c, "current_price": p, "market_cap": 9, "total_volume": None} for c, p in (("a", 1.5), ("b", 2))])
    names = ("whole", "lost", "cut", "twice", "altered", "empty", "broken")
    bodies = {n: "[]" if n == "empty" else "[{" if n == "broken" else body for n in names}
    key = "raw/2026/01/02/{}_120000.json".format
    landed = spark.createDataFrame([(key(n), b) for n, b in bodies.items()], "object_key STRING, body STRING")
    a, b = ("a", "a", "a", 1.5, 9.0, None), ("b", "b", "b", 2.0, 9.0, None)
    loads = {"whole": [b, a], "cut": [a], "twice": [a, b, a, b], "altered": [a, (*b[:3], 2.1, 9.0, None)], "broken": [(None,) * 6], "gone": [a]}
    loaded = spark.createDataFrame(
        [(key(n), *row) for n, rows in loads.items() for row in rows],
        "object_key STRING, coin_id STRING, symbol STRING, name STRING, price_usd DOUBLE, market_cap_usd DOUBLE, volume_24h DOUBLE",
    )
    expected = to_silver(bronze_rows(landed, keep=["object_key"]), instant_literal(dt.datetime(2026, 1, 3)), keep=["object_key"])
    found = {r.object_key: tuple(r)[1:] for r in reconcile_loads(landed, expected, loaded).collect()}
    assert found == {
        key("whole"): (2, 2, 0, 0),
        key("lost"): (2, 0, 2, 0),
        key("cut"): (2, 1, 1, 0),
        key("twice"): (2, 4, 0, 2),
        key("altered"): (2, 2, 1, 1),
        key("empty"): (0, 0, 0, 0),
        key("broken"): (1, 1, 0, 0),
        key("gone"): (0, 1, 0, 1),
    }


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_reconciliation_of_whole_tables(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)

    def same(row):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)

    expected, loaded = {}, {}
    for key, body in duck(tables).execute("SELECT object_key, body FROM fetch_files").fetchall():
        state, elements = bodies.decode(body)
        rows = [
            same(
                [bodies.text(e, f) for f in ("id", "symbol", "name")]
                + [bodies.number_from_text(bodies.text(e, f)) for f in ("current_price", "market_cap", "total_volume")]
            )
            for e in elements
        ]
        expected.setdefault(key, Counter()).update([(None,) * 6] if state == "corrupt" else rows)
    columns = "object_key, coin_id, symbol, name, price_usd, market_cap_usd, volume_24h"
    for key, *row in duck(tables).execute(f"SELECT {columns} FROM loaded_prices").fetchall():
        loaded.setdefault(key, Counter())[same(row)] += 1
    none = Counter()
    want = {
        k: (e.total(), g.total(), (e - g).total(), (g - e).total())
        for k in expected.keys() | loaded.keys()
        for e, g in [(expected.get(k, none), loaded.get(k, none))]
    }
    assert {r.object_key: tuple(r)[1:] for r in runs.load_reconciliation(spark, tables).collect()} == want
    assert any(w[2] for w in want.values()) and any(w[3] for w in want.values())
