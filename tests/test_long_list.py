"""Assets listed anew and assets that move together, compared with plain-Python searches of all pairs."""

import datetime as dt
import math
import os
import unicodedata

import numpy as np
import pytest

from marketlake.operators import comovement
from marketlake.operators.comovement import co_movers
from marketlake.operators.relisting import relisted_assets
from marketlake.plans import runs
from marketlake.sources.tables import read_table

SCHEMA = "coin_id string, symbol string, name string, price_usd double, market_cap_usd double, snapshot_ts timestamp_ntz"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def compared_name(name):
    return "".join(c for c in (name or "").lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def plain_relisted(rows):
    assets = {}
    for r in rows:
        if r.coin_id is not None:
            assets.setdefault(r.coin_id, []).append(r)
    spans = {}
    for coin, own in assets.items():
        priced = [(r.snapshot_ts, r.price_usd) for r in own if r.price_usd is not None and 0 < r.price_usd < math.inf]
        named = [(r.snapshot_ts, r.name) for r in own if r.name is not None]
        if priced and named:
            ends = [f(t for t, _ in x) for x in (priced, named) for f in (min, max)]
            prices = [max(p for t, p in priced if t == e) for e in ends[:2]]
            names = [compared_name(min(n for t, n in named if t == e)) for e in ends[2:]]
            if all(names):
                spans[coin] = (min(r.snapshot_ts for r in own), max(r.snapshot_ts for r in own), *prices, *names)
    found = []
    for old, (_, last, _, price, _, name) in spans.items():
        for new, (first, _, start, _, called, _) in spans.items():
            if dt.timedelta(0) < first - last <= dt.timedelta(days=7) and abs(len(name) - len(called)) <= 2 and 0.8 <= start / price <= 1.25:
                distance = edits(name, called)
                if distance <= 2:
                    found.append((distance, first - last, old, new, last, first, start / price))
    kept, olds, news = set(), set(), set()
    for distance, _, old, new, last, first, ratio in sorted(found):
        if old not in olds and new not in news:
            olds.add(old), news.add(new)
            kept.add((old, new, last, first, distance, round(ratio, 9)))
    return kept


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_relisted_assets_equal_a_search_of_all_pairs(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    expected = plain_relisted(read_table(spark, tables, "longlist_history").collect())
    assert {(*tuple(r)[:5], round(r.price_ratio, 9)) for r in runs.relisted_assets(spark, tables).collect()} == expected


def test_ids_are_taken_once_and_short_names_match(spark):
    # Made-up assets: three old ones compete for two new ones; one has a name of two letters.
    start = dt.datetime(2026, 3, 1)
    assets = [("o1", "Marble", 0, 5), ("o2", "Marbles", 0, 6), ("o3", "Mar-ble!", 0, 4), ("n1", "MARBLE", 8, 12), ("n2", "Marblez", 9, 12), ("o4", "Ab", 0, 3), ("n4", "B", 7, 9), ("n5", "Marble", 30, 31), ("x", "...", 8, 9)]
    rows = [(c, "s", name, 2.0, 1.0, start + dt.timedelta(days=d)) for c, name, a, b in assets for d in (a, b)]
    history = spark.createDataFrame(rows + rows[:3], SCHEMA)
    expected = plain_relisted(history.collect())
    found = {(*tuple(r)[:5], round(r.price_ratio, 9)) for r in relisted_assets(history).collect()}
    assert found == expected and {r[:2] for r in found} == {("o1", "n1"), ("o2", "n2"), ("o4", "n4")}


def plain_co_movers(rows):
    closes = {}
    for r in rows:
        if r.coin_id is not None and r.price_usd is not None and 0 < r.price_usd < math.inf:
            key = (r.coin_id, r.snapshot_ts.date())
            closes[key] = max(closes.get(key, (r.snapshot_ts, 0)), (r.snapshot_ts, r.price_usd))
    returns = {}
    for (coin, day), (_, price) in closes.items():
        before = closes.get((coin, day - dt.timedelta(1)))
        if before:
            returns.setdefault(coin, {})[day] = price / before[1] - 1
    found = {}
    coins = sorted(returns)
    for i, a in enumerate(coins):
        for b in coins[i + 1 :]:
            days = sorted(returns[a].keys() & returns[b].keys())
            x, y = (np.array([returns[c][d] for d in days]) for c in (a, b))
            if len(days) >= 20 and np.ptp(x) and np.ptp(y):
                correlation = np.corrcoef(x, y)[0, 1]
                if correlation >= 0.9:
                    found[a, b] = (len(days), correlation)
    return found


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_pairs_that_move_together_are_found(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    expected = plain_co_movers(read_table(spark, tables, "longlist_history").collect())
    found = {(r.coin_id_a, r.coin_id_b): (r.n_days, r.correlation) for r in runs.co_movers(spark, tables).collect()}
    assert set(found) <= set(expected) and len(found) >= 0.95 * len(expected)
    for pair, (days, correlation) in found.items():
        assert days == expected[pair][0] and correlation == pytest.approx(expected[pair][1], abs=1e-9)


@pytest.mark.parametrize("cells", [comovement.BLOCK_CELLS, 200])
def test_pairs_with_few_returns_at_a_time_are_found(spark, monkeypatch, cells):
    # Made-up assets with prices on four days of every ten; each two neighbours move together.
    monkeypatch.setattr(comovement, "BLOCK_CELLS", cells)
    rng, rows = np.random.default_rng(3), []
    for pair in range(12):
        moves = rng.normal(0, 0.05, 100)
        for side in "ab":
            prices = np.exp(np.cumsum(moves + rng.normal(0, 0.002, 100)))
            rows += [(f"{pair}{side}", "s", "n", float(prices[d]), 1.0, dt.datetime(2026, 1, 1) + dt.timedelta(days=d)) for d in range(100) if d % 10 < 4]
    history = spark.createDataFrame(rows, SCHEMA)
    expected = plain_co_movers(history.collect())
    found = {(r.coin_id_a, r.coin_id_b): (r.n_days, pytest.approx(r.correlation, abs=1e-9)) for r in co_movers(history).collect()}
    assert found == expected and len(found) >= 12


def test_an_empty_list(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert relisted_assets(none).count() == 0 and co_movers(none).count() == 0
