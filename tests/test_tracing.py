"""Lineage of gold rows, known closes, price levels and stored summaries, compared with plain-Python readings."""

import datetime as dt
import json
import math
import os
import random

import numpy as np
import pytest

from marketlake.operators.audit import symbol_renames
from marketlake.operators.bronze import bronze_rows
from marketlake.operators.levels import period_starts, price_levels
from marketlake.operators.lineage import SOURCE, gold_lineage
from marketlake.operators.monitoring import gold_diff
from marketlake.operators.silver import to_silver
from marketlake.operators.versions import closes_known_at, price_versions
from marketlake.functions.timecols import instant_literal
from marketlake.plans import runs
from marketlake.sources.tables import read_fetch_files, read_prices

FILES = "file_id BIGINT, object_key STRING, landed_at TIMESTAMP, body STRING"


def high(v):
    """Sorts NULL lowest and NaN highest."""
    return (v is not None, v is not None and math.isnan(v), 0 if v is None or math.isnan(v) else v)


def plain_lineage(rows, k=10):
    """Rows are dicts of silver columns with their source."""

    def source(r):
        return (r["file_id"], r["pos"] is not None, r["pos"] or 0)

    def name(r):
        return (r["coin_id"] is None, r["coin_id"] or "")

    def ratio(r):
        v, c = r["volume_24h"], r["market_cap_usd"]
        return None if v is None or c is None or c == 0 else math.nan if math.isnan(v) or math.isnan(c) else round(v / c + 1e-12, 4)

    found = []
    for day in sorted({r["snapshot_date"] for r in rows}):
        own = [r for r in rows if r["snapshot_date"] == day]
        for table, value in (("market_leaders", lambda r: r["market_cap_usd"]), ("liquidity_analysis", ratio)):
            ranked = sorted(own, key=lambda r: (*name(r), r["snapshot_ts"], *source(r)))
            # Sorting keeps the order of equal values, also when reversed.
            for r in sorted(ranked, key=lambda r: high(value(r)), reverse=True)[:k]:
                found.append((table, day, "row", r))
        groups = {}
        for r in rows:
            if r["snapshot_date"] <= day:
                groups.setdefault((r["coin_id"], r["symbol"]), []).append(r)
        for own in groups.values():
            first, last = min(r["snapshot_ts"] for r in own), max(r["snapshot_ts"] for r in own)
            found.append(("coin_trends", day, "initial", min((r for r in own if r["snapshot_ts"] == first), key=source)))
            found.append(("coin_trends", day, "current", min((r for r in own if r["snapshot_ts"] == last), key=source)))
    return sorted(str((t, d, role, r["file_id"], r["pos"], r["object_key"], r["coin_id"], r["symbol"])) for t, d, role, r in found)


def traced(spark, files):
    rows = bronze_rows(files, keep=["file_id", "object_key"], exact_numbers=False, position=True)
    return to_silver(rows, instant_literal(runs.RUN_AT), keep=SOURCE)


def test_lineage_of_a_repeated_upload(spark):
    # Made-up files: the second one is the first one uploaded again, the third is broken.
    first = json.dumps([{"id": "a", "symbol": "a", "current_price": 2, "market_cap": 5, "total_volume": 1}, {"id": "b", "symbol": "b", "current_price": 1, "market_cap": 5}])
    later = json.dumps([{"id": "b", "symbol": "b", "current_price": None, "market_cap": 9, "total_volume": 3}])
    landed = dt.datetime(2026, 3, 1, 9)
    keys = ["01/top_080000", "01/top_080000_again", "01/top_090000", "02/top_080000"]
    files = [(i + 1, f"raw/2026/03/{key}.json", landed, body) for i, (key, body) in enumerate(zip(keys, [first, first, "[{", later]))]
    files = [(i, key.replace("_again", "").replace("top_", f"copy{i}_"), at, body) for i, key, at, body in files]
    rows = traced(spark, spark.createDataFrame(files, FILES))
    found = gold_lineage(rows).collect()
    assert sorted(str(tuple(r)) for r in found) == plain_lineage([r.asDict() for r in rows.collect()])
    assert {(r.role, r.file_id, r.pos) for r in found if r.table_name == "coin_trends" and r.coin_id == "b" and r.report_date.day == 2} == {("initial", 1, 1), ("current", 4, 0)}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_lineage_equals_a_plain_reading(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    rows = traced(spark, read_fetch_files(spark, tables)).collect()
    assert sorted(str(tuple(r)) for r in runs.gold_lineage(spark, tables).collect()) == plain_lineage([r.asDict() for r in rows])


def test_closes_known_at_past_moments(spark, sf0001):
    prices = read_prices(spark, sf0001)
    rows = [r for r in prices.collect() if r.coin_id is not None]
    runs_at = sorted({r.processed_at for r in rows})
    moments = [runs_at[0] - dt.timedelta(hours=1), *runs_at[:: max(1, len(runs_at) // 4)], runs_at[-1] + dt.timedelta(days=1)]
    expected = set()
    for moment in moments:
        known = {}
        for r in rows:
            if r.processed_at <= moment:
                rank = (r.snapshot_ts, r.processed_at, high(r.price_usd), high(r.market_cap_usd))
                known[r.coin_id, r.snapshot_date] = max(known.get((r.coin_id, r.snapshot_date), (rank, r)), (rank, r), key=lambda x: x[0])
        expected |= {str((moment, *key, r.snapshot_ts, r.price_usd, r.market_cap_usd)) for key, (_, r) in known.items()}
    utc = [m.astimezone(dt.timezone.utc) for m in moments]
    found = closes_known_at(price_versions(prices), utc).collect()
    assert len(found) == len(expected) and {str(tuple(r)) for r in found} == expected


def test_periods_cost_the_least():
    rng = np.random.default_rng(3)
    for n in (1, 2, 5, 9):
        for penalty in (0.05, 0.5, 2.0):
            x = rng.normal(size=n) + np.repeat(rng.normal(size=n)[: n // 3 + 1] * 3, 3)[:n]

            def cost(starts):
                return sum(((p - p.mean()) ** 2).sum() + penalty for p in np.split(x, starts[1:]))

            least = min(cost([0, *(i + 1 for i in range(n - 1) if cut >> i & 1)]) for cut in range(1 << (n - 1)))
            assert cost(period_starts(x, penalty)) == pytest.approx(least, abs=1e-9)


def test_levels_follow_planted_shifts(spark):
    # Made-up prices: one shift up, one back down, a flat series and a day without a price.
    days = [dt.date(2026, 1, 1) + dt.timedelta(i) for i in range(60)]
    level = [10.0] * 20 + [40.0] * 25 + [9.0] * 15
    rows = [("moving", d, dt.datetime.combine(d, dt.time()), dt.datetime(2026, 4, 1), p * (1 + 0.01 * (d.day % 3))) for d, p in zip(days, level)]
    rows += [("flat", r[1], *r[2:4], None if r[1].day == 5 else 3.0) for r in rows]
    prices = spark.createDataFrame(rows, "coin_id string, snapshot_date date, snapshot_ts timestamp_ntz, processed_at timestamp, price_usd double")
    found = sorted(tuple(r)[:4] for r in price_levels(prices).collect())
    assert found == [("flat", days[0], days[-1], 58), ("moving", days[0], days[19], 20), ("moving", days[20], days[44], 25), ("moving", days[45], days[-1], 15)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rolling_activity_stays_within_its_error(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    by_day = {}
    for r in read_prices(spark, tables).select("snapshot_date", "coin_id", "volume_24h").collect():
        by_day.setdefault(r.snapshot_date, []).append(r)
    found = {r.snapshot_date: r for r in runs.rolling_activity(spark, tables).collect()}
    assert set(found) == set(by_day)
    for day, r in found.items():
        window = [x for i in range(30) for x in by_day.get(day - dt.timedelta(i), [])]
        assets = len({x.coin_id for x in window} - {None})
        assert abs(r.assets - assets) <= 0.05 * assets
        volumes = np.array([x.volume_24h for x in window if x.volume_24h is not None and not math.isnan(x.volume_24h)])
        assert r.n_volumes == len(volumes)
        allowed = max(1, len(volumes) / 100)
        for q, value in ((0.5, r.volume_p50), (0.95, r.volume_p95)):
            assert (value is None) == (len(volumes) == 0)
            if value is not None:
                assert (volumes < value).sum() <= q * len(volumes) + allowed and (volumes <= value).sum() >= q * len(volumes) - allowed


def test_no_rows(spark, sf0001):
    none = read_prices(spark, sf0001).limit(0)
    assert price_versions(none).count() == 0 and price_levels(none).count() == 0


def test_numbers_differ_from_missing_and_infinite_ones(spark):
    day = dt.date(2026, 3, 1)
    values = [(1.0, 1.0 + 1e-12), (1.0, math.nan), (math.nan, math.nan), (math.inf, 1.0), (-math.inf, math.inf), (None, None), (None, 1.0), (2.0, 2.1)]
    published, recomputed = (
        spark.createDataFrame([(str(i), "s", v[side], day) for i, v in enumerate(values)], "coin_id string, symbol string, liquidity_ratio double, report_date date")
        for side in (0, 1)
    )
    assert [tuple(r) for r in gold_diff(published, recomputed, "liquidity_analysis").collect()] == [("liquidity_analysis", day, "liquidity_ratio", 5, 0, 0)]


def test_an_asset_has_one_symbol_per_fetch(spark):
    at = [dt.datetime(2026, 3, 1, h) for h in (1, 2, 3)]
    # Made up: the second fetch was loaded twice, first with another symbol.
    loads = [("a", at[0], "x", 1), ("a", at[1], "y", 2), ("a", at[1], "X ", 3), ("a", at[2], "z", 2), ("a", at[2], "z", 2)]
    rows = [(coin, ts, symbol, dt.datetime(2026, 3, 9, run)) for coin, ts, symbol, run in loads]
    prices = spark.createDataFrame(rows, "coin_id string, snapshot_ts timestamp_ntz, symbol string, processed_at timestamp")
    assert [tuple(r) for r in symbol_renames(prices).collect()] == [("a", at[2], "x", "z")]
