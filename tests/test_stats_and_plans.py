"""Approximate statistics against exact values, and the shape of key physical plans."""

import contextlib
import io
import math
import os

import pytest

from marketlake.plans import runs
from tests.compare import duck


def test_approx_assets_within_five_percent(spark, sf001):
    exact = dict(
        duck(sf001).execute(
            "SELECT snapshot_date, count(DISTINCT coin_id) FROM price_history GROUP BY 1"
        ).fetchall()
    )
    got = {r.snapshot_date: r.assets for r in runs.approx_assets_per_day(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    target = math.floor(q * (n - 1))
    tol = max(1, 0.01 * n)
    ranks = [i for i, x in enumerate(values) if x == v]
    return any(abs(i - target) <= tol for i in ranks)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_volume_percentiles_rank_error(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    per_coin = {}
    for coin, v in duck(tables).execute(
        "SELECT coin_id, volume_24h FROM price_history WHERE coin_id IS NOT NULL AND volume_24h IS NOT NULL AND NOT isnan(volume_24h)"
    ).fetchall():
        per_coin.setdefault(coin, []).append(v)
    got = runs.volume_percentiles(spark, tables).collect()
    assert {r.coin_id for r in got} == set(per_coin)
    for r in got:
        assert r.n == len(per_coin[r.coin_id])
        assert _rank_ok(per_coin[r.coin_id], r.p50, 0.5)
        assert _rank_ok(per_coin[r.coin_id], r.p95, 0.95)


def test_liquidity_percentiles_rank_error(spark, sf001):
    per_day = {}
    for d, v in duck(sf001).execute(
        "SELECT snapshot_date, volume_24h / market_cap_usd FROM price_history "
        "WHERE volume_24h IS NOT NULL AND market_cap_usd IS NOT NULL AND NOT isnan(volume_24h) "
        "AND NOT isnan(market_cap_usd) AND market_cap_usd <> 0"
    ).fetchall():
        per_day.setdefault(d, []).append(v)
    got = runs.liquidity_percentiles(spark, sf001).collect()
    assert {r.snapshot_date for r in got} == set(per_day)
    for r in got:
        vals = per_day[r.snapshot_date]
        assert r.n == len(vals)
        for q, v in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            assert any(math.isclose(v, x, rel_tol=1e-12) for x in vals)
            close = [x for x in vals if math.isclose(v, x, rel_tol=1e-12)]
            assert _rank_ok(vals, close[0], q)


def test_daily_top_k_prunes_the_scan(spark, sf001):
    df = runs.market_leaders(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "TakeOrdered" in plan
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    formatted = out.getvalue()
    assert "PushedFilters: [IsNotNull(year), IsNotNull(month), IsNotNull(day), EqualTo(year," in formatted


def test_history_top_k_is_limited_before_the_shuffle(spark, sf001):
    df = runs.leaders_history(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_no_python_udfs_in_core_runs(spark, sf001):
    for name in ("silver_prices", "payload_rows", "trends_history", "ffill_volume", "symbol_renames", "coin_trends"):
        df = getattr(runs, name)(spark, sf001)
        text = df._jdf.queryExecution().optimizedPlan().toString()
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_trend_aggregate_stays_hash_based(spark, sf001):
    df = runs.coin_trends(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
