"""Gold, quality and dashboard results on the hand-made history."""

import datetime as dt
import math

from pyspark.sql import functions as F

from marketlake.operators import gold, quality, reports
from tests import golden

D1, D2, D3 = dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def test_market_leaders_keep_second_fetch_and_ties(spark):
    rows = gold.market_leaders(golden.silver(spark), D3).collect()
    assert [(r.coin_id, r.market_cap_usd) for r in rows] == [
        ("alpha", 1210000.0),
        ("alpha", 1200000.0),
        ("beta", 600000.0),
        ("beta-two", 600000.0),
        ("gamma", 0.0),
    ]
    assert all(r.report_date == D3 for r in rows)


def test_latest_per_day_then_leaders(spark):
    latest = quality.latest_per_day(golden.silver(spark))
    rows = gold.market_leaders(latest, D3).collect()
    assert [(r.coin_id, r.market_cap_usd) for r in rows] == [
        ("alpha", 1200000.0),
        ("beta", 600000.0),
        ("beta-two", 600000.0),
        ("gamma", 0.0),
    ]


def test_liquidity_rounding_and_nulls_last(spark):
    day2 = [(r.coin_id, r.liquidity_ratio) for r in gold.liquidity_analysis(golden.silver(spark), D2).collect()]
    assert day2 == [("beta", 0.25), ("delta", 0.0002), ("gamma", 0.0), ("alpha", None)]
    day3 = [(r.coin_id, r.liquidity_ratio) for r in gold.liquidity_analysis(golden.silver(spark), D3).collect()]
    assert day3 == [("beta-two", 0.15), ("alpha", 0.05), ("alpha", 0.05), ("beta", 0.05), ("gamma", None)]


EXPECTED_TRENDS = {
    ("alpha", "alp"): (100.0, 120.0, 112.75, 20.0),
    ("beta", "bet"): (2.5, 3.0, 2.5, 20.0),
    ("beta-two", "bet"): (7.0, 7.0, 7.0, 0.0),
    ("delta", "dlt"): (None, 4.0, 4.0, None),
    ("gamma", "gam"): (0.0, 1.0, 0.5, None),
}


def _trend_map(rows):
    return {(r.coin_id, r.symbol): (r.initial_price, r.current_price, r.avg_price_period, r.price_change_pct) for r in rows}


def test_coin_trends_as_of_last_day(spark):
    assert _trend_map(gold.coin_trends(golden.silver(spark), D3).collect()) == EXPECTED_TRENDS


def test_trends_history_is_dense_and_equals_daily_trends(spark):
    prices = golden.silver(spark)
    hist = gold.trends_history(prices).collect()
    per_date = {}
    for r in hist:
        per_date.setdefault(r.report_date, []).append(r)
    assert {d: len(v) for d, v in per_date.items()} == {D1: 4, D2: 4, D3: 5}
    for d, rows in per_date.items():
        assert _trend_map(rows) == _trend_map(gold.coin_trends(prices, d).collect())


def test_history_forms_equal_daily_forms(spark):
    prices = golden.silver(spark)
    for d in (D1, D2, D3):
        daily = sorted(tuple(r) for r in gold.market_leaders(prices, d).collect())
        hist = sorted(tuple(r) for r in gold.leaders_history(prices).where(F.col("report_date") == d).collect())
        assert daily == hist
        daily = gold.liquidity_analysis(prices, d).collect()
        hist = gold.liquidity_history(prices).where(F.col("report_date") == d).collect()
        key = lambda r: (r.coin_id, -1 if r.liquidity_ratio is None else r.liquidity_ratio)
        assert sorted(map(key, daily)) == sorted(map(key, hist))


def test_forward_fill_volume(spark):
    rows = quality.ffill_volume(golden.silver(spark)).collect()
    vol = {(r.coin_id, r.snapshot_date): r.volume_24h for r in rows}
    assert vol[("alpha", D2)] == 50000.0
    assert vol[("delta", D1)] is None


def test_freshness_marks_only_delta_stale(spark):
    rows = quality.freshness(golden.silver(spark), dt.datetime(2026, 3, 4, 8, 0, 0)).collect()
    stale = sorted(r.coin_id for r in rows if not r.is_fresh)
    assert stale == ["delta"]
    beta = [r for r in rows if r.coin_id == "beta"][0]
    assert beta.age_seconds == 24 * 3600 - 3


def test_leaders_all_time_and_cards(spark):
    prices = golden.silver(spark)
    published = gold.leaders_history(prices).withColumn("report_date", F.date_format("report_date", "yyyy-MM-dd"))
    top = reports.leaders_all_time(published).collect()
    assert [(r.symbol, r.market_cap_usd) for r in top[:5]] == [
        ("alp", 1210000.0),
        ("alp", 1200000.0),
        ("alp", 1100000.0),
        ("alp", 1000000.0),
        ("bet", 600000.0),
    ]
    card = reports.leader_cards(published).where("position = 1").first()
    assert (card.label, card.value, card.delta) == ("ALP", "$121.00", "Cap: $1,210,000")


def test_card_rounding_is_half_even_on_the_binary_value(spark):
    df = spark.createDataFrame(
        [("a", 2.675, 0.5, "2026-01-01"), ("b", 0.125, 2.5, "2026-01-01"), ("c", float("nan"), None, "2026-01-01")],
        "symbol STRING, price_usd DOUBLE, market_cap_usd DOUBLE, report_date STRING",
    ).withColumn("coin_id", F.col("symbol"))
    cards = {r.label: (r.value, r.delta) for r in reports.leader_cards(df).collect()}
    assert cards["A"] == ("$2.67", "Cap: $0")
    assert cards["B"] == ("$0.12", "Cap: $2")
    assert cards["C"] == (None, None)


def test_fill_prices_and_idempotence(spark):
    prices = golden.silver(spark)
    once = quality.fill_prices(prices)
    twice = quality.fill_prices(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert [r.price_usd for r in once.where("coin_id = 'delta' AND snapshot_date = '2026-03-01'").collect()] == [0.0]


def test_avg_with_nan_is_nan(spark):
    df = golden.silver(spark).withColumn(
        "price_usd", F.when(F.col("coin_id") == "beta-two", F.lit(float("nan"))).otherwise(F.col("price_usd"))
    )
    row = gold.coin_trends(df, D3).where("coin_id = 'beta-two'").first()
    assert math.isnan(row.avg_price_period) and math.isnan(row.price_change_pct)
