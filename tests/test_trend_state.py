"""Running trend totals, compared with a plain-Python reading of all rows.  All prices are made up."""

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from marketlake.functions.timecols import instant_literal
from marketlake.operators.bronze import bronze_rows
from marketlake.operators.silver import to_silver
from marketlake.plans import gold_jobs, runs
from marketlake.plans.trend_state import TrendState, silver_trends
from marketlake.schemas import SILVER_SCHEMA
from marketlake.session import new_name, new_run_dir
from marketlake.sources.silver import read_silver, write_silver
from marketlake.sources.tables import read_fetch_files, read_prices
from tests import golden
from tests.compare import same_rows

FIRST = dt.date(2026, 3, 1)


def silver_rows(seed, load_day, days, n=60):
    """Rows of ``days`` that the load of ``load_day`` wrote, with tied, repeated and missing ones."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        at = dt.datetime.combine(rng.choice(days), dt.time(rng.randrange(3)))
        price = rng.choice([None, math.nan, 0.0, *(rng.randrange(1, 9) / 4 for _ in range(5))])
        coin = rng.choice(["a", "b", "c", None])
        run = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
        rows.append((coin, rng.choice(["x", "X"]), "n", price, 1.0, 1.0, run, at, at.date(), f"{load_day:%Y}", f"{load_day:%m}", f"{load_day:%d}"))
    return rows + rows[:3]


def price_order(p):
    return (p is not None, p is not None and math.isnan(p), p if p is not None and not math.isnan(p) else 0)


def plain_trends(rows, as_of):
    """Rows are (coin_id, symbol, price, snapshot_ts, processed_at)."""
    groups = {}
    for coin, symbol, price, at, run in rows:
        if at.date() <= as_of:
            groups.setdefault((coin, symbol), []).append((at, run, price))
    found = []
    for (coin, symbol), own in groups.items():
        low, high = min(r[:2] for r in own), max(r[:2] for r in own)
        first, last = (min((r[2] for r in own if r[:2] == k), key=price_order) for k in (low, high))
        known = [r[2] for r in own if r[2] is not None]
        mean = sum(known) / len(known) if known else None
        change = None if first is None or last is None or first == 0 else (last - first) / first * 100
        found.append((coin, symbol, first, last, mean, change, as_of))
    return found


def assert_trends(found, rows, dates):
    expected = [r for d in dates for r in plain_trends(rows, d)]
    rounded = [tuple(r)[:5] + (r.report_date,) for r in found]
    ok, why = same_rows(rounded, [r[:5] + r[6:] for r in expected])
    assert ok, why
    by_key = {(r.coin_id, r.symbol, r.report_date): r.price_change_pct for r in found}
    for r in expected:
        got = by_key[(r[0], r[1], r[6])]
        assert (got is None) == (r[5] is None) and (got is None or math.isnan(got) == math.isnan(r[5]))
        assert got is None or math.isnan(got) or abs(got - r[5]) <= 0.0051


def short(rows):
    return [(r[0], r[1], r[3], r[7], r[6]) for r in rows]


def test_reloaded_and_late_days_correct_later_dates(spark):
    days = [FIRST + dt.timedelta(i) for i in range(6)]
    loads = {d: silver_rows(i, d, days[max(0, i - 2) : i + 1]) for i, d in enumerate(days[:5])}
    path, state, written = new_run_dir(spark, "silver"), new_run_dir(spark, "trend-state"), {}

    def write(*changed):
        for d in changed:
            written[d] = loads[d]
            write_silver(spark.createDataFrame(loads[d], SILVER_SCHEMA), path, mode="replace")

    def check(*dates):
        every = short(r for rows in written.values() for r in rows)
        assert_trends(silver_trends(read_silver(spark, path), state, list(dates)).collect(), every, dates)

    write(*days[:3])
    check(days[2])
    write(days[3], days[4])
    check(days[4], days[3])
    # Loaded again with rows of earlier dates, the day corrects dates before and after its own.
    loads[days[3]] = silver_rows(77, days[3], days[:4])
    write(days[3])
    check(*days)


def test_only_changed_load_days_are_read(spark):
    days = [FIRST + dt.timedelta(i) for i in range(4)]
    path, root = new_run_dir(spark, "silver"), new_run_dir(spark, "trend-state")
    for i, d in enumerate(days[:3]):
        write_silver(spark.createDataFrame(silver_rows(i, d, [d]), SILVER_SCHEMA), path)
    silver_trends(read_silver(spark, path), root, [days[2]])
    write_silver(spark.createDataFrame(silver_rows(9, days[3], [days[3]]), SILVER_SCHEMA), path)
    silver_trends(read_silver(spark, path), root, [days[3]])
    steps = {}
    for r in spark.read.parquet(f"{root}/log").where("kind = 'share'").collect():
        steps.setdefault(r.step, set()).add(r.load)
    assert list(steps[k] for k in sorted(steps)) == [{str(d) for d in days[:3]}, {str(days[3])}]
    # Nothing new: no further step, and the totals of the date are read as they are.
    before = spark.read.parquet(f"{root}/log").count()
    silver_trends(read_silver(spark, path), root, [days[3]])
    assert spark.read.parquet(f"{root}/log").count() == before


def test_loads_in_any_order_give_the_same_trends(spark):
    days = [FIRST + dt.timedelta(i) for i in range(3)]
    rows = {str(d): silver_rows(i, d, days[: i + 1]) for i, d in enumerate(days)}
    found = []
    for order in (days, days[::-1]):
        state = TrendState(spark, new_run_dir(spark, "trend-state"))
        assert state.trends(days).collect() == []
        for d in order:
            state.replace(spark.createDataFrame(rows[str(d)], SILVER_SCHEMA).withColumn("load", F.lit(str(d))), {str(d): None})
            state.totals([d])
        found.append(state.trends(days).collect())
    assert_trends(found[0], short(r for own in rows.values() for r in own), days)
    ok, why = same_rows(*found)
    assert ok, why
    state.replace(spark.createDataFrame([], SILVER_SCHEMA).withColumn("load", F.lit("")), dict.fromkeys(rows))
    assert state.trends(days).collect() == []


def test_running_trends_equal_trends_of_the_final_history(spark, sf0001, data_root):
    for tables in (sf0001, os.path.join(data_root, "odd")):
        landed = read_fetch_files(spark, tables)
        loaded = to_silver(bronze_rows(landed), instant_literal(runs.RUN_AT))
        every = read_prices(spark, tables).unionByName(loaded).select("coin_id", "symbol", "price_usd", "snapshot_ts", "processed_at")
        dates = [dt.date(*map(int, r[0].split("/")[1:4])) for r in landed.selectExpr("regexp_replace(object_key, '/[^/]*$', '')").distinct().collect()]
        assert_trends(runs.running_trends(spark, tables).collect(), [tuple(r) for r in every.collect()], dates)


def test_a_late_day_run_again_reports_every_table(spark):
    # Made up: the only file of the day is empty and landed a day late.
    row = [(1, "raw/2026/03/01/top_100_crypto_080000.json", dt.datetime(2026, 3, 2, 9), "[]")]
    landed = spark.createDataFrame(row, "file_id BIGINT, object_key STRING, landed_at TIMESTAMP, body STRING")
    root = new_run_dir(spark, "late")
    write_silver(spark.createDataFrame(silver_rows(1, FIRST + dt.timedelta(1), [FIRST + dt.timedelta(1)]), SILVER_SCHEMA), f"{root}/silver")
    found = gold_jobs.late_day_rerun(spark, landed, f"{root}/silver", f"{root}/gold", golden.RUN_AT, new_name("gold"))
    assert {(r.table_name, r.report_date, r.row_count) for r in found.collect()} == {
        (t, FIRST, 0) for t in ("prices", "market_leaders", "liquidity_analysis", "coin_trends")
    }
