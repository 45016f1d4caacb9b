"""Partitions that lose all their rows, resumed backfills and rebuilds, on hand-made history."""

import datetime as dt
import logging

from pyspark.sql import functions as F

from marketlake.functions.keys import folder_date
from marketlake.operators import reports
from marketlake.operators.gold import gold_history
from marketlake.operators.monitoring import gold_diff
from marketlake.plans import gold_jobs, silver_jobs
from marketlake.session import new_name, new_run_dir
from marketlake.sources.gold import read_gold
from marketlake.sources.silver import read_silver, write_silver
from tests import golden
from tests.test_jobs import D1, D2, D3, rows_of

TABLES = ("market_leaders", "liquidity_analysis", "coin_trends")


def gold_rows(spark, root):
    return {t: rows_of(read_gold(spark, f"{root}/{t}", t)) for t in TABLES}


def test_upsert_empties_a_partition_of_late_rows_only(spark):
    path = new_run_dir(spark, "silver")
    history = golden.silver(spark)
    late = history.where(F.col("snapshot_date") == D2).withColumn("day", F.lit("09"))
    write_silver(history.where(F.col("snapshot_date") != D2), path)
    write_silver(late, path)
    batch = golden.landed_files(spark).where(folder_date(F.col("object_key")) == F.lit(D2))
    merged = silver_jobs.silver_upsert(spark, path, batch, golden.RUN_AT)
    assert rows_of(merged) == rows_of(history)


def test_gold_load_empties_leaders_of_an_empty_day(spark):
    root, db, prices = new_run_dir(spark, "gold"), new_name("gold"), golden.silver(spark)
    before = {r.table_name: r.row_count for r in gold_jobs.gold_load(spark, prices, root, D3, db).collect()}
    after = gold_jobs.gold_load(spark, prices.where(F.col("snapshot_date") != D3), root, D3, db)
    assert before["market_leaders"] == 5
    assert {r.table_name: r.row_count for r in after.collect()} == {"market_leaders": 0, "liquidity_analysis": 0, "coin_trends": 4}


def test_late_rerun_empties_a_day_whose_files_hold_nothing(spark):
    root, db = new_run_dir(spark, "late"), new_name("gold")
    write_silver(golden.silver(spark), f"{root}/silver")
    # An empty fetch that lands a day late, made up for the test.
    landed = spark.createDataFrame(
        [(1, "raw/2026/03/02/top_100_crypto_080000.json", dt.datetime(2026, 3, 3, 9), "[]")],
        "file_id BIGINT, object_key STRING, landed_at TIMESTAMP, body STRING",
    )
    gold_jobs.late_day_rerun(spark, landed, f"{root}/silver", f"{root}/gold", golden.RUN_AT, db)
    assert {r.snapshot_date for r in read_silver(spark, f"{root}/silver").collect()} == {D1, D3}


def test_resume_trusts_only_the_newest_backfill(spark):
    root, db, prices = new_run_dir(spark, "gold"), new_name("gold"), golden.silver(spark)
    gold_jobs.gold_backfill(spark, prices, root, db)
    changed = prices.withColumn("price_usd", F.col("price_usd") * 2)
    gold_jobs.gold_backfill(spark, changed, root, db, end=D1)  # stopped after its first day
    gold_jobs.resume_gold_backfill(spark, changed, root, db)
    fresh = new_run_dir(spark, "gold")
    gold_jobs.gold_backfill(spark, changed, fresh, new_name("gold"))
    assert gold_rows(spark, root) == gold_rows(spark, fresh)


def test_rebuild_replaces_landed_days_and_recomputes_gold(spark):
    root, db = new_run_dir(spark, "rebuild"), new_name("gold")
    right = golden.silver(spark)
    wrong = right.withColumn("price_usd", F.when(F.col("snapshot_date") == D2, -1.0).otherwise(F.col("price_usd")))
    landed = golden.landed_files(spark).where(folder_date(F.col("object_key")) == F.lit(D2))
    args = (spark, wrong, landed, f"{root}/silver", f"{root}/gold", golden.RUN_AT, db)
    counts = rows_of(gold_jobs.rebuild_all(*args))
    assert rows_of(read_silver(spark, f"{root}/silver")) == rows_of(right)
    history = gold_history(right, right.select(F.col("snapshot_date").alias("report_date")).distinct())
    assert gold_rows(spark, f"{root}/gold") == {t: rows_of(history[t]) for t in TABLES}
    assert {(r[0], r[1]): r[2] for r in counts if r[0] == "prices"} == {("prices", D1): 4, ("prices", D2): 4, ("prices", D3): 5}
    assert rows_of(gold_jobs.rebuild_all(*args)) == counts


def test_silver_load_reports_its_rows_and_reads_one_folder(spark, caplog):
    landed, path = golden.landed_files(spark), new_run_dir(spark, "landed")
    with caplog.at_level(logging.INFO):
        silver_jobs.silver_load(spark, landed, new_run_dir(spark, "silver"), D3, golden.RUN_AT)
    assert "5 rows written" in caplog.text
    landed.write.parquet(path)
    plan = silver_jobs.landed_on(spark.read.parquet(path), D3)._jdf.queryExecution().toString()
    assert "StringStartsWith(object_key,raw/2026/03/03/)" in plan


def test_cleaning_twice_leaves_one_copy_of_rejected_rows(spark):
    root = new_run_dir(spark, "clean")
    prices = golden.silver(spark).withColumn("coin_id", F.when(F.col("coin_id") != "alpha", F.col("coin_id")))
    for _ in range(2):
        silver_jobs.clean_silver_job(spark, prices, f"{root}/clean", f"{root}/rejected")
    assert spark.read.parquet(f"{root}/rejected").count() == prices.where("coin_id IS NULL").count() > 0


def test_infinite_ratios_count_in_a_symbols_total(spark):
    inf, nan = float("inf"), float("nan")
    rows = [("a", 1.5), ("a", inf), ("b", inf), ("c", inf), ("c", -inf), ("d", nan), ("d", 1.0), ("e", None), ("f", 0.1), ("f", 0.2)]
    found = {r.symbol: str(r.total_ratio) for r in reports.liquidity_by_symbol(spark.createDataFrame(rows, "symbol string, liquidity_ratio double")).collect()}
    assert found == {"a": "inf", "b": "inf", "c": "nan", "d": "nan", "e": "None", "f": "0.3"}


def test_gold_diff_finds_planted_differences(spark):
    nan = float("nan")
    schema = "coin_id string, symbol string, price_usd double, market_cap_usd double, report_date date"
    published = [
        ("a", "x", 1.0, 5.0, D1), ("a", "x", 1.0, 5.0, D1), ("b", None, nan, None, D1), ("c", "z", 2.0, 7.0, D1),
        ("a", "x", 1.0, 5.0, D2), ("a", "x", 3.0, 5.0, D2), ("gone", "g", 1.0, 1.0, D3),
    ]
    recomputed = [
        ("a", "x", 1.0 + 1e-12, 5.0, D1), ("b", None, nan, None, D1), ("c", "z", 2.5, None, D1),
        ("a", "x", 1.0, 5.0, D2), ("a", "x", 3.0, 5.0, D2), ("a", "x", 4.0, 5.0, D2),
    ]
    found = gold_diff(spark.createDataFrame(published, schema), spark.createDataFrame(recomputed, schema), "market_leaders")
    assert {tuple(r)[1:] for r in found.collect()} == {
        (D1, "price_usd", 1, 0, 0), (D1, "market_cap_usd", 1, 0, 0),
        (D2, "price_usd", 0, 0, 1), (D2, "market_cap_usd", 0, 0, 1),
        (D3, "price_usd", 0, 1, 0), (D3, "market_cap_usd", 0, 1, 0),
    }
