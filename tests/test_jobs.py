"""Jobs that write tables: partition replacement, re-runs, resume, merge and compaction."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.functions.keys import folder_date
from marketlake.operators import gold
from marketlake.plans import archive_jobs, gold_jobs, silver_jobs
from marketlake.session import new_name, new_run_dir
from marketlake.sources.catalog import create_database, recover_partitions, register_silver_table
from marketlake.sources.gold import read_gold, write_gold
from marketlake.sources.silver import read_silver, write_silver
from tests import golden

D1, D2, D3 = dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_silver_load_replaces_its_partition_on_rerun(spark):
    landed = golden.landed_files(spark)
    path = new_run_dir(spark, "silver")
    first = rows_of(silver_jobs.silver_load(spark, landed, path, D3, golden.RUN_AT))
    again = rows_of(silver_jobs.silver_load(spark, landed, path, D3, golden.RUN_AT))
    assert len(first) == 5 and first == again
    assert read_silver(spark, path).count() == 5


def test_load_without_valid_rows_fails_before_writing(spark):
    # A day whose only file is an empty array, made up for the test.
    landed = spark.createDataFrame(
        [(1, "raw/2026/03/05/top_100_crypto_080000.json", dt.datetime(2026, 3, 5, 8), "[]"),
         (2, "raw/2026/03/05/top_100_crypto_090000.json", dt.datetime(2026, 3, 5, 9), '[{"id": nu')],
        "file_id BIGINT, object_key STRING, landed_at TIMESTAMP, body STRING",
    )
    path = new_run_dir(spark, "silver")
    with pytest.raises(silver_jobs.EmptyBatchError):
        silver_jobs.silver_load(spark, landed, path, dt.date(2026, 3, 5), golden.RUN_AT)
    with pytest.raises(FileNotFoundError):
        silver_jobs.silver_load(spark, landed, path, dt.date(2026, 3, 6), golden.RUN_AT)


def test_daily_run_twice_equals_once(spark):
    landed = golden.landed_files(spark)
    root = new_run_dir(spark, "daily")
    db = new_name("gold")
    write_silver(golden.silver(spark).where(F.col("snapshot_date") < D3), f"{root}/silver")
    first = rows_of(gold_jobs.daily_run(spark, landed, f"{root}/silver", f"{root}/gold", D3, golden.RUN_AT, db))
    tables_once = {t: rows_of(read_gold(spark, f"{root}/gold/{t}", t)) for t in ("market_leaders", "coin_trends")}
    second = rows_of(gold_jobs.daily_run(spark, landed, f"{root}/silver", f"{root}/gold", D3, golden.RUN_AT, db))
    assert first == second
    assert dict((r[0], r[2]) for r in first) == {"prices": 5, "market_leaders": 5, "liquidity_analysis": 5, "coin_trends": 5}
    for t, rows in tables_once.items():
        assert rows_of(read_gold(spark, f"{root}/gold/{t}", t)) == rows
    # The new partition is visible through SQL.
    assert spark.sql(f"SELECT count(*) FROM `{db}`.`market_leaders` WHERE report_date = DATE'2026-03-03'").first()[0] == 5


def test_gold_overwrite_keeps_other_dates_and_ignores_empty_writes(spark):
    prices = golden.silver(spark)
    path = new_run_dir(spark, "gold")
    hist = gold.leaders_history(prices)
    write_gold(hist, path, mode="append")
    write_gold(hist, path, mode="append")  # every date now twice
    replaced = archive_jobs.overwrite_partition(spark, path, "market_leaders", hist.where(F.col("report_date") == D2))
    counts = {r.report_date: r["count"] for r in replaced.groupBy("report_date").count().collect()}
    assert counts == {D1: 8, D2: 4, D3: 10}
    unchanged = archive_jobs.overwrite_partition(spark, path, "market_leaders", hist.where(F.lit(False)))
    assert rows_of(unchanged) == rows_of(replaced)


def test_backfill_resume_equals_uninterrupted_run(spark):
    prices = golden.silver(spark)
    full_root, full_db = new_run_dir(spark, "gold"), new_name("gold")
    full = rows_of(gold_jobs.gold_backfill(spark, prices, full_root, full_db))
    root, db = new_run_dir(spark, "gold"), new_name("gold")
    gold_jobs.gold_backfill(spark, prices, root, db, end=D1)
    # A stop during a later write leaves a partial partition behind.
    partial = gold.gold_history(prices, spark.createDataFrame([(D3,)], "report_date DATE"))["coin_trends"].limit(2)
    write_gold(partial, f"{root}/coin_trends")
    resumed = rows_of(gold_jobs.resume_gold_backfill(spark, prices, root, db))
    assert resumed == full
    for t in ("market_leaders", "liquidity_analysis", "coin_trends"):
        assert rows_of(read_gold(spark, f"{root}/{t}", t)) == rows_of(read_gold(spark, f"{full_root}/{t}", t))


def test_silver_upsert_replaces_matching_keys_and_is_idempotent(spark):
    history = golden.silver(spark).withColumn("processed_at", F.lit(dt.datetime(2026, 3, 3, 12)).cast("timestamp"))
    path = new_run_dir(spark, "silver")
    write_silver(history, path)
    write_silver(history.where(F.col("coin_id") == "gamma"), path)  # gamma's rows repeated
    batch = golden.landed_files(spark).where(folder_date(F.col("object_key")) == F.lit(D2))
    once = rows_of(silver_jobs.silver_upsert(spark, path, batch, golden.RUN_AT))
    twice = rows_of(silver_jobs.silver_upsert(spark, path, batch, golden.RUN_AT))
    assert once == twice
    merged = read_silver(spark, path)
    assert merged.count() == 13 + 3 - 1  # gamma's repeat on day 2 collapses into the batch row
    assert merged.where(F.col("snapshot_date") == D2).select(F.min("processed_at")).first()[0] is not None


def test_compaction_keeps_rows_and_partitions(spark):
    prices = golden.silver(spark)
    root = new_run_dir(spark, "compact")
    for coin in ("alpha", "beta", "gamma", "delta", "beta-two"):
        write_silver(prices.where(F.col("coin_id") == coin), f"{root}/prices")
    db = new_name("silver")
    create_database(spark, db, f"{root}/_catalog")
    table = register_silver_table(spark, db, "prices", f"{root}/prices")
    recover_partitions(spark, table)
    before = rows_of(spark.table(table))
    after = rows_of(silver_jobs.compact_silver_table(spark, table, f"{root}/compacted"))
    assert before == after
    locations = {r[0] for r in spark.sql(f"SELECT input_file_name() FROM {table}").collect()}
    assert all("/compacted/" in loc for loc in locations)


def test_late_day_rerun_loads_late_files_and_is_idempotent(spark):
    landed = golden.landed_files(spark)
    # The day-2 file lands a day late.
    landed = landed.withColumn(
        "landed_at",
        F.when(F.col("object_key").contains("/03/02/"), F.col("landed_at") + F.expr("INTERVAL 1 DAY")).otherwise(
            F.col("landed_at")
        ),
    )
    root = new_run_dir(spark, "late")
    write_silver(golden.silver(spark).where(F.col("snapshot_date") != D2), f"{root}/silver")
    db = new_name("gold")
    first = rows_of(gold_jobs.late_day_rerun(spark, landed, f"{root}/silver", f"{root}/gold", golden.RUN_AT, db))
    second = rows_of(gold_jobs.late_day_rerun(spark, landed, f"{root}/silver", f"{root}/gold", golden.RUN_AT, db))
    assert first == second
    assert {(r[0], r[2]) for r in first} == {("prices", 4), ("market_leaders", 4), ("liquidity_analysis", 4), ("coin_trends", 4)}
