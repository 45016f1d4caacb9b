"""Ready-made runs of every job over a folder of lakehouse tables.

Each function takes a session and ``tables_dir`` (a folder holding
``price_history.parquet``, ``fetch_files.parquet`` and the published
archives), picks its parameters from the data where a job needs one (the
latest load day, a fixed run time) and returns the job's result as a
DataFrame.  Jobs that write do so under a fresh folder of the session's work
folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.keys import folder_date
from marketlake.functions.timecols import instant_literal, parse_report_date
from marketlake.operators import activity, audit, bronze, comovement, encode, gold, levels, lineage, market, monitoring, outages, quality, relisting, reports, silver, stats, universe, versions
from marketlake.operators.gold import partition_dates
from marketlake.plans import archive_jobs, gold_jobs, silver_jobs
from marketlake.plans.trend_state import TrendState
from marketlake.schemas import BRONZE_FIELDS, SILVER_DDL
from marketlake.session import new_name, new_run_dir
from marketlake.sources import landing
from marketlake.sources.silver import read_silver, write_silver
from marketlake.sources.tables import read_fetch_files, read_prices, read_table

# Fixed run time of the load jobs, so their output can be compared between runs.
RUN_AT = dt.datetime(2026, 1, 11, 8, 0, 0)
# Moment at which freshness is judged.
FRESHNESS_NOW = dt.datetime(2026, 1, 1, 0, 0, 0)
ARCHIVES = {
    "market_leaders": "leaders_archive",
    "liquidity_analysis": "liquidity_archive",
    "coin_trends": "trends_archive",
}


def latest_partition_date(prices: DataFrame) -> dt.date:
    """The most recent load day (year/month/day partition) of the price history."""
    return partition_dates(prices).agg(F.max("report_date")).first()[0]


def latest_folder_date(landed: DataFrame) -> dt.date:
    return landed.agg(F.max(folder_date(F.col("object_key")))).first()[0]


def _archives(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {table: read_table(spark, tables_dir, name) for table, name in ARCHIVES.items()}


# ---------------------------------------------------------------- flagship


def last_day_leaders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k largest assets by cap on the last snapshot date, one row per asset."""
    prices = read_prices(spark, tables_dir)
    last_day = prices.agg(F.max("snapshot_date")).first()[0]
    day = prices.where((F.col("snapshot_date") == F.lit(last_day)) & F.col("coin_id").isNotNull())
    latest = quality.latest_per_day(day)
    return (
        latest.orderBy(F.col("market_cap_usd").desc_nulls_last(), F.col("coin_id").asc())
        .limit(k)
        .select("coin_id", "symbol", "price_usd", "market_cap_usd", F.col("snapshot_date").alias("report_date"))
    )


# ---------------------------------------------------------------- landing and bronze


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.late_files(read_fetch_files(spark, tables_dir))


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_payloads(read_fetch_files(spark, tables_dir))


def payload_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.payload_profile(read_fetch_files(spark, tables_dir))


def payload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.payload_rows(read_fetch_files(spark, tables_dir))


def schema_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.schema_validation(read_fetch_files(spark, tables_dir))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every landed file should have left in the loaded prices, and what it did."""
    landed = read_fetch_files(spark, tables_dir)
    decoded = bronze.bronze_rows(landed, keep=["object_key"], exact_numbers=False)
    expected = silver.to_silver(decoded, instant_literal(RUN_AT), keep=["object_key"])
    return audit.reconcile_loads(landed, expected, read_table(spark, tables_dir, "loaded_prices"))


def batch_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = read_fetch_files(spark, tables_dir)
    return audit.batch_check(bronze.bronze_rows(landed, keep=["object_key"], exact_numbers=False), landed)


def bronze_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every fetch's records as JSON lines under its day folder and read them back."""
    landed = read_fetch_files(spark, tables_dir)
    records = bronze.bronze_rows(landed, keep=["object_key"]).where(F.col("_corrupt_record").isNull())
    root = new_run_dir(spark, "bronze-landing")
    landing.land_records(records, root)
    return landing.read_landed_records(spark, landing.landed_record_folders(root)).select(
        "snapshot_ts", "id", "symbol", "name", "current_price", "market_cap", "total_volume"
    )


def bronze_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The asset rows of the latest landed day, all fields as text, and one row for each broken file."""
    landed = read_fetch_files(spark, tables_dir)
    day = silver_jobs.landed_on(landed, latest_folder_date(landed))
    return bronze.bronze_rows(day).select(*BRONZE_FIELDS, "snapshot_ts", "_corrupt_record")


def silver_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows of all landed files typed into silver rows, stamped with a fixed run time."""
    landed = read_fetch_files(spark, tables_dir)
    return silver.to_silver(bronze.bronze_rows(landed, exact_numbers=False), instant_literal(RUN_AT))


# ---------------------------------------------------------------- silver


def daily_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    prices = read_prices(spark, tables_dir)
    return silver.daily_snapshot(prices, latest_partition_date(prices))


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.load_counts(read_prices(spark, tables_dir))


def partition_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.partition_audit(read_prices(spark, tables_dir))


def symbol_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.symbol_renames(read_prices(spark, tables_dir))


def shared_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.shared_symbols(read_prices(spark, tables_dir))


def silver_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the history as partitioned Parquet to a new folder and scan it back."""
    path = new_run_dir(spark, "silver-roundtrip")
    write_silver(read_prices(spark, tables_dir), path, mode="append")
    return read_silver(spark, path)


def silver_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the latest landed day into a fresh silver folder and return the rows written."""
    landed = read_fetch_files(spark, tables_dir)
    return silver_jobs.silver_load(
        spark, landed, new_run_dir(spark, "silver"), latest_folder_date(landed), RUN_AT
    )


def silver_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = read_fetch_files(spark, tables_dir)
    return silver_jobs.silver_backfill(spark, landed, new_run_dir(spark, "silver"), RUN_AT)


def silver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all landed files into a copy of the price history by (coin_id, snapshot_ts)."""
    path = new_run_dir(spark, "silver")
    write_silver(read_prices(spark, tables_dir), path, mode="append")
    return silver_jobs.silver_upsert(spark, path, read_fetch_files(spark, tables_dir), RUN_AT)


def silver_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register a copy of the history as a table and compact each partition in place."""
    from marketlake.sources.catalog import create_database, recover_partitions, register_silver_table

    root = new_run_dir(spark, "silver-compaction")
    write_silver(read_prices(spark, tables_dir), f"{root}/prices", mode="append")
    database = new_name("silver")
    create_database(spark, database, f"{root}/_catalog")
    table = register_silver_table(spark, database, "prices", f"{root}/prices")
    recover_partitions(spark, table)
    return silver_jobs.compact_silver_table(spark, table, f"{root}/compacted")


def clean_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "clean-silver")
    return silver_jobs.clean_silver_job(
        spark, read_prices(spark, tables_dir), f"{root}/prices", f"{root}/quarantine"
    )


def fill_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.fill_prices(read_prices(spark, tables_dir))


def ffill_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ffill_volume(read_prices(spark, tables_dir))


def dedup_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedup_snapshots(read_prices(spark, tables_dir))


def latest_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.latest_per_day(read_prices(spark, tables_dir))


def freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.freshness(read_prices(spark, tables_dir), FRESHNESS_NOW)


def payload_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode.payload_encode(read_prices(spark, tables_dir))


# ---------------------------------------------------------------- gold


def market_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    prices = read_prices(spark, tables_dir)
    return gold.market_leaders(prices, latest_partition_date(prices))


def liquidity_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    prices = read_prices(spark, tables_dir)
    return gold.liquidity_analysis(prices, latest_partition_date(prices))


def coin_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    prices = read_prices(spark, tables_dir)
    return gold.coin_trends(prices, latest_partition_date(prices))


def leaders_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.leaders_history(read_prices(spark, tables_dir))


def liquidity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.liquidity_history(read_prices(spark, tables_dir))


def trends_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.trends_history(read_prices(spark, tables_dir))


def daily_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.daily_ohlc(read_prices(spark, tables_dir))


def top_n_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return universe.top_n_universe(read_prices(spark, tables_dir))


def universe_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return universe.universe_churn(read_prices(spark, tables_dir))


def gold_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    prices = read_prices(spark, tables_dir)
    return gold_jobs.gold_load(
        spark, prices, new_run_dir(spark, "gold"), latest_partition_date(prices), new_name("gold")
    )


def gold_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_jobs.gold_backfill(
        spark, read_prices(spark, tables_dir), new_run_dir(spark, "gold"), new_name("gold")
    )


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the latest landed day end to end over a copy of the price history."""
    landed = read_fetch_files(spark, tables_dir)
    root = new_run_dir(spark, "daily-run")
    write_silver(read_prices(spark, tables_dir), f"{root}/silver", mode="append")
    return gold_jobs.daily_run(
        spark, landed, f"{root}/silver", f"{root}/gold", latest_folder_date(landed), RUN_AT, new_name("gold")
    )


def rebuild_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "rebuild")
    return gold_jobs.rebuild_all(
        spark,
        read_prices(spark, tables_dir),
        read_fetch_files(spark, tables_dir),
        f"{root}/silver",
        f"{root}/gold",
        RUN_AT,
        new_name("gold"),
    )


def late_day_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-run every day with late files over a copy of the price history."""
    root = new_run_dir(spark, "late-rerun")
    write_silver(read_prices(spark, tables_dir), f"{root}/silver", mode="append")
    return gold_jobs.late_day_rerun(
        spark, read_fetch_files(spark, tables_dir), f"{root}/silver", f"{root}/gold", RUN_AT, new_name("gold")
    )


# ---------------------------------------------------------------- statistics


def volume_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.volume_stats(read_prices(spark, tables_dir))


def price_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.price_volatility(read_prices(spark, tables_dir))


def approx_assets_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_assets_per_day(read_prices(spark, tables_dir))


def volume_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.volume_percentiles(read_prices(spark, tables_dir))


def liquidity_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.liquidity_percentiles(read_prices(spark, tables_dir))


# ---------------------------------------------------------------- published archives and dashboard


def gainers_losers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.gainers_losers(read_table(spark, tables_dir, "trends_archive"))


def leaders_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.leaders_all_time(read_table(spark, tables_dir, "leaders_archive"))


def leader_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.leader_cards(read_table(spark, tables_dir, "leaders_archive"))


def trend_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trend_history(read_table(spark, tables_dir, "trends_archive"))


def liquidity_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.liquidity_ranking(read_table(spark, tables_dir, "liquidity_archive"))


def price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_series(read_table(spark, tables_dir, "trends_archive"))


def liquidity_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.liquidity_by_symbol(read_table(spark, tables_dir, "liquidity_archive"))


def archive_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    archives = {name: read_table(spark, tables_dir, name) for name in ARCHIVES.values()}
    return audit.archive_coverage(archives)


def leaders_archive_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_jobs.repair_leaders_archive(
        spark, read_table(spark, tables_dir, "leaders_archive"), new_run_dir(spark, "leaders-repaired")
    )


def busiest_report_date(archive: DataFrame) -> dt.date:
    """The report date with the most rows (earliest on a tie)."""
    counts = archive.groupBy(parse_report_date(F.col("report_date")).alias("d")).count()
    return counts.orderBy(F.col("count").desc(), F.col("d").asc()).first()["d"]


def gold_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the leaders archive as a table, then replace its busiest date with that date's distinct rows."""
    archive = read_table(spark, tables_dir, "leaders_archive")
    d = busiest_report_date(archive)
    path = new_run_dir(spark, "leaders")
    typed = archive_jobs.typed_archive(archive, "market_leaders")
    typed.write.mode("append").partitionBy("report_date").parquet(path)
    replacement = typed.where(F.col("report_date") == F.lit(d)).distinct()
    return archive_jobs.overwrite_partition(spark, path, "market_leaders", replacement)


def trends_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the trends archive as a table, then merge the trend history of silver into it."""
    path = new_run_dir(spark, "trends")
    archive = archive_jobs.typed_archive(read_table(spark, tables_dir, "trends_archive"), "coin_trends")
    archive.write.mode("append").partitionBy("report_date").parquet(path)
    new_rows = gold.trends_history(read_prices(spark, tables_dir))
    return archive_jobs.upsert_trends(spark, path, new_rows)


def partition_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    archives = _archives(spark, tables_dir)
    bounds = None
    for rows in archives.values():
        b = rows.select(parse_report_date(F.col("report_date")).alias("d"))
        bounds = b if bounds is None else bounds.unionByName(b)
    lo, hi = bounds.agg(F.min("d"), F.max("d")).first()
    split = lo + (hi - lo) / 2
    return archive_jobs.repair_after_external_writes(
        spark, archives, new_run_dir(spark, "gold-archive"), new_name("gold"), split
    )


def catalog_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the archives and run the dashboard's leaders query through SQL."""
    database = new_name("gold")
    names = archive_jobs.register_archives(
        spark, _archives(spark, tables_dir), new_run_dir(spark, "gold-archive"), database
    )
    return archive_jobs.catalog_query(
        spark,
        f"SELECT symbol, price_usd, market_cap_usd, report_date FROM {names['market_leaders']} "
        "ORDER BY market_cap_usd DESC NULLS LAST, report_date, symbol LIMIT 10",
    )



# ---------------------------------------------------------------- monitoring


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.quality_report(read_prices(spark, tables_dir))


def gold_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the gold tables published before a reload would change to, recomputed from the reloaded history."""
    prices = read_table(spark, tables_dir, "reloaded_history")
    recomputed = gold.gold_history(prices, partition_dates(prices))
    before = {"market_leaders": "leaders_before_reload", "liquidity_analysis": "liquidity_before_reload", "coin_trends": "trends_before_reload"}
    parts = [
        monitoring.gold_diff(archive_jobs.typed_archive(read_table(spark, tables_dir, name), table), recomputed[table], table)
        for table, name in before.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def market_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.market_beta(read_prices(spark, tables_dir))


def price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.price_forecast(read_prices(spark, tables_dir))


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.market_index(read_prices(spark, tables_dir))


# ---------------------------------------------------------------- running state


def running_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed days one after the other on top of the history, each publishing its trend rows.

    Every day first gets the files that had landed by its end.  Days with later
    files are loaded again afterwards, which corrects the report dates from then on.
    """
    state = TrendState(spark, new_run_dir(spark, "running-trends"))
    state.replace(read_prices(spark, tables_dir).withColumn("load", F.lit("history")), {"history": None})
    landed = read_fetch_files(spark, tables_dir)
    path = new_run_dir(spark, "landed-rows")
    # Decoded once; the loads below read it.
    late = audit.late_files(landed).select("object_key", F.lit(True).alias("late"))
    rows = silver_jobs.load_batch(landed, RUN_AT, partition="folder", keep=["object_key"]).join(late.distinct(), "object_key", "left")
    load = F.concat_ws("-", "year", "month", "day")
    rows.drop("object_key").withColumns({"load": load, "late": F.coalesce("late", F.lit(False))}).write.partitionBy("load", "late").parquet(path)
    batch = spark.read.schema(f"{SILVER_DDL}, year STRING, month STRING, day STRING, load STRING, late BOOLEAN").parquet(path)
    days = [r[0] for r in landed.select(folder_date(F.col("object_key"))).distinct().collect()]
    for day in sorted(days):
        state.replace(batch.where(~F.col("late")), {f"{day}": None})
        state.totals([day])
    again = [r.load for r in batch.where("late").select("load").distinct().collect()]
    if again:
        state.replace(batch, dict.fromkeys(again))
    return state.trends(days)


# ---------------------------------------------------------------- tracing and history


def gold_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed file and position behind every gold row of every landed date."""
    landed = read_fetch_files(spark, tables_dir)
    decoded = bronze.bronze_rows(landed, keep=["file_id", "object_key"], exact_numbers=False, position=True)
    rows = silver.to_silver(decoded, instant_literal(RUN_AT), keep=lineage.SOURCE)
    path = new_run_dir(spark, "traced-rows")
    # Decoded once; each gold table reads it.
    rows.write.parquet(path)
    return lineage.gold_lineage(spark.read.schema(rows.schema).parquet(path))


def price_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.price_versions(read_prices(spark, tables_dir))


def fetch_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outages.fetch_outages(read_table(spark, tables_dir, "longlist_history"))


def price_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.price_levels(read_prices(spark, tables_dir))


def rolling_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of every snapshot date, then answer each trailing window from these alone."""
    path = new_run_dir(spark, "daily-summaries")
    summaries = activity.daily_summaries(read_prices(spark, tables_dir))
    summaries.write.parquet(path)
    return activity.rolling_activity(spark.read.schema(summaries.schema).parquet(path))


# ---------------------------------------------------------------- the long list


def relisted_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relisting.relisted_assets(read_table(spark, tables_dir, "longlist_history"))


def co_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comovement.co_movers(read_table(spark, tables_dir, "longlist_history"))
