"""Gold jobs: the daily gold load, the end-to-end daily run, backfills and re-runs.

Gold tables live at ``<gold_root>/<table>`` as Parquet partitioned by
report_date and are registered as external tables of a SQL database; each
write replaces only the report dates it carries, then the tables' partitions
are recovered so SQL sees them.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marketlake.functions.keys import folder_date, in_folders
from marketlake.operators.audit import late_files
from marketlake.operators.gold import gold_history, liquidity_analysis, market_leaders, partition_dates
from marketlake.operators.silver import with_partition_date
from marketlake.plans.silver_jobs import load_batch, partitions_of, require_valid_rows, silver_load
from marketlake.plans.trend_state import silver_trends
from marketlake.schemas import GOLD_TABLES, SILVER_COLUMNS, SILVER_PARTITIONS
from marketlake.sources.catalog import add_report_dates, create_database, recover_partitions, register_gold_table
from marketlake.sources.gold import write_gold
from marketlake.sources.partitions import replace_partitions
from marketlake.sources.silver import read_silver


def publish(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    gold_root: str,
    database: str,
    days: list[dt.date] | None = None,
) -> dict[str, str]:
    """Write each gold table (replacing only its report dates), register it and make the dates visible to SQL.

    With ``days``, exactly these dates are replaced: one without rows is
    emptied, and a table that SQL knows already gets only their partitions
    added instead of a listing of its whole folder.

    The tables are independent jobs over the same silver input, so their
    writes are submitted side by side; catalog updates follow one by one.
    """
    create_database(spark, database, f"{gold_root}/_catalog")
    covered = None if days is None else spark.createDataFrame([(d,) for d in days], "report_date DATE")

    def write(item):
        table, rows = item
        rows, path = rows.select(*GOLD_TABLES[table][1]), f"{gold_root}/{table}"
        if covered is None:
            write_gold(rows, path, mode="replace")
        else:
            replace_partitions(rows, path, ["report_date"], covered)

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        list(pool.map(write, tables.items()))
    names = {}
    for table in tables:
        known = days is not None and spark.catalog.tableExists(f"`{database}`.`{table}`")
        names[table] = register_gold_table(spark, database, table, f"{gold_root}/{table}")
        if known:
            add_report_dates(spark, names[table], days)
        else:
            recover_partitions(spark, names[table])
    return names


def registered_gold(spark: SparkSession, gold_root: str, database: str) -> dict[str, str]:
    """Register (once) the three gold tables and recover their partitions."""
    create_database(spark, database, f"{gold_root}/_catalog")
    names = {}
    for table in GOLD_TABLES:
        names[table] = register_gold_table(spark, database, table, f"{gold_root}/{table}")
        recover_partitions(spark, names[table])
    return names


def partition_counts(spark: SparkSession, names: dict[str, str], dates: DataFrame | None = None) -> DataFrame:
    """Rows per (table, report_date), read through SQL; optionally only the given dates."""
    out = None
    for table, name in names.items():
        counts = spark.table(name).groupBy("report_date").agg(F.count(F.lit(1)).alias("row_count"))
        if dates is not None:
            counts = counts.join(F.broadcast(dates.select("report_date").distinct()), "report_date", "left_semi")
        counts = counts.select(F.lit(table).alias("table_name"), "report_date", "row_count")
        out = counts if out is None else out.unionByName(counts)
    return out


def silver_counts(prices: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows per silver partition date, for the given dates, as table 'prices'."""
    return (
        with_partition_date(prices, "report_date")
        .join(F.broadcast(dates.select("report_date").distinct()), "report_date", "left_semi")
        .groupBy("report_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("prices").alias("table_name"), "report_date", "row_count")
    )


def gold_load(spark: SparkSession, prices: DataFrame, gold_root: str, as_of: dt.date, database: str) -> DataFrame:
    """The daily gold job: leaders, liquidity and trends of ``as_of``, written and registered.

    ``prices`` is the silver table as it is read, whole.  Trends come from a
    running state under ``gold_root``, so after the first run only the load days
    that have changed since are read.
    Returns one row per table with the rows of its ``as_of`` partition.
    """
    names = publish(spark, daily_gold(prices, gold_root, as_of), gold_root, database, [as_of])
    day = spark.createDataFrame([(as_of,)], "report_date DATE")
    counts = partition_counts(spark, names, day)
    return _every_table(spark, counts, list(names), [as_of])


def daily_gold(prices: DataFrame, gold_root: str, as_of: dt.date) -> dict[str, DataFrame]:
    """The gold tables of one date from its own silver partition and the running trend state next to the gold tables."""
    trends = silver_trends(prices, f"{gold_root}/_trend_state", [as_of])
    return {"market_leaders": market_leaders(prices, as_of), "liquidity_analysis": liquidity_analysis(prices, as_of), "coin_trends": trends}


def _every_table(spark: SparkSession, counts: DataFrame, tables: list[str], days: list[dt.date]) -> DataFrame:
    """Counts for every listed table and date, 0 where a table has no rows."""
    wanted = spark.createDataFrame([(t, d) for t in tables for d in days], "table_name STRING, report_date DATE")
    return wanted.join(counts, ["table_name", "report_date"], "left").select(
        "table_name", "report_date", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )


def daily_run(
    spark: SparkSession,
    landed: DataFrame,
    silver_path: str,
    gold_root: str,
    as_of: dt.date,
    run_at: dt.datetime,
    database: str,
) -> DataFrame:
    """One day end to end: load the day's files into silver, then publish its gold tables.

    Silver partition ``as_of`` is replaced by the day's batch (the run fails
    before any write when the batch has no valid row); the three gold tables
    are computed over the new silver and their ``as_of`` partition replaced.
    Running twice with the same arguments leaves the same tables.  Returns
    rows per table ('prices' and the three gold tables) for ``as_of``.
    """
    silver_load(spark, landed, silver_path, as_of, run_at)
    prices = read_silver(spark, silver_path)
    names = publish(spark, daily_gold(prices, gold_root, as_of), gold_root, database, [as_of])
    day = spark.createDataFrame([(as_of,)], "report_date DATE")
    counts = partition_counts(spark, names, day).unionByName(silver_counts(prices, day))
    return _every_table(spark, counts, ["prices", *names], [as_of])


def _dates_in(prices: DataFrame, start: dt.date | None, end: dt.date | None) -> list[dt.date]:
    dates = partition_dates(prices)
    if start is not None:
        dates = dates.where(F.col("report_date") >= F.lit(start))
    if end is not None:
        dates = dates.where(F.col("report_date") <= F.lit(end))
    # One value per load day: a bounded list.
    return sorted(r.report_date for r in dates.collect() if r.report_date is not None)


LEDGER = "run BIGINT, report_date DATE"


def _newest_run(spark: SparkSession, ledger_path: str) -> tuple[int, set[dt.date]]:
    """The newest backfill in the ledger and the dates it completed; run 0 if there was none."""
    try:
        # One row per run and day: a bounded list.
        entries = spark.read.schema(LEDGER).parquet(ledger_path).distinct().collect()
    except AnalysisException as err:  # a missing ledger means nothing has completed yet
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        entries = []
    newest = max((r.run or 0 for r in entries), default=0)
    return newest, {r.report_date for r in entries if (r.run or 0) == newest and r.report_date is not None}


def gold_backfill(
    spark: SparkSession,
    prices: DataFrame,
    gold_root: str,
    database: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    chunk_days: int | None = None,
) -> DataFrame:
    """Every report date a daily gold run would have left, computed and written in one job.

    Report dates are the partition dates of ``prices`` within [start, end].
    The run is entered in a ledger next to the tables, and after each chunk the
    dates it completed, so ``resume_gold_backfill`` can continue it.
    Returns rows per (table, report_date) in range.
    """
    return resume_gold_backfill(spark, prices, gold_root, database, start, end, chunk_days, fresh=True)


def resume_gold_backfill(
    spark: SparkSession,
    prices: DataFrame,
    gold_root: str,
    database: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    chunk_days: int | None = None,
    fresh: bool = False,
) -> DataFrame:
    """Finish the newest gold backfill: skip the dates that it completed, rewrite the rest.

    A date is complete only after all three tables were written for it.  Dates
    written partly by an interrupted run are not in the ledger, so they are
    computed again and their partitions replaced whole.  Dates outside the
    range are untouched.  ``chunk_days`` bounds how much work a stop can lose.
    """
    ledger = f"{gold_root}/_backfill_ledger"
    dates = _dates_in(prices, start, end)
    run, done = _newest_run(spark, ledger)
    if fresh or run == 0:
        # Entered before any write, so that dates of earlier runs no longer count.
        run, done = run + 1, set()
        spark.createDataFrame([(run, None)], LEDGER).write.mode("append").parquet(ledger)
    todo = [d for d in dates if d not in done]
    size = chunk_days or max(len(todo), 1)
    names = None
    for i in range(0, len(todo), size):
        chunk = todo[i : i + size]
        chunk_df = spark.createDataFrame([(d,) for d in chunk], "report_date DATE")
        names = publish(spark, gold_history(prices, chunk_df), gold_root, database)
        chunk_df.select(F.lit(run).cast("long").alias("run"), "report_date").write.mode("append").parquet(ledger)
    if names is None:
        # Nothing left to write: make sure the tables are registered and current.
        names = registered_gold(spark, gold_root, database)
    in_range = spark.createDataFrame([(d,) for d in dates], "report_date DATE")
    return partition_counts(spark, names, in_range)


def rebuild_all(
    spark: SparkSession,
    prices: DataFrame,
    landed: DataFrame,
    silver_path: str,
    gold_root: str,
    run_at: dt.datetime,
    database: str,
) -> DataFrame:
    """Rebuild silver and every gold report date from scratch.

    Silver is ``prices`` with every partition that has landed files replaced by
    a load of that folder's files; it is written partition by partition
    (replace), so a re-run gives the same table.  Gold is recomputed for every
    partition date of the new silver.  Returns rows per (table, date).
    """
    batch = load_batch(landed, run_at, partition="folder")
    require_valid_rows(batch, "rebuild")
    loaded = landed.select(folder_date(F.col("object_key")).alias("report_date")).distinct()
    untouched = with_partition_date(prices, "report_date").join(F.broadcast(loaded), "report_date", "left_anti")
    silver = untouched.select(*SILVER_COLUMNS).unionByName(batch.select(*SILVER_COLUMNS))
    covered = partition_dates(prices).unionByName(loaded)
    replace_partitions(silver, silver_path, SILVER_PARTITIONS, partitions_of(covered, "report_date"))
    rebuilt = read_silver(spark, silver_path)
    dates = partition_dates(rebuilt)
    names = publish(spark, gold_history(rebuilt, dates), gold_root, database)
    return partition_counts(spark, names).unionByName(silver_counts(rebuilt, dates))


def late_day_rerun(
    spark: SparkSession,
    landed: DataFrame,
    silver_path: str,
    gold_root: str,
    run_at: dt.datetime,
    database: str,
) -> DataFrame:
    """Re-load and re-publish every day that received files after it ended.

    Re-run dates are the folder dates of late files.  Each such silver
    partition is replaced by a load of all its folder's files, late ones
    included; gold of those dates is recomputed over the new silver.  Other
    partitions are untouched and a second run changes nothing.
    """
    dates = late_files(landed).select(F.col("folder_date").alias("report_date")).distinct()
    date_list = [r.report_date for r in dates.collect()]
    if not date_list:
        return spark.createDataFrame([], "table_name STRING, report_date DATE, row_count BIGINT")
    dates = spark.createDataFrame([(d,) for d in date_list], "report_date DATE")
    batch = load_batch(landed.where(in_folders(F.col("object_key"), date_list)), run_at, partition="folder")
    replace_partitions(batch, silver_path, SILVER_PARTITIONS, partitions_of(dates, "report_date"))
    prices = read_silver(spark, silver_path)
    tables = gold_history(prices, dates) | {"coin_trends": silver_trends(prices, f"{gold_root}/_trend_state", date_list)}
    names = publish(spark, tables, gold_root, database, date_list)
    counts = partition_counts(spark, names, dates).unionByName(silver_counts(prices, dates))
    return _every_table(spark, counts, ["prices", *names], date_list)

