"""Jobs over the published gold archives: repair, partition overwrite, upsert, catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.reports import with_report_date
from marketlake.plans.gold_jobs import partition_counts
from marketlake.schemas import GOLD_TABLES
from marketlake.sources.catalog import create_database, recover_partitions, register_gold_table, run_sql
from marketlake.sources.gold import read_gold, write_gold


def typed_archive(archive: DataFrame, table: str) -> DataFrame:
    """A published archive with report_date parsed from 'yyyy-MM-dd', in table column order."""
    return with_report_date(archive).select(*GOLD_TABLES[table][1])


def repair_leaders_archive(spark: SparkSession, archive: DataFrame, path: str) -> DataFrame:
    """Drop the exact copies left by report dates written twice; store report_date as a date.

    Rows that differ in any column all stay.  The table is rewritten whole,
    partitioned by report_date; repairing the output again changes nothing.
    """
    repaired = typed_archive(archive, "market_leaders").distinct()
    repaired.write.mode("overwrite").partitionBy("report_date").parquet(path)
    return read_gold(spark, path, "market_leaders")


def overwrite_partition(spark: SparkSession, path: str, table: str, rows: DataFrame) -> DataFrame:
    """Replace the report dates present in ``rows`` and return the table read back.

    Every other date stays as it was; empty ``rows`` change nothing.
    """
    write_gold(rows.select(*GOLD_TABLES[table][1]), path, mode="replace")
    return read_gold(spark, path, table)


def upsert_trends(spark: SparkSession, path: str, new_rows: DataFrame) -> DataFrame:
    """Merge freshly computed trend rows into a published trends table by whole report dates.

    Dates present in ``new_rows`` are replaced by exactly those rows; other
    dates keep their archived rows, repeats included.  Re-merging is a no-op.
    """
    return overwrite_partition(spark, path, "coin_trends", new_rows)


def register_archives(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, database: str
) -> dict[str, str]:
    """Write each archive partitioned by report_date, register it and recover its partitions."""
    create_database(spark, database, f"{root}/_catalog")
    names = {}
    for table, rows in tables.items():
        path = f"{root}/{table}"
        write_gold(typed_archive(rows, table), path, mode="append")
        names[table] = register_gold_table(spark, database, table, path)
        recover_partitions(spark, names[table])
    return names


def repair_after_external_writes(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, database: str, split: dt.date
) -> DataFrame:
    """Register the gold folders, add partitions to them outside SQL, then repair.

    Report dates up to ``split`` are written before the tables are registered,
    later ones afterwards by path, which SQL does not see until the
    partitions are recovered.  Returns rows per (table, report_date) read
    through SQL after the repair.
    """
    create_database(spark, database, f"{root}/_catalog")
    names = {}
    for table, rows in tables.items():
        path = f"{root}/{table}"
        typed = typed_archive(rows, table)
        write_gold(typed.where(F.col("report_date") <= F.lit(split)), path, mode="append")
        names[table] = register_gold_table(spark, database, table, path)
        recover_partitions(spark, names[table])
    for table, rows in tables.items():
        typed = typed_archive(rows, table)
        write_gold(typed.where(~(F.col("report_date") <= F.lit(split))), f"{root}/{table}", mode="append")
    for name in names.values():
        recover_partitions(spark, name)
    return partition_counts(spark, names)


def catalog_query(spark: SparkSession, query: str) -> DataFrame:
    """Run a SQL string over the registered gold tables."""
    return run_sql(spark, query)
