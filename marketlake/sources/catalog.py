"""SQL catalog: external tables over the gold and silver folders.

Partitions written to a folder by a path-based write are not visible to SQL
until the table's partitions are recovered from the folder listing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import SILVER_DDL
from marketlake.sources.gold import gold_schema_ddl


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def register_gold_table(spark: SparkSession, database: str, table: str, path: str) -> str:
    """Create (once) an external gold table over ``path``; returns its qualified name."""
    name = f"`{database}`.`{table}`"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({gold_schema_ddl(table)}) "
        f"USING parquet PARTITIONED BY (report_date) LOCATION '{path}'"
    )
    return name


def register_silver_table(spark: SparkSession, database: str, table: str, path: str) -> str:
    name = f"`{database}`.`{table}`"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({SILVER_DDL}, year STRING, month STRING, day STRING) "
        f"USING parquet PARTITIONED BY (year, month, day) LOCATION '{path}'"
    )
    return name


def recover_partitions(spark: SparkSession, qualified_name: str) -> None:
    """Make every partition folder present on storage visible to SQL, and only those."""
    spark.sql(f"MSCK REPAIR TABLE {qualified_name} SYNC PARTITIONS")
    spark.catalog.refreshTable(qualified_name)


def add_report_dates(spark: SparkSession, qualified_name: str, days: list[dt.date]) -> None:
    """Make the folders of some report dates visible to SQL without listing the others."""
    if days:
        parts = " ".join(f"PARTITION (report_date=DATE'{day:%Y-%m-%d}')" for day in days)
        spark.sql(f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {parts}")
    spark.catalog.refreshTable(qualified_name)


def run_sql(spark: SparkSession, query: str) -> DataFrame:
    """Run a SQL string over the registered tables."""
    return spark.sql(query)
