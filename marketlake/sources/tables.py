"""Reading the lakehouse tables from a folder of Parquet files (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from marketlake.session import new_run_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver price history with its declared schema."""
    return spark.read.schema(SILVER_SCHEMA).parquet(table_path(tables_dir, "price_history")).select(*SILVER_COLUMNS)


def read_fetch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing-zone files as rows: file_id, object_key, landed_at, body."""
    return read_table(spark, tables_dir, "fetch_files").select("file_id", "object_key", "landed_at", "body")


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the session's shared work folder and read back, for steps that use them several times."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
