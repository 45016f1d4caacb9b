"""Gold tables on storage: Parquet partitioned by report_date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import GOLD_TABLES


def write_gold(rows: DataFrame, path: str, mode: str = "replace") -> None:
    """Write gold rows partitioned by report_date.

    ``mode="replace"`` replaces only the report dates present in ``rows``; an
    empty ``rows`` leaves the table as it was.  ``mode="append"`` adds files.
    """
    writer = rows.hint("rebalance", "report_date").write.partitionBy("report_date")
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "append":
        writer = writer.mode("append")
    else:
        raise ValueError(f"unknown gold write mode {mode!r}")
    writer.parquet(path)


def gold_schema_ddl(table: str) -> str:
    columns, _ = GOLD_TABLES[table]
    return f"{columns}, report_date DATE"


def read_gold(spark: SparkSession, path: str, table: str) -> DataFrame:
    _, ordered = GOLD_TABLES[table]
    return spark.read.schema(gold_schema_ddl(table)).parquet(path).select(*ordered)
