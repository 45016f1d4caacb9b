"""Silver price history on storage: Parquet partitioned by year, month, day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import SILVER_COLUMNS, SILVER_PARTITIONS, SILVER_SCHEMA


def write_silver(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write silver rows partitioned by year/month/day.

    ``mode="append"`` adds files; ``mode="replace"`` replaces exactly the
    partitions present in ``rows`` and leaves every other partition alone
    (dynamic partition overwrite, set on this write only).  The rebalance hint
    lets adaptive execution size output files and split a hot day.
    """
    out = rows.select(*SILVER_COLUMNS).hint("rebalance", *SILVER_PARTITIONS)
    writer = out.write.partitionBy(*SILVER_PARTITIONS)
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "append":
        writer = writer.mode("append")
    else:
        raise ValueError(f"unknown silver write mode {mode!r}")
    writer.parquet(path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Scan a silver folder, partitions discovered, with the declared schema.

    Declaring the partition columns as strings keeps '07' from being read back as 7.
    """
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)
