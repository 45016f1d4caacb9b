"""Silver: typed snapshot rows, daily partitions and per-day counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import number_from_text
from marketlake.functions.timecols import date_parts, partition_date
from marketlake.schemas import SILVER_COLUMNS


def to_silver(bronze: DataFrame, processed_at: Column, partition: Column | None = None, keep: list[str] | tuple = ()) -> DataFrame:
    """Bronze rows to typed silver rows; no row is dropped.

    Renames id to coin_id, reads the three numbers as doubles (malformed text
    gives NULL, never an error), stamps ``processed_at`` and adds year/month/day:
    from ``snapshot_date`` by default, or from ``partition`` (a date column),
    e.g. the load day of a daily run or the folder date of a backfill.  Columns
    in ``keep`` come first, unchanged.
    """
    snapshot_date = F.to_date(F.col("snapshot_ts"))
    part = partition if partition is not None else snapshot_date
    year, month, day = date_parts(part)
    return bronze.select(
        *keep,
        F.col("id").alias("coin_id"),
        F.col("symbol"),
        F.col("name"),
        number_from_text(F.col("current_price")).alias("price_usd"),
        number_from_text(F.col("market_cap")).alias("market_cap_usd"),
        number_from_text(F.col("total_volume")).alias("volume_24h"),
        processed_at.cast("timestamp").alias("processed_at"),
        F.col("snapshot_ts"),
        snapshot_date.alias("snapshot_date"),
        year.alias("year"),
        month.alias("month"),
        day.alias("day"),
    )


def with_partition_date(prices: DataFrame, name: str = "partition_date") -> DataFrame:
    return prices.withColumn(name, partition_date(F.col("year"), F.col("month"), F.col("day")))


def partition_filter(day: dt.date) -> Column:
    """Equalities on the partition strings, so the scan prunes to one day."""
    return (
        (F.col("year") == f"{day:%Y}") & (F.col("month") == f"{day:%m}") & (F.col("day") == f"{day:%d}")
    )


def daily_snapshot(prices: DataFrame, as_of: dt.date) -> DataFrame:
    """The rows the load run of ``as_of`` wrote: its year/month/day partition, unchanged."""
    return prices.where(partition_filter(as_of)).select(*SILVER_COLUMNS)


def load_counts(prices: DataFrame) -> DataFrame:
    """Rows per snapshot date, repeats, NULL rows and late rows included."""
    return prices.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("row_count"))
