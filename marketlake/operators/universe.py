"""The fetched universe: top-N assets by cap per snapshot date, and its churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.quality import latest_per_day


def top_n_universe(prices: DataFrame, n: int = 100) -> DataFrame:
    """Per snapshot date, the n largest assets by cap from each asset's latest row that day."""
    latest = latest_per_day(prices.where(F.col("coin_id").isNotNull()))
    w = Window.partitionBy("snapshot_date").orderBy(
        F.col("market_cap_usd").desc_nulls_last(), F.col("coin_id").asc()
    )
    return (
        latest.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("snapshot_date", F.col("rank").cast("int").alias("rank"), "coin_id", "symbol", "market_cap_usd")
    )


def universe_churn(prices: DataFrame, n: int = 100) -> DataFrame:
    """Assets that entered or left the top-n universe since the previous snapshot date.

    The previous date comes from the list of snapshot dates (one row per day,
    so a single-partition window over it is bounded).  Each universe is joined
    to the next date's on (date, coin_id).
    """
    universe = top_n_universe(prices, n).select("snapshot_date", "coin_id")
    dates = prices.select("snapshot_date").distinct()
    # One row per calendar day: a global window over this list stays small.
    step = dates.select(
        "snapshot_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("previous_date")
    ).where(F.col("previous_date").isNotNull())
    current = universe.join(F.broadcast(step), "snapshot_date").withColumn("in_current", F.lit(True))
    earlier = (
        universe.withColumnRenamed("snapshot_date", "previous_date")
        .join(F.broadcast(step), "previous_date")
        .withColumn("in_previous", F.lit(True))
    )
    both = current.join(earlier, ["snapshot_date", "previous_date", "coin_id"], "full_outer")
    return both.where(F.col("in_current").isNull() | F.col("in_previous").isNull()).select(
        "snapshot_date",
        "coin_id",
        F.when(F.col("in_current").isNotNull(), F.lit("entered")).otherwise(F.lit("left")).alias("change"),
        "previous_date",
    )
