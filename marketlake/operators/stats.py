"""Statistics over silver: volume summaries, distinct assets and percentiles.

All are partial aggregates (combined map-side), so a hot asset or day is
reduced before the shuffle.  Approximate forms use HyperLogLog++ and
Greenwald-Khanna sketches, which merge across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_value

# Rank error of the percentile sketches: 1 / accuracy of n.
PERCENTILE_ACCURACY = 1000


def volume_stats(prices: DataFrame) -> DataFrame:
    """Per coin_id (NULL one group): rows, usable volumes, and min/max/sum/mean of them."""
    v = F.col("volume_24h")
    usable = F.when(is_value(v), v)
    return prices.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(usable).alias("volumes"),
        F.min(usable).alias("min_volume"),
        F.max(usable).alias("max_volume"),
        F.sum(usable).alias("sum_volume"),
        F.avg(usable).alias("avg_volume"),
    )


def approx_assets_per_day(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct coin_id values per snapshot date (HyperLogLog++, relative error ``rsd``)."""
    return prices.groupBy("snapshot_date").agg(
        F.approx_count_distinct("coin_id", rsd).cast("double").alias("assets")
    )


def volume_percentiles(prices: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per asset: number of usable volumes and their approximate median and 95th percentile."""
    v = F.col("volume_24h")
    usable = prices.where(F.col("coin_id").isNotNull() & is_value(v))
    return usable.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, [0.5, 0.95], accuracy).alias("p"),
    ).select("coin_id", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"))


def liquidity_percentiles(prices: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per snapshot date: the number of unrounded volume/cap ratios and their approximate quartiles."""
    v, c = F.col("volume_24h"), F.col("market_cap_usd")
    ratios = prices.where(is_value(v) & is_value(c) & (c != 0)).select(
        "snapshot_date", (v / c).alias("ratio")
    )
    return ratios.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ratio", [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select("snapshot_date", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3"))


def price_volatility(prices: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per asset and snapshot date: the number of fetch-to-fetch returns and their sample standard deviation.

    A return belongs to the later fetch: price / previous price - 1, where the
    previous price is the asset's latest usable price (not NULL, NaN or 0) at a
    strictly earlier (snapshot_ts, processed_at).  Rows tied on that pair count
    as one fetch at their largest price.  Fewer than two returns give a NULL
    deviation.  The previous price is found with the two-level bucketed search,
    so a hot asset is spread over many tasks.
    """
    from marketlake.functions.timecols import order_key
    from marketlake.operators.quality import previous_value, time_bucket

    p = F.col("price_usd")
    usable = prices.where(F.col("coin_id").isNotNull() & is_value(p) & (p != 0))
    keys = usable.groupBy(
        "coin_id",
        time_bucket(F.col("snapshot_ts"), bucket_seconds).alias("_bucket"),
        order_key(F.col("snapshot_ts"), F.col("processed_at")).alias("_order"),
    ).agg(F.max(p).alias("price"), F.min("snapshot_date").alias("snapshot_date"))
    moves = previous_value(keys, "coin_id", "_order", "price", "_bucket", unique=True)
    ret = F.col("price") / F.col("prev") - 1
    return moves.groupBy("coin_id", "snapshot_date").agg(
        F.count(ret).alias("returns"), F.stddev_samp(ret).alias("volatility")
    )
