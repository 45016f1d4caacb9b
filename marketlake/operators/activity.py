"""Market activity over trailing windows, from small daily summaries that are stored once and merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_value

# Relative error of the number of assets: about 1.04 / sqrt(2 ** HLL_SIZE), below 1%.
HLL_SIZE = 14
# Rank error of the quantiles: about 2.3 / KLL_SIZE, below a third of a percent.
KLL_SIZE = 800
WINDOW_DAYS = 30


def daily_summaries(prices: DataFrame) -> DataFrame:
    """One row per snapshot date: sketches of its assets and of its traded volumes, and the number of volumes."""
    volume = F.when(is_value(F.col("volume_24h")), F.col("volume_24h"))
    return prices.groupBy("snapshot_date").agg(
        F.hll_sketch_agg("coin_id", HLL_SIZE).alias("assets"), F.count(volume).alias("n_volumes"), F.kll_sketch_agg_double(volume, KLL_SIZE).alias("volumes")
    )


def rolling_activity(summaries: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per date of ``summaries``: assets and volumes of the ``days`` days that end with it, from the summaries alone."""
    until = F.sequence(F.col("snapshot_date"), F.date_add("snapshot_date", days - 1))
    dates = summaries.select("snapshot_date")
    in_window = summaries.withColumn("snapshot_date", F.explode(until)).join(dates, "snapshot_date", "left_semi")
    merged = in_window.groupBy("snapshot_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("assets")).cast("double").alias("assets"), F.sum("n_volumes").alias("n_volumes"), F.kll_merge_agg_double("volumes").alias("volumes")
    )
    quantiles = (F.when(F.col("n_volumes") > 0, F.kll_sketch_get_quantile_double("volumes", F.lit(q))).alias(name) for q, name in ((0.5, "volume_p50"), (0.95, "volume_p95")))
    return merged.select("snapshot_date", "assets", "n_volumes", *quantiles)
