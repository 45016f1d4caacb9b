"""Silver back to the fetch-response form: one JSON array of asset objects per fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.quality import dedup_snapshots


def payload_encode(prices: DataFrame) -> DataFrame:
    """Per snapshot_ts: the number of assets and the fetch payload as JSON text.

    Rows are de-duplicated by (coin_id, snapshot_ts) first.  Objects carry id,
    symbol, name, current_price, market_cap, total_volume; NULL is written as
    JSON null and NaN as the string "NaN".  Objects are ordered by cap, largest
    first, NULL last, then coin_id.  A fetch is one API page, so each group is
    small.
    """
    rows = dedup_snapshots(prices.where(F.col("coin_id").isNotNull()))
    cap = F.col("market_cap_usd")
    obj = F.struct(
        F.col("coin_id").alias("id"),
        F.col("symbol"),
        F.col("name"),
        F.col("price_usd").alias("current_price"),
        cap.alias("market_cap"),
        F.col("volume_24h").alias("total_volume"),
    )
    # Ascending sort key: non-NULL caps first, NaN before numbers, larger caps first, then coin_id.
    item = F.struct(
        cap.isNull().alias("k1"),
        (~F.isnan(cap)).alias("k2"),
        (-cap).alias("k3"),
        F.col("coin_id").alias("k4"),
        obj.alias("obj"),
    )
    grouped = rows.groupBy("snapshot_ts").agg(
        F.count(F.lit(1)).alias("n_assets"), F.sort_array(F.collect_list(item)).alias("items")
    )
    return grouped.select(
        "snapshot_ts",
        "n_assets",
        F.to_json(F.transform("items", lambda x: x["obj"]), {"ignoreNullFields": "false"}).alias("payload"),
    )
