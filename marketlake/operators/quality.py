"""Data-quality steps over silver: de-duplication, filling, forward-fill, freshness.

Every step is idempotent: applying it to its own output changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timecols import MICROS_PER_SECOND, ntz_micros, order_key, to_epoch_micros
from marketlake.schemas import SILVER_COLUMNS

# Width of the time buckets of the previous-value search.
DEFAULT_BUCKET_SECONDS = 3600


# Final tie-breakers after the documented order, so that rows tied on it are
# always resolved the same way and re-runs give identical tables.
TIE_BREAK = ["symbol", "name", "price_usd", "market_cap_usd", "volume_24h"]


def _keep_first(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the first by ``order``, then by the remaining value columns.

    A ``row_number() = 1`` filter is trimmed per input split before the
    shuffle, so a hot key ships one row per split."""
    w = Window.partitionBy(*keys).orderBy(*order, *[F.col(c).asc_nulls_first() for c in TIE_BREAK])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_snapshots(prices: DataFrame) -> DataFrame:
    """One row per (coin_id, snapshot_ts), NULL coin_id being one value: the latest load run's row."""
    return _keep_first(prices, ["coin_id", "snapshot_ts"], [F.col("processed_at").desc()]).select(*SILVER_COLUMNS)


def latest_per_day(prices: DataFrame) -> DataFrame:
    """Each asset's latest snapshot of every day (greatest snapshot_ts, then processed_at)."""
    return _keep_first(
        prices, ["coin_id", "snapshot_date"], [F.col("snapshot_ts").desc(), F.col("processed_at").desc()]
    ).select(*SILVER_COLUMNS)


def fill_prices(prices: DataFrame) -> DataFrame:
    """NULL and NaN prices become 0.0; everything else unchanged."""
    p = F.col("price_usd")
    return prices.withColumn("price_usd", F.when(p.isNull() | F.isnan(p), F.lit(0.0)).otherwise(p)).select(
        *SILVER_COLUMNS
    )


def previous_value(
    rows: DataFrame,
    key: str,
    order: str,
    value: str,
    bucket: str,
    unique: bool = False,
) -> DataFrame:
    """For each distinct (key, order): the latest non-NULL ``value`` at a strictly earlier order.

    Unless ``unique`` says rows are already one per (key, order), they are
    first reduced to one (largest value).  The search then runs in two levels
    so no single asset's history lands in one task: within each (key, bucket)
    - bucket being a coarse, order-monotone slice such as the hour - and, for
    the first rows of a bucket, from the last value of the preceding buckets
    of that key (a table of one row per key and bucket).  Returns the reduced
    rows with ``prev`` added.
    """
    per_order = rows if unique else rows.groupBy(key, bucket, order).agg(F.max(value).alias(value))
    within = Window.partitionBy(key, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    per_order = per_order.withColumn("_prev_in", F.last(value, ignorenulls=True).over(within))
    bucket_last = per_order.groupBy(key, bucket).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_last")
    )
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = bucket_last.select(key, bucket, F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    return (
        per_order.join(carry, [key, bucket], "left")
        .withColumn("prev", F.coalesce(F.col("_prev_in"), F.col("_carry")))
        .drop("_prev_in", "_carry")
    )


def time_bucket(ts, bucket_seconds: int = DEFAULT_BUCKET_SECONDS):
    """Order-monotone time slice of a snapshot time, ``bucket_seconds`` wide."""
    return F.floor(ntz_micros(ts) / (bucket_seconds * MICROS_PER_SECOND))


def ffill_volume(prices: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """NULL volumes take the asset's latest earlier known volume.

    "Earlier" is strictly earlier in (snapshot_ts, processed_at); NaN is a value
    and can be carried.  Leading gaps and NULL coin_id rows stay as they are.
    Only rows with a gap are joined to the fill table.
    """
    keyed = prices.withColumn("_order", order_key(F.col("snapshot_ts"), F.col("processed_at"))).withColumn(
        "_bucket", time_bucket(F.col("snapshot_ts"), bucket_seconds)
    )
    known = keyed.where(F.col("coin_id").isNotNull())
    prev = previous_value(known, "coin_id", "_order", "volume_24h", "_bucket").select("coin_id", "_order", "prev")
    gaps = keyed.where(F.col("coin_id").isNotNull() & F.col("volume_24h").isNull())
    filled = gaps.join(prev, ["coin_id", "_order"], "left").withColumn("volume_24h", F.col("prev"))
    rest = keyed.where(F.col("coin_id").isNull() | F.col("volume_24h").isNotNull())
    return rest.select(*SILVER_COLUMNS).unionByName(filled.select(*SILVER_COLUMNS))


def freshness(prices: DataFrame, now: dt.datetime, max_age_hours: float = 24) -> DataFrame:
    """Per asset: last snapshot time, its age in whole seconds at ``now``, and whether
    it is strictly younger than ``max_age_hours``."""
    now_us = to_epoch_micros(now)
    last = prices.where(F.col("coin_id").isNotNull()).groupBy("coin_id").agg(F.max("snapshot_ts").alias("last_seen"))
    age_us = F.lit(now_us) - ntz_micros(F.col("last_seen"))
    return last.select(
        "coin_id",
        "last_seen",
        age_us.alias("_age_us"),
    ).select(
        "coin_id",
        "last_seen",
        F.when(F.col("_age_us") >= 0, F.floor(F.col("_age_us") / MICROS_PER_SECOND))
        .otherwise(-F.floor(-F.col("_age_us") / MICROS_PER_SECOND))
        .cast("long")
        .alias("age_seconds"),
        (F.col("_age_us") < F.lit(int(max_age_hours * 3600 * MICROS_PER_SECOND))).alias("is_fresh"),
    )


REJECT_MISSING_COIN = "missing_coin_id"


def clean_silver(prices: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> tuple[DataFrame, DataFrame]:
    """The advertised silver cleaning, in order.

    1. Reject rows without coin_id (returned as the quarantine, with a reason).
    2. De-duplicate to one row per (coin_id, snapshot_ts), latest load run wins.
    3. NULL and NaN prices become 0.0.
    4. NULL volumes take the latest non-NULL volume of a strictly earlier
       snapshot_ts of the same asset among the de-duplicated rows.
    Returns (clean rows, rejected rows with ``reject_reason``).
    """
    rejected = prices.where(F.col("coin_id").isNull()).withColumn("reject_reason", F.lit(REJECT_MISSING_COIN))
    kept = dedup_snapshots(prices.where(F.col("coin_id").isNotNull()))
    kept = fill_prices(kept)
    keyed = kept.withColumn("_order", ntz_micros(F.col("snapshot_ts"))).withColumn(
        "_bucket", time_bucket(F.col("snapshot_ts"), bucket_seconds)
    )
    prev = previous_value(keyed, "coin_id", "_order", "volume_24h", "_bucket").select("coin_id", "_order", "prev")
    gaps = keyed.where(F.col("volume_24h").isNull())
    filled = gaps.join(prev, ["coin_id", "_order"], "left").withColumn("volume_24h", F.col("prev"))
    clean = keyed.where(F.col("volume_24h").isNotNull()).select(*SILVER_COLUMNS).unionByName(
        filled.select(*SILVER_COLUMNS)
    )
    return clean, rejected
