"""Daily closing prices as they were known at any past moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timecols import instant_literal

VALUES = ["snapshot_ts", "price_usd", "market_cap_usd"]


def price_versions(prices: DataFrame) -> DataFrame:
    """Each asset's close of each snapshot date, with the time from which and to which it was the known one.

    Known at a moment is the row with the greatest snapshot_ts, then
    processed_at, price and cap (NULL lowest, NaN highest) among those processed
    by then.  Periods in which the values stay the same are one; the last one has
    no end.  Rows of one load run are reduced before the shuffle.
    """
    day = ["coin_id", "snapshot_date"]
    close = F.struct("snapshot_ts", "processed_at", "price_usd", "market_cap_usd")
    loads = prices.where("coin_id IS NOT NULL").groupBy(*day, "processed_at").agg(F.max(close).alias("close"))
    in_order = Window.partitionBy(*day).orderBy("processed_at")
    known = loads.select(*day, "processed_at", F.max("close").over(in_order).alias("close"))
    values = F.struct(*(f"close.{v}" for v in VALUES))
    # The first row differs from none, as a struct never is NULL itself.
    changes = known.withColumns({"values": values, "before": F.lag(values).over(in_order)}).where(~F.col("values").eqNullSafe(F.col("before")))
    return changes.select(
        *day, F.col("processed_at").alias("known_from"), F.lead("processed_at").over(in_order).alias("known_to"), *(f"values.{v}" for v in VALUES)
    )


def closes_known_at(versions: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """All assets' daily closes as known at each of some moments: (known_at, coin_id, snapshot_date, snapshot_ts, price_usd, market_cap_usd)."""
    asked = F.array(*(instant_literal(m) for m in moments))
    held = F.filter(asked, lambda m: (F.col("known_from") <= m) & (F.col("known_to").isNull() | (m < F.col("known_to"))))
    return versions.select(F.explode(held).alias("known_at"), "coin_id", "snapshot_date", *VALUES)
