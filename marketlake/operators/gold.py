"""Gold: market leaders, liquidity ranking and price trends.

Each table exists for one report date (the daily job) and for many dates at
once (history/backfill).  The daily forms read one silver partition; the
history forms rank every partition in one job, with a per-date top-k that
Spark trims on the map side (``WindowGroupLimit``) before the shuffle, so a
day never moves more than k rows per input split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import liquidity_ratio, pct_change
from marketlake.functions.timecols import order_key
from marketlake.operators.silver import daily_snapshot, with_partition_date
from marketlake.schemas import LEADERS_COLUMNS, LIQUIDITY_COLUMNS

PARTITION = ["year", "month", "day"]


def _leader_order() -> list[Column]:
    # Largest cap first (NaN above every number, NULL last), then smaller coin_id, then earlier fetch.
    return [
        F.col("market_cap_usd").desc_nulls_last(),
        F.col("coin_id").asc_nulls_last(),
        F.col("snapshot_ts").asc_nulls_last(),
    ]


def _liquidity_order() -> list[Column]:
    return [
        F.col("liquidity_ratio").desc_nulls_last(),
        F.col("coin_id").asc_nulls_last(),
        F.col("snapshot_ts").asc_nulls_last(),
    ]


def _with_ratio(prices: DataFrame) -> DataFrame:
    return prices.withColumn("liquidity_ratio", liquidity_ratio(F.col("volume_24h"), F.col("market_cap_usd")))


def market_leaders(prices: DataFrame, as_of: dt.date, k: int = 10) -> DataFrame:
    """The k rows of the ``as_of`` partition with the largest market cap (not de-duplicated)."""
    return (
        daily_snapshot(prices, as_of)
        .orderBy(*_leader_order())
        .limit(k)
        .select("coin_id", "symbol", "price_usd", "market_cap_usd", F.lit(as_of).alias("report_date"))
    )


def liquidity_analysis(prices: DataFrame, as_of: dt.date, k: int = 10) -> DataFrame:
    """The k rows of the ``as_of`` partition with the highest rounded volume/cap ratio."""
    return (
        _with_ratio(daily_snapshot(prices, as_of))
        .orderBy(*_liquidity_order())
        .limit(k)
        .select("coin_id", "symbol", "liquidity_ratio", F.lit(as_of).alias("report_date"))
    )


def _trend_columns(df: DataFrame, report_date: Column) -> DataFrame:
    return df.select(
        "coin_id",
        "symbol",
        "initial_price",
        "current_price",
        "avg_price_period",
        pct_change(F.col("initial_price"), F.col("current_price")).alias("price_change_pct"),
        report_date.alias("report_date"),
    )


def coin_trends(prices: DataFrame, as_of: dt.date) -> DataFrame:
    """Per (coin_id, symbol) seen up to ``as_of``: first and latest price, mean and change.

    First and latest are taken by (snapshot_ts, processed_at), so the result
    does not depend on file order; a NULL price there stays NULL.  The mean
    skips NULLs and counts repeats.
    """
    key = order_key(F.col("snapshot_ts"), F.col("processed_at"))
    groups = (
        prices.where(F.col("snapshot_date") <= F.lit(as_of))
        .groupBy("coin_id", "symbol")
        .agg(
            F.min_by("price_usd", key).alias("initial_price"),
            F.max_by("price_usd", key).alias("current_price"),
            F.avg("price_usd").alias("avg_price_period"),
        )
    )
    return _trend_columns(groups, F.lit(as_of))


def partition_dates(prices: DataFrame) -> DataFrame:
    """The distinct load dates (year/month/day partitions) as ``report_date``."""
    return with_partition_date(prices.select(*PARTITION).distinct(), "report_date").select("report_date")


def _restrict(prices: DataFrame, start: dt.date | None, end: dt.date | None, dates: DataFrame | None) -> DataFrame:
    df = with_partition_date(prices, "report_date")
    if start is not None:
        df = df.where(F.col("report_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("report_date") <= F.lit(end))
    if dates is not None:
        # One row per calendar day at most, so broadcasting the list is bounded.
        df = df.join(F.broadcast(dates.select("report_date").distinct()), "report_date", "left_semi")
    return df


def _top_k_per_partition(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*PARTITION).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)


def leaders_history(
    prices: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    dates: DataFrame | None = None,
    k: int = 10,
) -> DataFrame:
    """market_leaders of every partition date (optionally within a range or date list)."""
    ranked = _top_k_per_partition(_restrict(prices, start, end, dates), _leader_order(), k)
    return ranked.select(*LEADERS_COLUMNS)


def liquidity_history(
    prices: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    dates: DataFrame | None = None,
    k: int = 10,
) -> DataFrame:
    """liquidity_analysis of every partition date (optionally within a range or date list)."""
    ranked = _top_k_per_partition(_with_ratio(_restrict(prices, start, end, dates)), _liquidity_order(), k)
    return ranked.select(*LIQUIDITY_COLUMNS)


def trends_history(prices: DataFrame, report_dates: DataFrame | None = None) -> DataFrame:
    """coin_trends for every report date in one job (default: every partition date).

    Dense: a (coin_id, symbol) group appears on every report date on or after
    its first snapshot date, at its values as of that date.  Rows are first
    reduced to one state row per group and snapshot date (first and last price
    by order key, sum and count of prices, NaN flag), so the per-group window
    below sees at most one row per day and a hot asset cannot overload it.
    """
    if report_dates is None:
        report_dates = partition_dates(prices)
    report_dates = report_dates.select("report_date").distinct()
    key = order_key(F.col("snapshot_ts"), F.col("processed_at"))
    price = F.col("price_usd")
    daily = prices.groupBy("coin_id", "symbol", F.col("snapshot_date").alias("date")).agg(
        F.min(key).alias("first_key"),
        F.min_by(price, key).alias("first_price"),
        F.max(key).alias("last_key"),
        F.max_by(price, key).alias("last_price"),
        F.sum(F.when(~F.isnan(price), price)).alias("price_sum"),
        F.count(price).alias("price_count"),
        F.max(F.isnan(price)).alias("has_nan"),
    )
    last_report = report_dates.agg(F.max("report_date")).first()[0]
    if last_report is None:
        last_report = dt.date(1970, 1, 1)
    days = Window.partitionBy("coin_id", "symbol").orderBy("date")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.where(F.col("date") <= F.lit(last_report)).select(
        "coin_id",
        "symbol",
        "date",
        F.date_sub(F.lead("date").over(days), 1).alias("until"),
        F.min_by("first_price", "first_key").over(so_far).alias("initial_price"),
        F.max_by("last_price", "last_key").over(so_far).alias("current_price"),
        F.sum("price_sum").over(so_far).alias("s"),
        F.sum("price_count").over(so_far).alias("n"),
        F.max("has_nan").over(so_far).alias("nan"),
    )
    # A day's state holds for every report date up to the group's next day.
    lasting = F.sequence("date", F.coalesce("until", F.lit(last_report)))
    reported = running.withColumn("date", F.explode(lasting)).join(
        # One row per calendar day at most, so broadcasting the date list is bounded.
        F.broadcast(report_dates.withColumnRenamed("report_date", "date")),
        "date",
        "left_semi",
    )
    mean = F.when(F.col("nan"), F.lit(float("nan"))).when(F.col("n") > 0, F.col("s") / F.col("n"))
    return _trend_columns(reported.withColumn("avg_price_period", mean), F.col("date"))


def gold_history(prices: DataFrame, dates: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three gold tables of many report dates (default: every partition date)."""
    if dates is None:
        dates = partition_dates(prices)
    return {
        "market_leaders": leaders_history(prices, dates=dates),
        "liquidity_analysis": liquidity_history(prices, dates=dates),
        "coin_trends": trends_history(prices, dates),
    }



def daily_ohlc(prices: DataFrame) -> DataFrame:
    """Per asset and snapshot date: open, high, low and close price and the number of fetches.

    Open and close are the prices of the day's earliest and latest row by
    (snapshot_ts, processed_at), NULL kept; high and low skip NULL and NaN.
    A partial aggregate, so an asset fetched all day long is reduced map-side.
    """
    key = order_key(F.col("snapshot_ts"), F.col("processed_at"))
    price = F.col("price_usd")
    usable = F.when(~F.isnan(price), price)
    return (
        prices.where(F.col("coin_id").isNotNull())
        .groupBy("coin_id", "snapshot_date")
        .agg(
            F.min_by(price, key).alias("open_price"),
            F.max(usable).alias("high_price"),
            F.min(usable).alias("low_price"),
            F.max_by(price, key).alias("close_price"),
            F.countDistinct("snapshot_ts").alias("snapshots"),
        )
    )
