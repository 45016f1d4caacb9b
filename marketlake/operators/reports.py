"""Dashboard views over the published gold tables (leaders, trends, liquidity).

The published tables store report_date as 'yyyy-MM-dd' text; every view
parses it to a date.  Views keyed by symbol merge assets that share one, as
the dashboard charts do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.formatting import money
from marketlake.functions.timecols import parse_report_date


def with_report_date(archive: DataFrame) -> DataFrame:
    return archive.withColumn("report_date", parse_report_date(F.col("report_date")))


def ranked_leaders(leaders: DataFrame, as_of: dt.date | None = None, k: int = 10) -> DataFrame:
    """The k largest leader rows by cap across report dates (repeats count), with ``position``.

    Ties: earlier report date, smaller coin_id, then symbol and price.  The
    global ``row_number() <= k`` is trimmed per input split first, so only k
    rows per split reach the single final task.
    """
    df = with_report_date(leaders)
    if as_of is not None:
        df = df.where(F.col("report_date") <= F.lit(as_of))
    w = Window.orderBy(
        F.col("market_cap_usd").desc_nulls_last(),
        F.col("report_date").asc(),
        F.col("coin_id").asc(),
        F.col("symbol").asc(),
        F.col("price_usd").asc(),
    )
    return df.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)


def leaders_all_time(leaders: DataFrame, as_of: dt.date | None = None, k: int = 10) -> DataFrame:
    """Dashboard leaders table: the k largest leader rows by cap across all report dates."""
    return (
        ranked_leaders(leaders, as_of, k)
        .orderBy("position")
        .select("symbol", "price_usd", "market_cap_usd", "report_date")
    )


def leader_cards(leaders: DataFrame, n: int = 5) -> DataFrame:
    """The first n all-time leader rows as cards: upper-case label, formatted price and cap."""
    return ranked_leaders(leaders, k=n).select(
        "position",
        F.upper(F.col("symbol")).alias("label"),
        money(F.col("price_usd"), 2).alias("value"),
        F.concat(F.lit("Cap: "), money(F.col("market_cap_usd"), 0)).alias("delta"),
    )


def trend_history(trends: DataFrame) -> DataFrame:
    """Every published trend row's date, current price, symbol and change, oldest first."""
    return with_report_date(trends).select("report_date", "current_price", "symbol", "price_change_pct").orderBy(
        "report_date"
    )


def liquidity_ranking(liquidity: DataFrame) -> DataFrame:
    """Every published liquidity row, highest ratio first (NaN first, NULL last)."""
    return (
        with_report_date(liquidity)
        .select("symbol", "liquidity_ratio", "report_date")
        .orderBy(F.col("liquidity_ratio").desc_nulls_last(), F.col("report_date").asc(), F.col("symbol").asc())
    )


def price_series(trends: DataFrame) -> DataFrame:
    """One date-ordered series of (report_date, current_price) per symbol.

    A series holds one point per published row of the symbol; it is the chart's
    own data, so it grows with the number of report dates, not with silver.
    """
    points = with_report_date(trends).select(
        "symbol", F.struct(F.col("report_date"), F.col("current_price")).alias("point")
    )
    return points.groupBy("symbol").agg(F.sort_array(F.collect_list("point")).alias("points"))


def liquidity_by_symbol(liquidity: DataFrame) -> DataFrame:
    """Per symbol: rows on its bar and the total of its ratios.

    Ratios carry 4 decimals, so they are summed as decimals and the total is
    exact.  An infinite ratio makes the total infinite; NaN, or infinities of
    both signs, make it NaN; no ratio makes it NULL.
    """
    r = F.col("liquidity_ratio")
    endless = F.when(F.isnan(r) | (F.abs(r) == float("inf")), r)
    finite = r.isNotNull() & endless.isNull()
    exact = F.sum(F.when(finite, r.try_cast("decimal(38,4)")))
    return liquidity.groupBy("symbol").agg(
        F.coalesce(F.sum(endless), exact.cast("double")).alias("total_ratio"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def gainers_losers(trends: DataFrame, k: int = 10) -> DataFrame:
    """Per report date, the k largest gains and the k largest losses by price_change_pct."""
    df = with_report_date(trends)
    pct = F.col("price_change_pct")
    moved = df.where(pct.isNotNull() & ~F.isnan(pct) & (pct != 0)).withColumn(
        "direction", F.when(pct > 0, F.lit("gainer")).otherwise(F.lit("loser"))
    )
    strength = F.when(F.col("direction") == "gainer", pct).otherwise(-pct)
    w = Window.partitionBy("report_date", "direction").orderBy(
        strength.desc(), F.col("coin_id").asc_nulls_last(), F.col("symbol").asc_nulls_last()
    )
    return (
        moved.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("report_date", "direction", F.col("rank").cast("int").alias("rank"), "coin_id", "symbol", "price_change_pct")
    )
