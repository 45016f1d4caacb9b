"""How assets move: as one market, with the market as a whole, and from one day to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.quality import latest_per_day


# Log moves beyond this count as this much, so that one broken price does not bend the model.
LARGEST_MOVE = 0.2


def _usable(x: Column) -> Column:
    return F.when((x > 0) & ~F.isnan(x) & (x < float("inf")), x)


def market_beta(prices: DataFrame) -> DataFrame:
    """Per asset: days with a return, and beta and correlation of its returns to the market's.

    A return compares an asset's last price of a date with that of the latest
    earlier date in the table.  The market's return is the mean of all assets',
    weighted by their caps on the earlier date.  Assets with fewer than two such
    days are left out; a market or asset that never moves gives NULL.
    """
    daily = latest_per_day(prices).where(F.col("coin_id").isNotNull()).select(
        "coin_id", "snapshot_date", _usable(F.col("price_usd")).alias("price"), _usable(F.col("market_cap_usd")).alias("cap")
    )
    # One row per calendar day at most: a small table.
    dates = prices.select("snapshot_date").distinct()
    following = dates.select(F.col("snapshot_date").alias("before"), F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("snapshot_date"))
    before = daily.join(F.broadcast(following), daily["snapshot_date"] == following["before"]).select(
        "coin_id", following["snapshot_date"], F.col("price").alias("old_price"), F.col("cap").alias("old_cap")
    )
    moves = daily.join(before, ["coin_id", "snapshot_date"]).select(
        "coin_id", "snapshot_date", "old_cap", (F.col("price") / F.col("old_price") - 1).alias("own")
    ).where(F.col("own").isNotNull())
    weighted = moves.groupBy("snapshot_date").agg(
        F.try_divide(F.sum(F.col("own") * F.col("old_cap")), F.sum("old_cap")).alias("market")
    )
    both = moves.join(F.broadcast(weighted.where(F.col("market").isNotNull())), "snapshot_date")
    return (
        both.groupBy("coin_id")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.covar_pop("own", "market").alias("together"),
            F.var_pop("market").alias("market_var"),
            F.var_pop("own").alias("own_var"),
        )
        .where("n_days >= 2")
        .select(
            "coin_id",
            "n_days",
            F.try_divide("together", "market_var").alias("beta"),
            F.try_divide(F.col("together"), F.sqrt("market_var") * F.sqrt("own_var")).alias("correlation"),
        )
    )


def price_forecast(prices: DataFrame, test_days: int = 30) -> DataFrame:
    """Each asset's next daily price, for the last ``test_days`` dates and the day after the last.

    The model says how much of a day's move carries over to the next: the slope
    of the next log move on the last one, over all assets.  For every forecast
    date it is fitted to the dates before that alone, so later rows change no
    prediction.  An asset gets a forecast if it has a price on the date before.
    """
    daily = (
        latest_per_day(prices)
        .where(F.col("coin_id").isNotNull())
        .select("coin_id", "snapshot_date", _usable(F.col("price_usd")).alias("price"))
        .where(F.col("price").isNotNull())
    )
    in_order = Window.orderBy("snapshot_date")
    # One row per calendar day at most: small tables, which may sit in one task or go to every one.
    calendar = prices.select("snapshot_date").distinct().select(
        "snapshot_date",
        F.coalesce(F.lead("snapshot_date").over(in_order), F.date_add("snapshot_date", 1)).alias("forecast_date"),
        F.row_number().over(Window.orderBy(F.col("snapshot_date").desc())).alias("_age"),
    )
    last = daily.join(F.broadcast(calendar), "snapshot_date")
    before = last.select("coin_id", F.col("forecast_date").alias("snapshot_date"), F.col("price").alias("old_price"))
    actual = daily.select("coin_id", F.col("snapshot_date").alias("forecast_date"), F.col("price").alias("actual_price"))

    def move(new: str, old: str) -> Column:
        change = F.ln(F.col(new) / F.col(old))
        return F.when(change.isNotNull(), F.greatest(F.lit(-LARGEST_MOVE), F.least(F.lit(LARGEST_MOVE), change)))

    moves = (
        last.join(before, ["coin_id", "snapshot_date"], "left")
        .join(actual, ["coin_id", "forecast_date"], "left")
        .withColumns({"_last": move("price", "old_price"), "_next": move("actual_price", "price")})
    )
    known = F.col("_last").isNotNull() & F.col("_next").isNotNull()
    sums = moves.groupBy("forecast_date").agg(
        F.sum(F.when(known, F.col("_last") * F.col("_next"))).alias("xy"), F.sum(F.when(known, F.col("_last") ** 2)).alias("xx")
    )
    earlier = Window.orderBy("forecast_date").rowsBetween(Window.unboundedPreceding, -1)
    fitted = sums.select(
        "forecast_date", F.coalesce(F.try_divide(F.sum("xy").over(earlier), F.sum("xx").over(earlier)), F.lit(0.0)).alias("_slope")
    )
    predicted = F.col("price") * F.exp(F.col("_slope") * F.coalesce("_last", F.lit(0.0)))
    return (
        moves.where(F.col("_age") <= test_days + 1)
        .join(F.broadcast(fitted), "forecast_date")
        .select("coin_id", "forecast_date", F.col("price").alias("last_price"), "actual_price", predicted.alias("predicted_price"))
    )


def market_index(prices: DataFrame, n: int = 100) -> DataFrame:
    """One row per snapshot date: the level of an index of the ``n`` largest assets, and how many it holds.

    The first snapshot date of a month renews the members, weighted by their
    caps.  Until the next renewal date, and on it, the level follows the weighted
    mean of their price changes since then; a member without a price keeps its
    last one.  The index starts at 100 and stays where it is without members.
    """

    def best(column: str) -> Column:
        return F.nanvl(F.col(column), F.lit(None).cast("double")).desc_nulls_last()

    latest = Window.partitionBy("coin_id", "snapshot_date").orderBy(
        F.col("snapshot_ts").desc(), F.col("processed_at").desc(), best("price_usd"), best("market_cap_usd")
    )
    daily = (
        prices.where(F.col("coin_id").isNotNull())
        .withColumn("_rn", F.row_number().over(latest))
        .where("_rn = 1")
        .select("coin_id", "snapshot_date", _usable(F.col("price_usd")).alias("price"), _usable(F.col("market_cap_usd")).alias("cap"))
    )
    # One row per calendar day at most: a small table, in one task.
    in_order = Window.orderBy("snapshot_date")
    renewed = F.min("snapshot_date").over(Window.partitionBy(F.trunc("snapshot_date", "month")))
    calendar = prices.select("snapshot_date").distinct().withColumn("renewed", renewed)
    # A renewal date is itself measured with the members before it.
    calendar = calendar.withColumn("base", F.lag("renewed").over(in_order))
    renewals = calendar.where("snapshot_date = renewed").select("snapshot_date")

    largest = Window.partitionBy("snapshot_date").orderBy(F.col("cap").desc(), F.col("coin_id"))
    members = (
        daily.join(F.broadcast(renewals), "snapshot_date")
        .where("price IS NOT NULL AND cap IS NOT NULL")
        .withColumn("_rn", F.row_number().over(largest))
        .where(F.col("_rn") <= n)
        .select(F.col("snapshot_date").alias("base"), "coin_id", F.col("price").alias("base_price"), "cap")
    )
    held = members.join(F.broadcast(calendar.select("base", "snapshot_date")), "base")
    so_far = Window.partitionBy("base", "coin_id").orderBy("snapshot_date")
    change = F.coalesce(F.last("price", ignorenulls=True).over(so_far), F.col("base_price")) / F.col("base_price")
    changes = (
        held.join(daily.select("coin_id", "snapshot_date", "price"), ["coin_id", "snapshot_date"], "left")
        .withColumn("change", change)
        .groupBy("snapshot_date")
        .agg((F.sum(F.col("change") * F.col("cap")) / F.sum("cap")).alias("change"))
    )
    sizes = members.groupBy(F.col("base").alias("renewed")).agg(F.count(F.lit(1)).alias("n_members"))
    # The changes at all earlier renewal dates lead to the level of the last one.
    chain = F.product(F.when(F.col("snapshot_date") == F.col("renewed"), F.col("change"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        calendar.join(changes, "snapshot_date", "left")
        .join(sizes, "renewed", "left")
        .withColumn("change", F.coalesce("change", F.lit(1.0)))
        .select(
            "snapshot_date",
            (100 * F.coalesce(chain, F.lit(1.0)) * F.col("change")).alias("index_level"),
            F.coalesce("n_members", F.lit(0)).cast("long").alias("n_members"),
        )
    )
