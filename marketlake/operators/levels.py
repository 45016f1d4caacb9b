"""Periods of a steady price level in each asset's history."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 0.5
LEVELS = "coin_id string, start_date date, end_date date, n_days long, level_usd double"


def period_starts(values: np.ndarray, penalty: float) -> list[int]:
    """Where the periods begin that split ``values`` at the least cost.

    The cost is the squared deviations from each period's mean plus ``penalty``
    for each period.  Sums over prefixes give any period's deviations at once,
    and a start that is already behind by the penalty can never catch up.
    """
    x = values - values.mean()
    total, squares = np.append(0.0, np.cumsum(x)), np.append(0.0, np.cumsum(x * x))
    best, came_from = np.zeros(len(x) + 1), np.zeros(len(x) + 1, int)
    starts = np.array([0])
    for end in range(1, len(x) + 1):
        deviations = squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        cost = best[starts] + np.maximum(deviations, 0.0)
        least = int(cost.argmin())
        best[end], came_from[end] = cost[least] + penalty, starts[least]
        starts = np.append(starts[cost <= best[end] + 1e-9], end)
    found, end = [], len(x)
    while end:
        end = int(came_from[end])
        found.append(end)
    return found[::-1]


def price_levels(prices: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """(coin_id, start_date, end_date, n_days, level_usd): each asset's periods of a steady price level.

    Works on the logarithm of daily closing prices, so equal ratios count as
    equal steps.  The close is that of the day's latest row; where it is missing
    or not a finite number above 0, the day is left out.  One task has at most a
    row for each day of an asset.
    """
    price = F.col("price_usd")
    close = F.max(F.struct("snapshot_ts", "processed_at", F.when(~F.isnan(price), price).alias("price")))["price"].alias("price")
    daily = prices.where("coin_id IS NOT NULL").groupBy("coin_id", "snapshot_date").agg(close)
    usable = daily.where((F.col("price") > 0) & (F.col("price") < float("inf"))).select("coin_id", "snapshot_date", F.ln("price").alias("level"))

    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("snapshot_date", ignore_index=True)
        values = days["level"].to_numpy()
        starts = period_starts(values, penalty)
        ends = [*starts[1:], len(values)]
        return pd.DataFrame(
            {
                "coin_id": days["coin_id"].iloc[0],
                "start_date": days["snapshot_date"].iloc[starts].to_numpy(),
                "end_date": days["snapshot_date"].iloc[[e - 1 for e in ends]].to_numpy(),
                "n_days": np.diff([*starts, len(values)]),
                "level_usd": [float(np.exp(values[a:b].mean())) for a, b in zip(starts, ends)],
            }
        )

    return usable.groupBy("coin_id").applyInPandas(split, LEVELS)
