"""Pairs of assets whose daily returns move together.

Every asset is compared with every other, in blocks: assets are dealt into a few
blocks, and each two blocks form a task that gets the returns of both once.  What
is moved thus grows with the returns and the number of blocks, not with the pairs.
Matrix products over the common days estimate all correlations of a tile of
pairs at once; those near or above the limit are then worked out exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.sources.tables import written

DAYS = 20
CORRELATION = 0.9
# Assets times days in a block.
BLOCK_CELLS = 750_000
# Assets on each side of a tile, and pairs that are worked out exactly at a time.
TILE = 1024
PAIRS = 4096
# How far an estimate may be off, where the returns vary by at least this share of their squares.
SLACK = 0.01
VARYING = 0.05


def daily_returns(history: DataFrame) -> DataFrame:
    """(coin_id, day, ret): return on the price of the calendar day before; ``day`` counts from 1970-01-01.

    A day's price is that of its latest row with a finite price above 0, the greatest of tied ones.
    """
    price = F.col("price_usd")
    usable = history.where(F.col("coin_id").isNotNull() & (price > 0) & (price < float("inf")))
    day = F.unix_date(F.to_date("snapshot_ts")).alias("day")
    closes = usable.groupBy("coin_id", day).agg(F.max(F.struct("snapshot_ts", "price_usd"))["price_usd"].alias("price"))
    before = closes.select("coin_id", (F.col("day") + 1).alias("day"), F.col("price").alias("before"))
    return closes.join(before, ["coin_id", "day"]).select("coin_id", "day", (F.col("price") / F.col("before") - 1).alias("ret"))


def _table(block: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """One row of returns for each asset, NaN on days without one."""
    table = np.full((len(block), len(days)), np.nan)
    for row, known, rets in zip(table, block["days"], block["rets"]):
        row[np.searchsorted(days, known)] = rets
    return table


def _parts(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Known days, returns around their median as shares of the largest, and their squares; 0 where unknown."""
    known = ~np.isnan(table)
    around = table - np.nanmedian(table, axis=1, keepdims=True)
    around = np.where(known, around / np.nanmax(np.abs(around), axis=1, keepdims=True), 0).astype(np.float32)
    return known.astype(np.float32), around, around * around


def _candidates(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], min_days: int, least: float) -> np.ndarray:
    """Which pairs have enough common days and may correlate by ``least``; estimates that cannot be trusted count."""
    (known_a, x, xx), (known_b, y, yy) = a, b
    n = known_a @ known_b.T
    sum_x, sum_y, square_x, square_y = x @ known_b.T, known_a @ y.T, xx @ known_b.T, known_a @ yy.T
    vary_x, vary_y = square_x - sum_x * sum_x / n, square_y - sum_y * sum_y / n
    estimate = (x @ y.T - sum_x * sum_y / n) / np.sqrt(vary_x * vary_y)
    apart = (estimate < least - SLACK) & (vary_x >= VARYING * square_x) & (vary_y >= VARYING * square_y)
    return (n >= min_days) & ~apart


def _exact(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation, row by row; NaN where either side's returns are all equal."""
    common = ~np.isnan(x) & ~np.isnan(y)
    n = common.sum(axis=1)
    sides = []
    for side in (x, y):
        highest, lowest = np.where(common, side, -np.inf).max(axis=1), np.where(common, side, np.inf).min(axis=1)
        mean = np.where(common, side, 0).sum(axis=1) / n
        around = np.where(common, side - mean[:, None], 0)
        around[highest == lowest] = np.nan
        sides.append(around)
    a, b = sides
    return n, (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _compared(min_days: int, least: float):
    """The assets of one or two blocks -> their pairs that move together; pairs within a block belong to its own task."""

    def found(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        assets = pd.concat(batches, ignore_index=True)
        days = np.unique(np.concatenate(assets["days"].to_list()))
        low, high = (assets[assets["block"] == k] for k in key)
        left = _table(low, days)
        right = left if key[0] == key[1] else _table(high, days)
        names_a, names_b = low["coin_id"].to_numpy(), high["coin_id"].to_numpy()
        tiles_b = [(j, _parts(right[j : j + TILE])) for j in range(0, len(right), TILE)]
        for i in range(0, len(left), TILE):
            part = _parts(left[i : i + TILE])
            for j, other in tiles_b:
                if key[0] == key[1] and j < i:
                    continue
                a, b = np.nonzero(_candidates(part, other, min_days, least))
                a, b = a + i, b + j
                if key[0] == key[1]:
                    a, b = a[a < b], b[a < b]
                for k in range(0, len(a), PAIRS):
                    one, two = a[k : k + PAIRS], b[k : k + PAIRS]
                    n, correlation = _exact(left[one], right[two])
                    kept = correlation >= least
                    yield pd.DataFrame({"a": names_a[one[kept]], "b": names_b[two[kept]], "n_days": n[kept], "correlation": correlation[kept]})

    def run(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Pairs without common days or without variation divide by 0; they are left out.
        with np.errstate(all="ignore"):
            yield from found(key, batches)

    return run


def co_movers(history: DataFrame, min_days: int = DAYS, correlation: float = CORRELATION) -> DataFrame:
    """(coin_id_a, coin_id_b, n_days, correlation): pairs with at least ``correlation`` over at least ``min_days`` common days."""
    returns = written(daily_returns(history), "daily-returns")
    in_order = F.sort_array(F.collect_list(F.struct("day", "ret")))
    # Assets with too few returns, or only equal ones, are in no pair.
    able = (F.size("r") >= min_days) & (F.array_min("r.ret") < F.array_max("r.ret"))
    series = written(returns.groupBy("coin_id").agg(in_order.alias("r")).where(able).select("coin_id", F.col("r.day").alias("days"), F.col("r.ret").alias("rets")), "return-series")
    blocks = 1 + series.count() * returns.select("day").distinct().count() // BLOCK_CELLS
    own = F.pmod(F.xxhash64("coin_id"), F.lit(blocks)).cast("int")
    tasks = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda k: F.struct(F.least(own, k).alias("low"), F.greatest(own, k).alias("high")))
    dealt = series.select("coin_id", "days", "rets", own.alias("block"), F.inline(tasks))
    pairs = dealt.groupBy("low", "high").applyInPandas(_compared(min_days, correlation), "a string, b string, n_days long, correlation double")
    return pairs.select(F.least("a", "b").alias("coin_id_a"), F.greatest("a", "b").alias("coin_id_b"), "n_days", "correlation")
