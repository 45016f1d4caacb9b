"""Alerts for sudden price moves, corrected when late rows arrive.

The stream keeps every asset's quotes in a table, split by snapshot date.  A
micro-batch touches only the dates of its rows: it merges them with that date's
quotes, finds the moves within the day again, and writes both to a folder of its
own.  A log names the batch that counts for each date, so readers see a date
whole, before or after, and a batch that is replayed changes nothing.

A move from one day to a later one depends on the last quote of one and the first
of the other.  Both are kept with the alerts, and such moves are found on reading,
so that a late row corrects them without touching any other date.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.numbers import pct_change
from marketlake.streaming.jobs import _start

THRESHOLD = 5.0
LOG = "batch long, snapshot_date date"
QUOTES = "coin_id string, snapshot_ts timestamp_ntz, price_usd double, processed_at timestamp, snapshot_date date"
MOVES = (
    "coin_id string, snapshot_ts timestamp_ntz, price_usd double, previous_ts timestamp_ntz, previous_price double, "
    "change_pct double, snapshot_date date"
)


def _batches(spark: SparkSession, path: str) -> dict[dt.date, int]:
    """The batch that counts for each date."""
    try:
        # One row per date: a bounded list.
        log = spark.read.schema(LOG).parquet(f"{path}/log").groupBy("snapshot_date").agg(F.max("batch").alias("batch")).collect()
    except AnalysisException as err:  # nothing has arrived yet
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r.snapshot_date: r.batch for r in log}


def _current(spark: SparkSession, path: str, kind: str, schema: str, batches: dict[dt.date, int]) -> DataFrame:
    days = defaultdict(list)
    for day, batch in batches.items():
        days[batch].append(day)
    found = spark.createDataFrame([], schema)
    for batch, dates in days.items():
        found = found.unionByName(spark.read.schema(schema).parquet(f"{path}/{kind}/batch={batch}").where(F.col("snapshot_date").isin(dates)))
    return found


def _with_previous(quotes: DataFrame, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy("snapshot_ts")
    before = quotes.withColumns({"previous_ts": F.lag("snapshot_ts").over(order), "previous_price": F.lag("price_usd").over(order)})
    return before.withColumn("change_pct", pct_change(F.col("previous_price"), F.col("price_usd")))


def stream_price_alerts(
    rows: DataFrame, path: str, checkpoint: str, threshold: float = THRESHOLD, available_now: bool = True
) -> StreamingQuery:
    """Keeps the price moves of at least ``threshold`` percent current as silver rows stream in, in any order.

    An asset has one quote per snapshot_ts: the row with the greatest
    processed_at, then the greatest price.  Rows without a coin_id or without a
    finite price above 0 are ignored.  Read the alerts with ``read_price_alerts``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        price = F.col("price_usd")
        new = batch.where(F.col("coin_id").isNotNull() & (price > 0) & (price < float("inf"))).select(*(c.split()[0] for c in QUOTES.split(", ")))
        new = new.persist()
        try:
            known = _batches(spark, path)
            dates = [r.snapshot_date for r in new.select("snapshot_date").distinct().collect()]
            # A batch that was replayed after it had been entered is done.
            dates = [d for d in dates if known.get(d, -1) < batch_id]
            if not dates:
                return
            old = _current(spark, path, "quotes", QUOTES, {d: known[d] for d in dates if d in known})
            best = F.max(F.struct("processed_at", "price_usd")).alias("best")
            merged = new.where(F.col("snapshot_date").isin(dates)).unionByName(old).groupBy("coin_id", "snapshot_date", "snapshot_ts").agg(best)
            quotes = merged.select("coin_id", "snapshot_ts", "best.price_usd", "best.processed_at", "snapshot_date")
            quotes.write.mode("overwrite").partitionBy("snapshot_date").parquet(f"{path}/quotes/batch={batch_id}")
            written = spark.read.schema(QUOTES).parquet(f"{path}/quotes/batch={batch_id}").drop("processed_at")
            day = Window.partitionBy("coin_id", "snapshot_date").orderBy("snapshot_ts")
            moves = _with_previous(written, "coin_id", "snapshot_date").withColumn("last", F.lead("snapshot_ts").over(day).isNull())
            kept = moves.where(F.col("previous_ts").isNull() | F.col("last") | (F.abs("change_pct") >= threshold)).drop("last")
            kept.write.mode("overwrite").partitionBy("snapshot_date").parquet(f"{path}/moves/batch={batch_id}")
            spark.createDataFrame([(batch_id, d) for d in dates], LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")
        finally:
            new.unpersist()

    return _start(rows.writeStream.outputMode("append").foreachBatch(write), checkpoint, available_now)


def read_price_alerts(spark: SparkSession, path: str, threshold: float = THRESHOLD) -> DataFrame:
    """(coin_id, snapshot_ts, price_usd, previous_ts, previous_price, change_pct) of every move of at least ``threshold`` percent.

    ``threshold`` must not be below that of the stream.
    """
    moves = _current(spark, path, "moves", MOVES, _batches(spark, path)).drop("snapshot_date")
    # Every day has its first and last quote here, so the quote before a day's first one is the last of an earlier day.
    ends = moves.select("coin_id", "snapshot_ts", "price_usd", F.col("previous_ts").isNull().alias("first"))
    borders = _with_previous(ends, "coin_id").where("first").drop("first")
    every = moves.where("previous_ts IS NOT NULL").unionByName(borders)
    return every.where(F.abs("change_pct") >= threshold)
