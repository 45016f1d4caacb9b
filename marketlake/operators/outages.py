"""When assets were missing from the fetches, alone or most of them together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timecols import MICROS_PER_SECOND, ntz_micros


def fetch_outages(history: DataFrame, hours: float = 24) -> DataFrame:
    """Gaps of at least ``hours`` between an asset's fetches, and spans in which more than half of the listed assets had one.

    An asset is listed from its first to its last fetch.  Spans include their
    start but not their end.  ``scope`` is 'asset' or 'all'; ``assets_missing``
    is the largest number of assets in a gap at one moment of the span.
    """
    fetches = history.where("coin_id IS NOT NULL").select("coin_id", "snapshot_ts").distinct()
    later = F.lead("snapshot_ts").over(Window.partitionBy("coin_id").orderBy("snapshot_ts"))
    limit = int(hours * 3600 * MICROS_PER_SECOND)
    steps = fetches.select("coin_id", F.col("snapshot_ts").alias("missing_from"), later.alias("missing_to"))
    gaps = steps.where(ntz_micros(F.col("missing_to")) - ntz_micros(F.col("missing_from")) >= limit)
    listed = fetches.groupBy("coin_id").agg(F.min("snapshot_ts").alias("start"), F.max("snapshot_ts").alias("end"))

    def changes(spans: DataFrame, start: str, end: str, listed_by: int, missing_by: int) -> DataFrame:
        ends = F.array(*(F.struct(F.col(c).alias("at"), F.lit(sign * listed_by).alias("listed"), F.lit(sign * missing_by).alias("missing")) for c, sign in ((start, 1), (end, -1))))
        return spans.select(F.inline(ends))

    # One row per fetch time at which an asset comes, goes or drops out: these grow with time, not with the number of assets.
    moments = (
        changes(listed, "start", "end", 1, 0)
        .unionByName(changes(gaps, "missing_from", "missing_to", 0, 1))
        .groupBy("at")
        .agg(F.sum("listed").alias("listed"), F.sum("missing").alias("missing"))
    )
    order = Window.partitionBy(F.lit(0)).orderBy("at")
    counted = moments.select("at", F.lead("at").over(order).alias("next"), *(F.sum(c).over(order).alias(c) for c in ("listed", "missing")))
    most = F.col("missing") * 2 > F.col("listed")
    # Moments of one unbroken span have the same number of others before them.
    spans = counted.withColumn("others", F.sum(F.when(most, 0).otherwise(1)).over(order)).where(most).groupBy("others")
    together = spans.agg(F.min("at").alias("missing_from"), F.max("next").alias("missing_to"), F.max("missing").alias("assets_missing"))
    single = gaps.select(F.lit("asset").alias("scope"), "coin_id", "missing_from", "missing_to", F.lit(1).cast("long").alias("assets_missing"))
    return single.unionByName(
        together.select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("coin_id"), "missing_from", "missing_to", "assets_missing")
    )
