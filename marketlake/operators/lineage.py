"""Which landed file and array position each gold value came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.timecols import ntz_micros
from marketlake.operators.gold import _leader_order, _liquidity_order, _top_k_per_partition, _with_ratio
from marketlake.operators.history import merged_by_date
from marketlake.operators.silver import with_partition_date

SOURCE = ["file_id", "pos", "object_key"]
LINEAGE_COLUMNS = ["table_name", "report_date", "role", *SOURCE, "coin_id", "symbol"]


def gold_lineage(silver: DataFrame, k: int = 10) -> DataFrame:
    """One row per gold row and source, for every partition date of ``silver``.

    ``silver`` has the silver columns and the source of each row: ``file_id``,
    ``pos`` and ``object_key``.  Leaders and liquidity rows have one source,
    with the role 'row'; trend rows have those of their initial and their current
    price.  Ties go to the smaller file_id, then the smaller position.
    """
    ties = [F.col("file_id").asc_nulls_last(), F.col("pos").asc_nulls_first()]
    dated = with_partition_date(silver, "report_date")
    ranked = {
        "market_leaders": _top_k_per_partition(dated, [*_leader_order(), *ties], k),
        "liquidity_analysis": _top_k_per_partition(_with_ratio(dated), [*_liquidity_order(), *ties], k),
    }
    parts = [rows.withColumns({"table_name": F.lit(table), "role": F.lit("row")}).select(*LINEAGE_COLUMNS) for table, rows in ranked.items()]

    at, run = ntz_micros(F.col("snapshot_ts")), F.unix_micros("processed_at")
    states = silver.select(
        "coin_id",
        "symbol",
        F.col("snapshot_date").alias("date"),
        F.struct(at.alias("at"), run.alias("run"), *SOURCE).alias("initial"),
        F.struct((-at).alias("at"), (-run).alias("run"), *SOURCE).alias("current"),
    )
    # One value per day: a bounded list.
    dates = [r.report_date for r in dated.select("report_date").distinct().collect() if r.report_date is not None]
    trends = merged_by_date(states, ["coin_id", "symbol"], {"initial": F.min, "current": F.min}, sorted(dates))
    sources = F.array(*(F.struct(F.lit(role).alias("role"), *(F.col(f"{role}.{c}").alias(c) for c in SOURCE)) for role in ("initial", "current")))
    traced = trends.select(F.lit("coin_trends").alias("table_name"), "report_date", "coin_id", "symbol", F.inline(sources))
    return parts[0].unionByName(parts[1]).unionByName(traced.select(*LINEAGE_COLUMNS))
