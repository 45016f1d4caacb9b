"""Monitoring: data quality per load day, and how a re-run would change published tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_value
from marketlake.functions.timecols import MICROS_PER_SECOND, ntz_micros
from marketlake.operators.silver import with_partition_date

DAY_MICROS = 24 * 3600 * MICROS_PER_SECOND
TOLERANCE = 1e-9


def quality_report(prices: DataFrame) -> DataFrame:
    """Per load day and rule: rows that the rule covers (``checked``) and rows that break it (``failed``).

    ``schema`` covers every row and needs a coin_id; the others cover rows with
    one.  ``price`` and ``volume`` need a value, ``freshness`` a load less than
    24 hours after the fetch, and ``duplicate`` an (asset, fetch time) that no
    earlier load day and no other row of the day has.
    """
    dated = with_partition_date(prices)
    known = F.col("coin_id").isNotNull()
    age = F.unix_micros("processed_at") - ntz_micros(F.col("snapshot_ts"))

    def failing(broken: Column) -> Column:
        return F.count_if(known & broken)

    days = dated.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("coin_id").alias("known"),
        failing(~is_value(F.col("price_usd"))).alias("price"),
        failing(~is_value(F.col("volume_24h"))).alias("volume"),
        failing(age >= DAY_MICROS).alias("freshness"),
    )
    # A snapshot is new only on the first day that loads it.
    first = dated.where(known).groupBy("coin_id", "snapshot_ts").agg(F.min("partition_date").alias("partition_date"))
    new = first.groupBy("partition_date").agg(F.count(F.lit(1)).alias("new"))
    known_rows = F.col("known")
    rules = {
        "schema": (F.col("rows"), F.col("rows") - known_rows),
        "price": (known_rows, F.col("price")),
        "volume": (known_rows, F.col("volume")),
        "duplicate": (known_rows, known_rows - F.coalesce("new", F.lit(0))),
        "freshness": (known_rows, F.col("freshness")),
    }
    each = F.array(
        *(
            F.struct(F.lit(rule).alias("rule"), checked.cast("long").alias("checked"), failed.cast("long").alias("failed"))
            for rule, (checked, failed) in rules.items()
        )
    )
    return days.join(new, "partition_date", "left").select("partition_date", F.inline(each))


def _differ(one: Column, other: Column) -> Column:
    """Values differ unless both are NULL, both NaN, or within the tolerance of the larger."""
    close = F.abs(one - other) <= TOLERANCE * F.greatest(F.abs(one), F.abs(other))
    finite = (F.abs(one) < float("inf")) & (F.abs(other) < float("inf"))  # NaN is above infinity here
    same = (one == other) | (finite & F.coalesce(close, F.lit(False)))  # Spark's == holds for two NaN
    return F.when(one.isNull() | other.isNull(), one.isNull() != other.isNull()).otherwise(~same)


def gold_diff(published: DataFrame, recomputed: DataFrame, table: str) -> DataFrame:
    """Where a gold table's recomputed rows differ from the published ones, by report date and column.

    Both have a date column ``report_date``.  Repeated rows count once.  Rows
    pair up by date, coin_id and symbol, and in the order of their other columns
    where several share these.  Only dates and columns with a difference are
    returned: the pairs whose values differ and the rows on one side only.
    """
    keys = ["report_date", "coin_id", "symbol"]
    values = [c for c in published.columns if c not in keys]

    def numbered(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(*(F.col(v).asc_nulls_first() for v in values))
        return rows.select(*keys, *values).distinct().withColumn("_n", F.row_number().over(order)).withColumn("_side", F.lit(1))

    a, b = numbered(published).alias("a"), numbered(recomputed).alias("b")
    paired = a.join(b, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in (*keys, "_n")], "full")
    only_a, only_b = F.col("b._side").isNull(), F.col("a._side").isNull()
    counts = paired.groupBy(F.coalesce("a.report_date", "b.report_date").alias("report_date")).agg(
        F.count_if(only_a).alias("only_published"),
        F.count_if(only_b).alias("only_recomputed"),
        *(F.count_if(~only_a & ~only_b & _differ(F.col(f"a.{v}"), F.col(f"b.{v}"))).alias(v) for v in values),
    )
    each = F.array(*(F.struct(F.lit(v).alias("column_name"), F.col(v).alias("differing")) for v in values))
    found = counts.select(F.lit(table).alias("table_name"), "report_date", "only_published", "only_recomputed", F.inline(each))
    return found.where("differing > 0 OR only_published > 0 OR only_recomputed > 0").select(
        "table_name", "report_date", "column_name", "differing", "only_published", "only_recomputed"
    )
