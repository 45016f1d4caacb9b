"""States that are merged day by day: what held on each of many report dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merged_by_date(states: DataFrame, group: list[str], merges: dict[str, Callable[[str], Column]], dates: list[dt.date]) -> DataFrame:
    """Merges states (one or more per group and ``date``) up to each of ``dates``, given as ``report_date``.

    ``merges`` names the aggregate of each state column.  A group appears from
    its first date on.  The window of a group has at most one row for each day.
    """
    daily = states.groupBy(*group, "date").agg(*(merge(c).alias(c) for c, merge in merges.items()))
    days = Window.partitionBy(*group).orderBy("date")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select(*group, "date", F.lead("date").over(days).alias("_next"), *(merge(c).over(so_far).alias(c) for c, merge in merges.items()))
    # A state holds from its own date to the day before the group's next one.
    asked = F.array(*(F.lit(d) for d in dates)).cast("array<date>")
    held = F.filter(asked, lambda d: (d >= F.col("date")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    return running.select(*group, *merges, F.explode(held).alias("report_date"))
