"""Running trend totals: price trends of any report date without reading the whole history.

Every load of silver rows leaves a *share*: one row per asset, symbol and
snapshot date with its first and last price and the sum and number of prices.
A load that runs again leaves a new share, which takes the place of the old one.
The trends of a report date are the merged shares up to it, and the merged
*totals* of every date published are kept as well.  A new date therefore takes
the totals before it and the shares since; a late row makes the totals of its
own and all later dates out of date, and these are merged anew when next asked for.

Shares and totals are written to folders of their own, which count once they are
entered in a log, so a job that stops half-way leaves nothing behind that is
read.  The log has a few rows for each load and date.  One job writes at a time.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
from collections import defaultdict
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import pct_change
from marketlake.functions.timecols import ntz_micros
from marketlake.operators.history import merged_by_date
from marketlake.schemas import TRENDS_COLUMNS

LOG = "step long, kind string, folder string, load string, version string, first_date date, last_date date"
GROUP = ["coin_id", "symbol"]
# A price with the order it is chosen by; the smallest struct wins, so of tied prices the smallest, NULL first and NaN last.
PICK = "struct<at:bigint,run:bigint,price:double>"
TOTALS = f"coin_id string, symbol string, first {PICK}, last {PICK}, total double, n bigint, nan boolean"
SHARES = f"{TOTALS}, load string, date date"
# All rows of a table that is not split into load days are one load.
WHOLE = "table"


MERGES = {"first": F.min, "last": F.min, "total": F.sum, "n": F.sum, "nan": F.max}


def daily_shares(rows: DataFrame) -> DataFrame:
    """Silver rows with a column ``load``, reduced to one row per load, asset, symbol and snapshot date."""
    price, at, run = F.col("price_usd"), ntz_micros(F.col("snapshot_ts")), F.unix_micros("processed_at")
    picks = rows.select(
        *GROUP,
        "load",
        F.col("snapshot_date").alias("date"),
        F.struct(at.alias("at"), run.alias("run"), price.alias("price")).alias("first"),
        F.struct((-at).alias("at"), (-run).alias("run"), price.alias("price")).alias("last"),
        F.when(~F.isnan(price), price).alias("total"),
        F.when(price.isNotNull(), 1).otherwise(0).cast("long").alias("n"),
        F.coalesce(F.isnan(price), F.lit(False)).alias("nan"),
    )
    return picks.groupBy(*GROUP, "load", "date").agg(*(merge(c).alias(c) for c, merge in MERGES.items()))


def trend_rows(totals: DataFrame) -> DataFrame:
    """The published trend columns of merged totals."""
    mean = F.when(F.col("nan"), F.lit(float("nan"))).when(F.col("n") > 0, F.col("total") / F.col("n"))
    return totals.select(
        *GROUP,
        F.col("first.price").alias("initial_price"),
        F.col("last.price").alias("current_price"),
        mean.alias("avg_price_period"),
        pct_change(F.col("first.price"), F.col("last.price")).alias("price_change_pct"),
        "report_date",
    ).select(*TRENDS_COLUMNS)


@dataclass(frozen=True)
class _Current:
    """What counts at the end of the log: the newest share of each load, and the totals that are up to date."""

    step: int
    loads: dict[str, object]
    totals: dict[dt.date, str]


class TrendState:
    """Shares and totals under one folder of shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _current(self) -> _Current:
        try:
            # A few rows for each load day and report date: a bounded list.
            entries = self.spark.read.schema(LOG).parquet(f"{self.root}/log").collect()
        except AnalysisException as err:  # a missing log means that nothing was loaded yet
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            entries = []
        loads, totals = {}, {}
        for entry in sorted(entries, key=lambda e: e.step):
            if entry.kind == "totals":
                totals[entry.first_date] = entry.folder
                continue
            old = loads.get(entry.load)
            changed = min((e.first_date for e in (old, entry) if e is not None and e.first_date), default=None)
            if changed is not None:
                totals = {day: folder for day, folder in totals.items() if day < changed}
            loads[entry.load] = entry
        return _Current(max((e.step for e in entries), default=0), loads, totals)

    def _enter(self, entries: list[tuple]) -> None:
        self.spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def _read(self, kind: str, schema: str, wanted: dict[str, list], column: str) -> DataFrame:
        """Rows of some folders, of each only those whose ``column`` is listed for it."""
        by_values = defaultdict(list)
        for folder, values in wanted.items():
            by_values[tuple(sorted(values))].append(f"{self.root}/{kind}/{folder}")
        parts = [self.spark.read.schema(schema).parquet(*paths).where(F.col(column).isin(list(values))) for values, paths in by_values.items()]
        if not parts:
            return self.spark.createDataFrame([], schema)
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        return whole

    def versions(self) -> dict[str, str | None]:
        """The version of each load that the shares were made from."""
        return {load: entry.version for load, entry in self._current().loads.items()}

    def replace(self, rows: DataFrame, versions: dict[str, str | None]) -> None:
        """Puts ``rows`` (silver columns and ``load``) in the place of all that the loads in ``versions`` gave before.

        A load without rows gives nothing from now on.
        """
        folder = uuid.uuid4().hex
        path = f"{self.root}/shares/{folder}"
        daily_shares(rows.where(F.col("load").isin(list(versions)))).write.partitionBy("load").parquet(path)
        spans = self.spark.read.schema(SHARES).parquet(path).groupBy("load").agg(F.min("date").alias("first"), F.max("date").alias("last"))
        found = {r.load: (r.first, r.last) for r in spans.collect()}
        step = self._current().step + 1
        self._enter([(step, "share", folder, load, version, *found.get(load, (None, None))) for load, version in versions.items()])

    def totals(self, dates: list[dt.date]) -> DataFrame:
        """The merged totals of some report dates, with ``report_date``; those that are missing or out of date are merged and kept."""
        now = self._current()
        missing = sorted(set(dates) - set(now.totals))
        if missing:
            before = max((day for day in now.totals if day < missing[0]), default=None)
            shares = defaultdict(list)
            for load, entry in now.loads.items():
                if entry.first_date and entry.first_date <= missing[-1] and (before is None or entry.last_date > before):
                    shares[entry.folder].append(load)
            states = self._read("shares", SHARES, shares, "load").where(F.col("date") <= F.lit(missing[-1])).drop("load")
            if before is not None:
                kept = self._read("totals", f"{TOTALS}, report_date date", {now.totals[before]: [before]}, "report_date")
                states = states.where(F.col("date") > F.lit(before)).unionByName(kept.withColumnRenamed("report_date", "date"))
            folder = uuid.uuid4().hex
            merged_by_date(states, GROUP, MERGES, missing).write.partitionBy("report_date").parquet(f"{self.root}/totals/{folder}")
            self._enter([(now.step + 1, "totals", folder, None, None, day, day) for day in missing])
            now = _Current(now.step, now.loads, now.totals | {day: folder for day in missing})
        wanted = defaultdict(list)
        for day in set(dates):
            wanted[now.totals[day]].append(day)
        return self._read("totals", f"{TOTALS}, report_date date", wanted, "report_date")

    def trends(self, dates: list[dt.date]) -> DataFrame:
        """The trend rows of some report dates over all loads."""
        return trend_rows(self.totals(dates))


def load_versions(prices: DataFrame) -> dict[str, str | None]:
    """A version of each load day of a partitioned silver table, which changes whenever its files do.

    Read from the file list that the scan has anyway.  Spark never writes two
    files of the same name.  A table without partition folders has one version;
    rows that are in no file have none and always count as changed.
    """
    names = defaultdict(list)
    for path in prices.inputFiles():
        part = re.search(r"/year=(\d+)/month=(\d+)/day=(\d+)/", path)
        names["-".join(part.groups()) if part else WHOLE].append(path)
    if WHOLE in names or not names:
        every = sorted(path for paths in names.values() for path in paths)
        names = {WHOLE: every}
    return {load: hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest() if paths else None for load, paths in names.items()}


def silver_trends(prices: DataFrame, root: str, dates: list[dt.date]) -> DataFrame:
    """Trend rows of a silver table for some report dates, from the state under ``root``.

    Only load days whose files changed since the last call are read.
    """
    state, versions = TrendState(prices.sparkSession, root), load_versions(prices)
    known = state.versions()
    changed = {load: version for load, version in versions.items() if version is None or known.get(load) != version}
    gone = {load: None for load, version in known.items() if load not in versions and version is not None}
    if changed or gone:
        load = F.lit(WHOLE) if WHOLE in versions else F.concat_ws("-", "year", "month", "day")
        state.replace(prices.withColumn("load", load), changed | gone)
    return state.trends(dates)
