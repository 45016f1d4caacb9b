"""Audits of the landing zone, silver partitions, symbols and published archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.keys import fetch_ts, folder_date
from marketlake.functions.payload import is_corrupt
from marketlake.functions.timecols import MICROS_PER_SECOND, ntz_micros, partition_date, utc_date
from marketlake.operators.quality import DEFAULT_BUCKET_SECONDS, previous_value, time_bucket


def late_files(landed: DataFrame) -> DataFrame:
    """Files that landed (UTC date) after their folder's day, which that day's load missed."""
    day = folder_date(F.col("object_key"))
    fetched = fetch_ts(F.col("object_key"))
    delay_us = F.unix_micros(F.col("landed_at")) - ntz_micros(fetched)
    seconds = F.when(delay_us >= 0, F.floor(delay_us / MICROS_PER_SECOND)).otherwise(
        -F.floor(-delay_us / MICROS_PER_SECOND)
    )
    return landed.where(utc_date(F.col("landed_at")) > day).select(
        "file_id",
        "object_key",
        day.alias("folder_date"),
        fetched.alias("fetch_ts"),
        "landed_at",
        seconds.cast("long").alias("delay_seconds"),
    )


def duplicate_payloads(landed: DataFrame) -> DataFrame:
    """Files whose body repeats, byte for byte, an earlier file's body ('' and '[]' ignored).

    Bodies are compared by SHA-256 digest and length, so only fixed-size keys
    are shuffled.  The original of a group is the earliest landed file (then
    the smallest file_id); it is found with a partial aggregate, which a body
    re-uploaded very many times cannot skew.
    """
    body = F.col("body")
    keyed = landed.where((body != "") & (body != "[]")).select(
        "file_id",
        "object_key",
        "landed_at",
        F.sha2(body, 256).alias("digest"),
        F.length(body).alias("size"),
    )
    originals = (
        keyed.groupBy("digest", "size")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("landed_at", "file_id")).alias("first"),
        )
        .where(F.col("copies") > 1)
        .select("digest", "size", F.col("first.file_id").alias("original_file_id"))
    )
    return (
        keyed.join(originals, ["digest", "size"])
        .where(F.col("file_id") != F.col("original_file_id"))
        .select("file_id", "object_key", "original_file_id")
    )


def partition_audit(prices: DataFrame) -> DataFrame:
    """Per silver partition: rows, late rows, load runs and rows repeated by re-runs or double reads."""
    part = ["year", "month", "day"]
    pdate = partition_date(F.col("year"), F.col("month"), F.col("day"))
    late = F.coalesce((F.col("snapshot_date") != pdate), F.lit(True)).cast("long")
    per_key = prices.groupBy(*part, "coin_id", "snapshot_ts").agg(
        F.count(F.lit(1)).alias("n"), F.sum(late).alias("late")
    )
    per_part = per_key.groupBy(*part).agg(
        F.sum("n").alias("rows"), F.sum("late").alias("late_rows"), F.count(F.lit(1)).alias("keys")
    )
    runs = prices.groupBy(*part).agg(F.countDistinct("processed_at").alias("load_runs"))
    return per_part.join(runs, part).select(
        partition_date(F.col("year"), F.col("month"), F.col("day")).alias("partition_date"),
        F.col("rows").cast("long").alias("rows"),
        F.col("late_rows").cast("long").alias("late_rows"),
        F.col("load_runs").cast("long").alias("load_runs"),
        (F.col("rows") - F.col("keys")).cast("long").alias("repeated_rows"),
    )


# White space trimmed from symbols: the characters Python's str.isspace() accepts.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def normalized_symbol(symbol):
    """Symbol compared without case and surrounding white space."""
    return F.lower(F.btrim(symbol, F.lit(WHITESPACE)))


def symbol_renames(prices: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every change of an asset's normalised symbol from one fetch time to the next.

    An asset has one symbol per fetch time: that of its latest load run.
    The previous symbol is found per asset with the two-level search of
    ``previous_value`` (within the hour, then across hours), so an asset with a
    very long history is split over many tasks.
    """
    rows = prices.where(F.col("coin_id").isNotNull() & F.col("symbol").isNotNull()).select(
        "coin_id",
        "snapshot_ts",
        normalized_symbol(F.col("symbol")).alias("sym"),
        ntz_micros(F.col("snapshot_ts")).alias("_order"),
        "processed_at",
        time_bucket(F.col("snapshot_ts"), bucket_seconds).alias("_bucket"),
    )
    # All steps within an hour use the layout that is set here.
    latest = Window.partitionBy("coin_id", "_bucket", "_order").orderBy(F.col("processed_at").desc(), F.col("sym").desc())
    keys = rows.repartition("coin_id", "_bucket").withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank", "processed_at")
    changes = previous_value(keys, "coin_id", "_order", "sym", "_bucket", unique=True).where(
        F.col("prev").isNotNull() & (F.col("prev") != F.col("sym"))
    )
    return changes.select(
        "coin_id",
        F.col("snapshot_ts").alias("changed_at"),
        F.col("prev").alias("old_symbol"),
        F.col("sym").alias("new_symbol"),
    )


def shared_symbols(prices: DataFrame) -> DataFrame:
    """Normalised symbols used by two or more assets, with the sorted asset ids."""
    pairs = (
        prices.where(F.col("coin_id").isNotNull() & F.col("symbol").isNotNull())
        .select(normalized_symbol(F.col("symbol")).alias("symbol"), "coin_id")
        .distinct()
    )
    return (
        pairs.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_assets"), F.sort_array(F.collect_list("coin_id")).alias("coin_ids"))
        .where(F.col("n_assets") >= 2)
    )


def archive_coverage(archives: dict[str, DataFrame]) -> DataFrame:
    """For each archive and every calendar date between its first and last report
    date: rows on that date (0 when missing) and rows beyond the distinct ones."""
    out = None
    for name, table in archives.items():
        dated = table.withColumn("report_date", F.try_to_date(F.col("report_date"), "yyyy-MM-dd"))
        distinct_rows = dated.groupBy(*dated.columns).agg(F.count(F.lit(1)).alias("n"))
        per_date = distinct_rows.groupBy("report_date").agg(
            F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
        )
        span = dated.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi"))
        calendar = span.where(F.col("lo").isNotNull()).select(
            F.explode(F.sequence("lo", "hi")).alias("report_date")
        )
        cover = calendar.join(per_date, "report_date", "left").select(
            F.lit(name).alias("table_name"),
            "report_date",
            F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
            F.coalesce(F.col("row_count") - F.col("distinct_rows"), F.lit(0)).cast("long").alias("repeated_rows"),
        )
        out = cover if out is None else out.unionByName(cover)
    return out


def batch_check(bronze_by_folder: DataFrame, landed: DataFrame) -> DataFrame:
    """Per folder date: files, bronze rows with an id, and whether a load may run."""
    files = landed.groupBy(folder_date(F.col("object_key")).alias("load_date")).agg(
        F.count(F.lit(1)).alias("files")
    )
    valid = (
        bronze_by_folder.where(F.col("id").isNotNull())
        .groupBy(folder_date(F.col("object_key")).alias("load_date"))
        .agg(F.count(F.lit(1)).alias("valid_rows"))
    )
    return files.join(valid, "load_date", "left").select(
        "load_date",
        F.col("files").cast("long").alias("files"),
        F.coalesce(F.col("valid_rows"), F.lit(0)).cast("long").alias("valid_rows"),
        (F.coalesce(F.col("valid_rows"), F.lit(0)) > 0).alias("runnable"),
    )


def file_stats(landed: DataFrame) -> DataFrame:
    """Per folder date: number of files and of corrupt files (not empty, and not a valid JSON array)."""
    return landed.groupBy(folder_date(F.col("object_key")).alias("load_date")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(is_corrupt(F.col("body"))).alias("corrupt_files"),
    )


def reconcile_loads(landed: DataFrame, expected: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per file: rows that it should have given, rows loaded from it, and how many of each have no equal partner.

    ``expected`` (decoded from ``landed``) and ``loaded`` hold ``object_key`` and
    the values of silver rows.  Repeated rows need as many partners.  Files
    found on one side only, or without rows, are listed too.
    """
    values = ["coin_id", "symbol", "name", "price_usd", "market_cap_usd", "volume_24h"]

    def side(rows: DataFrame, is_expected: int, is_loaded: int) -> DataFrame:
        return rows.select("object_key", *values, F.lit(is_expected).alias("_expected"), F.lit(is_loaded).alias("_loaded"))

    # Equal rows are counted, not paired, so a row repeated very often is one group that is summed up before the shuffle.
    files = landed.select("object_key", *(F.lit(None).cast(expected.schema[c].dataType).alias(c) for c in values))
    counts = (
        side(expected, 1, 0)
        .unionByName(side(loaded, 0, 1))
        .unionByName(side(files, 0, 0))
        .groupBy("object_key", *values)
        .agg(F.sum("_expected").alias("_expected"), F.sum("_loaded").alias("_loaded"))
    )
    surplus = F.col("_expected") - F.col("_loaded")
    return counts.groupBy("object_key").agg(
        F.sum("_expected").alias("expected_rows"),
        F.sum("_loaded").alias("loaded_rows"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-surplus, F.lit(0))).alias("extra_rows"),
    )
