"""Silver jobs: daily load, backfill of every landed day, upsert, compaction, cleaning."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.keys import folder_date, in_folders
from marketlake.functions.timecols import date_parts, instant_literal, partition_date
from marketlake.operators.audit import file_stats
from marketlake.operators.bronze import bronze_rows
from marketlake.operators.quality import clean_silver
from marketlake.operators.silver import partition_filter, to_silver
from marketlake.schemas import SILVER_COLUMNS, SILVER_PARTITIONS
from marketlake.session import new_run_dir
from marketlake.sources.partitions import replace_partitions
from marketlake.sources.silver import read_silver, write_silver

LOG = logging.getLogger(__name__)


class EmptyBatchError(RuntimeError):
    """A load batch without any asset row that has an id; nothing is written."""


def landed_on(landed: DataFrame, day: dt.date) -> DataFrame:
    """Landed files of one fetch-day folder."""
    return landed.where(in_folders(F.col("object_key"), [day]))


def load_batch(landed: DataFrame, run_at: dt.datetime, partition: str = "snapshot", keep: list[str] | tuple = ()) -> DataFrame:
    """Silver rows of landed files, stamped with ``run_at``.

    ``partition`` picks year/month/day: ``"snapshot"`` (the fetch date of each
    row) or ``"folder"`` (the folder the file sits in, as a load of that day
    writes it).  ``keep`` names columns of ``landed`` to keep.
    """
    bronze = bronze_rows(landed, keep=["object_key", *(c for c in keep if c != "object_key")], exact_numbers=False)
    part = folder_date(F.col("object_key")) if partition == "folder" else None
    return to_silver(bronze, instant_literal(run_at), part, keep)


def partitions_of(days: DataFrame, column: str) -> DataFrame:
    """The silver partitions of a table of dates."""
    return days.select(*(part.alias(name) for part, name in zip(date_parts(F.col(column)), SILVER_PARTITIONS)))


def require_valid_rows(batch: DataFrame, what: str) -> None:
    """Stop before any write when a batch holds no row with an id."""
    if batch.where(F.col("coin_id").isNotNull()).isEmpty():
        raise EmptyBatchError(f"{what}: no asset row with an id; nothing written")


def silver_load(
    spark: SparkSession, landed: DataFrame, silver_path: str, as_of: dt.date, run_at: dt.datetime
) -> DataFrame:
    """Load one day's landed files into silver and return the rows written, read back.

    Reads the files of folder ``as_of``, types them, stamps ``run_at`` and
    writes them as partition ``as_of`` (the run day), replacing that
    partition only, so loading the day again picks up late files without
    duplicating rows.  Logs the number of rows written.  Fails on a day without files or without valid rows.
    """
    day_files = landed_on(landed, as_of)
    if day_files.isEmpty():
        raise FileNotFoundError(f"no landed files for {as_of}")
    bronze = bronze_rows(day_files, keep=["object_key"], exact_numbers=False)
    batch = to_silver(bronze, instant_literal(run_at), F.lit(as_of))
    require_valid_rows(batch, f"load of {as_of}")
    written = Observation("silver load")
    write_silver(batch.observe(written, F.count(F.lit(1)).alias("rows")), silver_path, mode="replace")
    LOG.info("%s rows written to silver for %s", written.get["rows"], as_of)
    return read_silver(spark, silver_path).where(partition_filter(as_of))


def silver_backfill(spark: SparkSession, landed: DataFrame, silver_path: str, run_at: dt.datetime) -> DataFrame:
    """Load every landed file in one job, each into its folder date's partition.

    Re-running replaces those partitions.  Returns per folder date: files,
    rows written, rows with a coin_id, and corrupt files.
    """
    batch = load_batch(landed, run_at, partition="folder")
    loaded_days = landed.select(folder_date(F.col("object_key")).alias("load_date")).distinct()
    replace_partitions(batch, silver_path, SILVER_PARTITIONS, partitions_of(loaded_days, "load_date"))
    written = read_silver(spark, silver_path)
    rows = (
        written.withColumn("load_date", partition_date(F.col("year"), F.col("month"), F.col("day")))
        .join(F.broadcast(loaded_days), "load_date", "left_semi")
        .groupBy("load_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("coin_id").alias("valid_rows"))
    )
    return file_stats(landed).join(rows, "load_date", "left").select(
        "load_date",
        F.col("files").cast("long"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("valid_rows"), F.lit(0)).cast("long").alias("valid_rows"),
        F.col("corrupt_files").cast("long"),
    )


def silver_upsert(
    spark: SparkSession, silver_path: str, landed: DataFrame, run_at: dt.datetime
) -> DataFrame:
    """Merge a batch of landed files into silver by (coin_id, snapshot_ts).

    History rows whose key is in the batch are removed and the batch rows
    added; all other rows, repeats and NULL-id rows included, stay.  Only the
    partitions that hold a matched row or a batch row are rewritten: their new
    content is staged as a table first (cutting lineage to the files being
    replaced), then written over them.  Merging the same batch again changes
    nothing.  Returns the whole merged table.
    """
    decoded = new_run_dir(spark, "silver-upsert-batch")
    loaded = load_batch(landed, run_at).where(F.col("coin_id").isNotNull())
    # Decoded once; several steps below read it.
    write_silver(loaded.dropDuplicates(["coin_id", "snapshot_ts"]), decoded, mode="append")
    batch = read_silver(spark, decoded)
    history = read_silver(spark, silver_path)
    keys = batch.select("coin_id", "snapshot_ts").distinct()
    part = SILVER_PARTITIONS
    touched = (
        history.join(keys, ["coin_id", "snapshot_ts"], "left_semi")
        .select(*part)
        .union(batch.select(*part))
        .distinct()
    )
    kept = history.join(touched, part, "left_semi").join(keys, ["coin_id", "snapshot_ts"], "left_anti")
    merged = kept.select(*SILVER_COLUMNS).unionByName(batch.select(*SILVER_COLUMNS))
    covered = new_run_dir(spark, "silver-upsert-partitions")
    touched.write.parquet(covered)
    replace_partitions(merged, silver_path, part, spark.read.schema(touched.schema).parquet(covered))
    return read_silver(spark, silver_path)


def clean_silver_job(spark: SparkSession, prices: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write cleaned silver and the rejected rows, both partitioned by year/month/day; return the clean table.

    Cleaning the same partitions again replaces them in both tables.
    """
    clean, rejected = clean_silver(prices)
    covered = prices.select(*SILVER_PARTITIONS).distinct()
    replace_partitions(clean, clean_path, SILVER_PARTITIONS, covered)
    replace_partitions(rejected, quarantine_path, SILVER_PARTITIONS, covered)
    return read_silver(spark, clean_path)


def compact_silver_table(spark: SparkSession, table: str, target_root: str) -> DataFrame:
    """Rewrite every partition of a catalog silver table into fewer, larger files.

    All rows are written once to a new folder (``rebalance`` sizes the files
    and splits a hot day over several tasks).  Each partition is then switched
    to its new folder with one catalog update, so readers of the table see
    either the old or the new files of a partition, never both or neither.
    The old files are left in place for readers still holding them.
    """
    rows = spark.table(table).select(*SILVER_COLUMNS)
    write_silver(rows, target_root, mode="append")
    parts = spark.sql(f"SHOW PARTITIONS {table}").collect()
    for (spec,) in parts:
        values = dict(kv.split("=", 1) for kv in spec.split("/"))
        location = f"{target_root}/year={values['year']}/month={values['month']}/day={values['day']}"
        spark.sql(
            f"ALTER TABLE {table} PARTITION (year='{values['year']}', month='{values['month']}', "
            f"day='{values['day']}') SET LOCATION '{location}'"
        )
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*SILVER_COLUMNS)
