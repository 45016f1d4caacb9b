"""The landing zone of raw fetch files, and the bronze JSON records landed from it.

Fetch files sit at ``<root>/raw/YYYY/MM/DD/<file>.json``, one JSON array per
fetch.  They are read whole (one row per file, whatever the line breaks), so
that a truncated or pretty-printed file is still one document.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.keys import day_folder, folder_date
from marketlake.session import new_run_dir
from marketlake.schemas import BRONZE_FIELDS, LANDED_RECORD_SCHEMA

#: Landed timestamps keep their microseconds.
RECORD_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

#: Files that one task of Spark's writer opens.
FILES_PER_TASK = 500


def read_landing(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Files under ``path`` as rows: object_key (relative to ``root``), landed_at, body.

    ``landed_at`` is the file's modification time.  A missing path raises
    Spark's path-not-found error, as a load of a day without files must.
    """
    root = (root or path).rstrip("/")
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    full = F.col("_metadata.file_path")
    # Keys are the path below the root, e.g. raw/2026/01/01/top_100_crypto_000432.json.
    key = F.regexp_extract(full, r"(raw/\d{4}/\d{2}/\d{2}/[^/]+)$", 1)
    return files.select(
        key.alias("object_key"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def read_landing_day(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """Every file of one day folder."""
    return read_landing(spark, day_folder(root, day), root)


def land_records(records: DataFrame, root: str, parallel_days: int = 16) -> None:
    """Append bronze records as JSON lines under ``raw/YYYY/MM/DD`` of their fetch date.

    ``records`` holds ``object_key``, ``snapshot_ts`` and the bronze text
    fields.  Each fetch (object key) gets one new file; earlier files are kept.
    Timestamps are written with microseconds.

    A landing zone gets very many small files, and Spark's writer starts a
    process for each file on a disk to set its permissions.  Under a mounted
    folder, tasks therefore write the files themselves; on other storage Spark's
    writer does, with ``parallel_days`` days side by side.
    """
    record = F.to_json(F.struct("snapshot_ts", *BRONZE_FIELDS), {**RECORD_FORMAT, "ignoreNullFields": "false"})
    fetches = (
        records.select(
            folder_date(F.col("object_key")).alias("fetch_date"),
            F.regexp_extract("object_key", r"([^/]+?)(\.json)?$", 1).alias("fetch"),
            record.alias("record"),
        )
        .where("fetch_date IS NOT NULL")
        # A fetch is one API page, so each group is small.
        .groupBy("fetch_date", "fetch")
        .agg(F.concat_ws("\n", F.collect_list("record")).alias("lines"))
    )
    folder = _mounted_folder(records.sparkSession, root)
    if folder is None:
        _land_by_writer(fetches, root, parallel_days)
    else:
        _land_by_tasks(fetches, folder)


def _mounted_folder(spark: SparkSession, root: str) -> str | None:
    """The plain path of a root on a local or mounted disk; None on other storage."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _land_by_tasks(fetches: DataFrame, root: str) -> None:
    """Write each fetch's file in the task that holds it, then show each day's new files at once.

    Files are named after their fetch, so that a task that runs again replaces
    its own files.  They stay in a hidden folder until all are written.
    """
    load = uuid.uuid4().hex[:12]
    hidden = f"{root}/_load-{load}"
    os.makedirs(hidden)
    readable = F.regexp_replace(F.substring("fetch", 1, 100), r"[^\w.]+", "_")
    files = fetches.select(
        F.col("fetch_date").cast("string").alias("day"),
        F.concat_ws("-", F.lit("fetch"), readable, F.md5("fetch")).alias("name"),
        F.col("lines").cast("binary").alias("lines"),
    )

    def write_files(rows) -> None:
        attempt = uuid.uuid4().hex
        for row in rows:
            os.makedirs(f"{hidden}/{row.day}", exist_ok=True)
            partial = f"{hidden}/{row.day}/.{attempt}"
            with open(partial, "wb") as file:
                file.write(row.lines + b"\n")
            os.replace(partial, f"{hidden}/{row.day}/{row.name}.json")

    files.foreachPartition(write_files)
    for day in sorted(os.listdir(hidden)):
        folder = day_folder(root, dt.date.fromisoformat(day))
        os.makedirs(folder, exist_ok=True)
        os.rename(f"{hidden}/{day}", f"{folder}/load-{load}")
    with suppress(OSError):  # a second attempt of a task may still be writing there
        os.rmdir(hidden)


def _land_by_writer(fetches: DataFrame, root: str, parallel_days: int) -> None:
    """Write each fetch as one row of text, one row to a file.

    The fetches are worked out once and staged by fetch date; each day is then a
    write job of its own that reads only its own part.
    """
    spark = fetches.sparkSession
    staging = new_run_dir(spark, "landing-by-day")
    fetches.write.partitionBy("fetch_date").parquet(staging)
    staged = spark.read.schema(fetches.schema).parquet(staging)
    # One value per fetch day: a bounded list.
    days = {r.fetch_date: r["count"] for r in staged.groupBy("fetch_date").count().collect()}

    def land_day(day: dt.date) -> None:
        (
            staged.where(F.col("fetch_date") == F.lit(day))
            .repartition(-(-days[day] // FILES_PER_TASK), "fetch")
            .select("lines")
            .write.mode("append")
            .option("maxRecordsPerFile", 1)
            .text(day_folder(root, day))
        )

    with ThreadPoolExecutor(max_workers=max(1, min(parallel_days, len(days)))) as pool:
        list(pool.map(land_day, sorted(days)))


def landed_record_folders(root: str) -> str:
    """Glob of every day folder written by ``land_records`` under a landing root."""
    return f"{root.rstrip('/')}/raw/*/*/*"


def read_landed_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON-lines records under ``path`` (a folder or a glob) with a fixed text schema.

    Each file holds one fetch and is read whole, which opens many small files
    several times faster than the JSON reader does.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    # Spark puts only a few files into a task, however small they are: starting tasks would take most of the time.
    tasks = max(files.rdd.getNumPartitions() // 32, spark.sparkContext.defaultParallelism)
    lines = files.coalesce(tasks).select(F.explode(F.split(F.col("content").cast("string"), "\n")).alias("line")).where("line != ''")
    return lines.select(F.from_json("line", LANDED_RECORD_SCHEMA, RECORD_FORMAT).alias("record")).select("record.*")
