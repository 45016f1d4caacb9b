"""Streaming jobs.

Inputs are streaming DataFrames: landed fetch files as rows (``file_id``,
``object_key``, ``landed_at``, ``body``) or silver rows.  File sinks commit
each micro-batch through their own log, so a file or row is written exactly
once across restarts.  Sinks written from ``foreachBatch`` are made
idempotent per batch, since a batch can be replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.timecols import order_key
from marketlake.operators.bronze import bronze_rows, validate_bodies
from marketlake.operators.gold import _leader_order
from marketlake.operators.silver import to_silver
from marketlake.session import work_dir
from marketlake.schemas import LEADERS_COLUMNS, SILVER_COLUMNS, SILVER_PARTITIONS, SILVER_SCHEMA


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder as a stream, oldest files first, with an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _start(
    writer, checkpoint: str, available_now: bool, spark: SparkSession | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a query with its checkpoint.

    ``state_partitions`` sizes the state store of a stateful aggregation.  A
    query fixes that number in its checkpoint on first start, from the session's
    shuffle partitions, so it is set only while the query starts; the query
    keeps its own copy of the session settings.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="1 minute")
    if spark is None or state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def silver_rows_of_files(files: DataFrame) -> DataFrame:
    """Silver rows of landed files, stamped with the micro-batch time, partitioned by snapshot date."""
    return to_silver(bronze_rows(files, exact_numbers=False), F.current_timestamp())


def stream_silver(files: DataFrame, silver_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load landed files into silver as they arrive; each file exactly once.

    year/month/day come from snapshot_date, so a late file lands in its fetch
    day's partition.
    """
    rows = silver_rows_of_files(files).select(*SILVER_COLUMNS)
    writer = rows.writeStream.format("parquet").partitionBy(*SILVER_PARTITIONS).outputMode("append").option(
        "path", silver_path
    )
    return _start(writer, checkpoint, available_now)


def stream_quarantine(
    files: DataFrame,
    quarantine_path: str,
    silver_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Validate landed files as they arrive.

    Rejected rows (with file, position and reason) are appended to the
    quarantine table; valid rows go on to silver.  Two queries share the
    source, each with its own checkpoint and exactly-once file sink.
    """
    checked = validate_bodies(files, keep=["file_id"])
    rejected = checked.where(F.col("reject_reason").isNotNull()).select("file_id", "pos", "id", "reject_reason")
    q1 = _start(
        rejected.writeStream.format("parquet").outputMode("append").option("path", quarantine_path),
        f"{checkpoint}/quarantine",
        available_now,
    )
    valid = checked.where(F.col("reject_reason").isNull()).select(
        *[F.col(f"bronze_{f}").alias(f) for f in ("id", "symbol", "name", "current_price", "market_cap", "total_volume")],
        "snapshot_ts",
    )
    silver_rows = to_silver(valid, F.current_timestamp()).select(*SILVER_COLUMNS)
    q2 = _start(
        silver_rows.writeStream.format("parquet")
        .partitionBy(*SILVER_PARTITIONS)
        .outputMode("append")
        .option("path", silver_path),
        f"{checkpoint}/silver",
        available_now,
    )
    return [q1, q2]


def _overwrite_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def stream_load_counts(
    rows: DataFrame, result_path: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Running row counts per snapshot date; late rows count into their own date.

    No watermark, so no row is dropped for being late; the state holds one
    count per date.  The result table is rewritten whole each micro-batch.
    """
    counts = rows.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("row_count"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(result_path))
    return _start(writer, checkpoint, available_now, rows.sparkSession, state_partitions)


def stream_latest_price(
    rows: DataFrame, result_path: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Each asset's latest quote (greatest snapshot_ts, then processed_at), whatever the arrival order.

    The state holds one row per asset; a late row with an older snapshot never
    replaces a newer one.
    """
    key = order_key(F.col("snapshot_ts"), F.col("processed_at"))
    quote = F.struct("symbol", "price_usd", "market_cap_usd", "snapshot_ts")
    latest = (
        rows.where(F.col("coin_id").isNotNull())
        .groupBy("coin_id")
        .agg(F.max_by(quote, key).alias("q"))
        .select("coin_id", "q.symbol", "q.price_usd", "q.market_cap_usd", "q.snapshot_ts")
    )
    writer = latest.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(result_path))
    return _start(writer, checkpoint, available_now, rows.sparkSession, state_partitions)


def _existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


DEDUP_SCHEMA = SILVER_SCHEMA


def stream_dedup(
    rows: DataFrame, result_path: str, checkpoint: str, available_now: bool = True, writers_per_date: int = 8
) -> StreamingQuery:
    """Append only the first load of each (coin_id, snapshot_ts); later re-loads are dropped however late.

    Instead of keeping every key in streaming state, each micro-batch is
    checked against the result table itself, which is partitioned by
    snapshot_date so only the dates present in the batch are read.  A replayed
    batch finds its rows already there and appends nothing.  Repeats within a
    batch are dropped before it is shuffled, and ``writers_per_date`` tasks
    share the rows of a date; raise it where a date holds very many.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        w = Window.partitionBy("coin_id", "snapshot_ts").orderBy("processed_at")
        # The micro-batch is used twice below; keep it rather than read the source again.
        first = batch.withColumn("_k", F.row_number().over(w)).where("_k = 1").drop("_k").persist()
        try:
            dates = [r.snapshot_date for r in first.select("snapshot_date").distinct().collect()]
            if not dates:
                return
            fresh = first
            seen = _existing(spark, result_path, DEDUP_SCHEMA)
            if seen is not None:
                seen = seen.where(F.col("snapshot_date").isin(dates)).select("coin_id", "snapshot_ts")
                cond = first["coin_id"].eqNullSafe(seen["coin_id"]) & (first["snapshot_ts"] == seen["snapshot_ts"])
                fresh = first.join(seen, cond, "left_anti")
            writer = F.pmod(F.xxhash64("coin_id", "snapshot_ts"), F.lit(writers_per_date))
            (
                fresh.select(*SILVER_COLUMNS)
                .repartition("snapshot_date", writer)
                .write.mode("append")
                .partitionBy("snapshot_date")
                .parquet(result_path)
            )
        finally:
            first.unpersist()

    writer = rows.writeStream.outputMode("append").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


LEADER_STATE_SCHEMA = (
    "coin_id STRING, symbol STRING, price_usd DOUBLE, market_cap_usd DOUBLE, snapshot_ts TIMESTAMP_NTZ, "
    "batch_id BIGINT, report_date DATE"
)


def stream_leaders(
    rows: DataFrame, state_path: str, checkpoint: str, k: int = 10, available_now: bool = True
) -> StreamingQuery:
    """Keep each load day's market leaders current as that day's silver rows stream in.

    Top-k is decomposable: the leaders of a day after a batch are the top k of
    its previous leaders plus the batch's rows of that day.  Only the days in
    the batch are recomputed and their partitions replaced.  Each partition
    records the batch that wrote it, so a replayed batch is skipped per day.
    """

    def _merge_leaders(spark, new: DataFrame, batch_id: int) -> None:
        dates = [r.report_date for r in new.select("report_date").distinct().collect()]
        if not dates:
            return
        current = _existing(spark, state_path, LEADER_STATE_SCHEMA)
        if current is not None:
            current = current.where(F.col("report_date").isin(dates))
            applied = {r.report_date for r in current.where(F.col("batch_id") >= batch_id).select("report_date").distinct().collect()}
            dates = [d for d in dates if d not in applied]
            if not dates:
                return
            new = new.where(F.col("report_date").isin(dates))
            candidates = new.unionByName(current.where(F.col("report_date").isin(dates)).drop("batch_id"))
        else:
            candidates = new
        w = Window.partitionBy("report_date").orderBy(*_leader_order())
        top = (
            candidates.withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= k)
            .drop("_r")
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        # Materialise before replacing the partitions it was computed from.
        top = top.checkpoint(eager=True)
        (
            top.select("coin_id", "symbol", "price_usd", "market_cap_usd", "snapshot_ts", "batch_id", "report_date")
            .repartition("report_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("report_date")
            .parquet(state_path)
        )

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        work_dir(spark)  # checkpoint() below needs the shared checkpoint folder
        new = (
            batch.withColumn("report_date", F.try_to_date(F.concat_ws("-", "year", "month", "day"), "yyyy-MM-dd"))
            .select("coin_id", "symbol", "price_usd", "market_cap_usd", "snapshot_ts", "report_date")
            .persist()
        )
        try:
            _merge_leaders(spark, new, batch_id)
        finally:
            new.unpersist()

    writer = rows.writeStream.outputMode("append").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def read_leaders(spark: SparkSession, state_path: str) -> DataFrame:
    """The published leaders of the streamed days."""
    return spark.read.schema(LEADER_STATE_SCHEMA).parquet(state_path).select(*LEADERS_COLUMNS)
