"""Replacing whole partitions of a Parquet table, also those that get no rows."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.session import new_run_dir


def _below(path: str, files: list[str]) -> dict[str, set[str]]:
    """The files that lie under ``path``, by folder below it."""
    root, found = unquote(urlsplit(path).path).rstrip("/") + "/", {}
    for file in files:
        folder, _, name = unquote(urlsplit(file).path).rpartition("/")
        if folder.startswith(root):
            found.setdefault(folder[len(root) :], set()).add(name)
    return found


def _files(spark: SparkSession, path: str, schema: StructType) -> dict[str, set[str]]:
    """The files of a table by partition, from its listing alone."""
    try:
        return _below(path, spark.read.schema(schema).parquet(path).inputFiles())
    except AnalysisException as err:  # the table is still to be written
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def replace_partitions(rows: DataFrame, path: str, columns: list[str], covered: DataFrame) -> None:
    """Make every partition in ``covered`` hold exactly its rows of ``rows``.

    Spark's dynamic overwrite touches only partitions that receive rows, so one
    whose new content is empty would keep the old: covered ones that still have
    their old files afterwards are emptied.  Rows that come from the table itself
    are staged first; all others are written once.  ``columns`` are the string
    or date partition columns, in folder order.
    """
    spark = rows.sparkSession
    if _below(path, rows.inputFiles()):
        staging = new_run_dir(spark, "partitions")
        rows.write.partitionBy(*columns).parquet(staging)
        rows = spark.read.schema(rows.schema).parquet(staging)
    folder = F.concat_ws("/", *(F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in columns))
    # One value per partition: a bounded list.
    wanted = [r.folder for r in covered.select(folder.alias("folder")).distinct().collect()]
    before = _files(spark, path, rows.schema)
    rows.hint("rebalance", *columns).write.partitionBy(*columns).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    after = _files(spark, path, rows.schema) if before else {}
    nothing = rows.drop(*columns).schema
    for name in wanted:
        if before.get(name, set()) & after.get(name, set()):
            spark.createDataFrame([], nothing).write.mode("overwrite").parquet(f"{path}/{name}")
