"""Removing repeated lines by overlapping windows of three lines.

Every three consecutive lines of a document form a window.  A window that
occurred before, in a document with a smaller id or higher up in the same one,
covers its three lines; covered lines go.  The first occurrence of a passage
stays, unless later ones overlap it: of a line that is repeated four times or
more in a row, one is left.  Single lines or pairs that merely recur are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import bind, free_name, stored, text_of

LINES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _version(text: str) -> Column:
    return F.xxhash64(text_of(text)).alias("version")


def repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text", lines: int = LINES) -> DataFrame:
    """Later occurrences of repeated windows: (doc_id, version, positions), positions from 0.

    ``version`` is a hash of the text, which tells rows with the same id apart.

    Texts of fewer than ``lines`` lines have no window, and windows without any
    text but white space do not count.
    """
    every = docs.select(F.col(key).alias("doc_id"), _version(text), _lines(text_of(text)).alias("lines"))

    def windows_of(all_lines: Column) -> Column:
        def window(i: Column) -> Column:
            part = [F.get(all_lines, i + k) for k in range(lines)]
            # Two 64-bit hashes: one alone repeats by chance in a very large corpus.
            hashes = F.xxhash64(F.lit(1), *part).alias("a"), F.xxhash64(F.lit(2), *part).alias("b")
            return F.when(F.trim(F.concat(*part)) != "", F.struct(*hashes, i.alias("position")))

        return F.filter(F.transform(F.sequence(F.lit(0), F.size(all_lines) - lines), window), F.isnotnull)

    windows = every.filter(F.size("lines") >= lines).select("doc_id", "version", F.inline(bind(F.col("lines"), windows_of)))
    # Few windows repeat.  They are written, so that the join below deals out both
    # sides anew and Spark can split the rows of a very common window.
    first = stored(
        windows.groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "version", "position")).alias("first"))
        .filter("n > 1")
        .select("a", "b", "first"),
        "repeated-lines",
    )
    later = windows.join(first, ["a", "b"]).filter(F.struct("doc_id", "version", "position") != F.col("first"))
    return later.groupBy("doc_id", "version").agg(F.collect_set("position").alias("positions"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", lines: int = LINES) -> DataFrame:
    """``docs`` with covered lines taken out of ``text``; every row and column stays.

    A document of which all lines are covered keeps an empty text; a NULL text
    stays NULL.  One without an id keeps its text, but counts as an earlier one.
    Of rows with the same id, equal ones are cut alike, and others are judged
    each by its own text.
    """
    found, number, version = (free_name(docs, n) for n in ("_positions", "_doc", "_version"))
    repeated = repeated_windows(docs, key, text, lines).select(
        F.col("doc_id").alias(number), F.col("version").alias(version), F.col("positions").alias(found)
    )

    def kept(all_lines: Column) -> Column:
        covered = F.flatten(F.transform(F.col(found), lambda p: F.sequence(p, p + (lines - 1))))
        left = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), covered)
        return F.array_join(F.transform(left, lambda i: F.get(all_lines, i)), "\n")

    joined = docs.join(repeated, (F.col(key) == F.col(number)) & (_version(text) == F.col(version)), "left")
    return joined.withColumn(text, F.when(F.col(found).isNull(), F.col(text)).otherwise(bind(_lines(F.col(text)), kept))).select(*docs.columns)
