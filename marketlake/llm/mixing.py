"""Mixing sources to target weights by systematic sampling.

Every source gets a share of the mix by its weight, but never more than a set
multiple of what it holds.  Within a source, documents stand in one line, each
as long as the copies expected of it.  A document is emitted once for every
whole number, shifted by the source's random offset, that its stretch of the
line crosses.  Documents stand by size, so that every size is taken at the same
rate and a source's words come close to its target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.text import free_name, text_of, word_count

WEIGHTS = (5.0, 2.0, 1.0)
# Size classes per doubling, and parts of a class: together they split a source over tasks.
# There are more parts than the least number if these would hold more rows than a task should sort.
CLASSES_PER_DOUBLING = 8
LEAST_PARTS = 64
PART_ROWS = 100_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, NULL
    last, get the weights in turn and share ``share`` times all words.  A
    target stops at ``most`` times its source's size; what is left over goes to
    the others by weight until none is above.  An empty source gets 0.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    # One row per source from here on, so windows over the whole table are small.
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    every = Window.partitionBy()
    filled_first = Window.orderBy("_fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_source.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, map(float, weights))), ((rank - 1) % len(weights) + 1).cast("int")).alias("_weight"),
    ).select(
        "*",
        (F.col("source_size") * F.lit(float(most))).alias("_cap"),
        (F.col("source_size") * F.lit(float(most)) / F.col("_weight")).alias("_fill"),
        (F.sum("source_size").over(every) * F.lit(float(share))).alias("_total"),
        F.sum("_weight").over(every).alias("_weights"),
    )
    # Sources reach their cap in the order of cap per weight.  One is full if the
    # level that the rest would get, once all before it are full, is above its cap.
    full = F.col("_fill") <= (F.col("_total") - F.coalesce(F.sum("_cap").over(filled_first), F.lit(0.0))) / (
        F.col("_weights") - F.coalesce(F.sum("_weight").over(filled_first), F.lit(0.0))
    )
    marked = ranked.withColumn("_full", full)
    level = F.try_divide(
        F.col("_total") - F.sum(F.when(F.col("_full"), F.col("_cap")).otherwise(0.0)).over(every),
        F.col("_weights") - F.sum(F.when(F.col("_full"), F.col("_weight")).otherwise(0.0)).over(every),
    )
    return marked.select(
        "source",
        "source_size",
        F.when(F.col("_full"), F.col("_cap")).otherwise(F.col("_weight") * level).alias("target"),
    )


def _offset(source: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(source, F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)


def sample_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with the columns size, source_size, target and copies.

    ``size`` is the number of words (0 for a NULL text), ``copies`` how often
    the mix emits the document.  No document is emitted more than ``most``
    times, rounded up; an empty one adds no words.  The same rows, seed and
    weights give the same copies, also where documents share an id or have none.
    Columns of ``docs`` that have one of the new names are replaced.
    """
    docs = docs.drop(*({"size", "source_size", "target", "copies"} - {key, text, source}))
    name, part, step, rank, before = (free_name(docs, n) for n in ("_src", "_part", "_class", "_rank", "_before"))
    parts = max(LEAST_PARTS, math.ceil(docs.count() / PART_ROWS))
    own_hash = F.xxhash64(F.col(key), F.col(text))
    sized = docs.withColumn("size", word_count(text_of(text))).withColumns(
        {
            # NULL is a source of its own, unlike any text.
            name: F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")),
            step: F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING),
            part: F.pmod(own_hash, F.lit(parts)),
        }
    )
    groups = sized.groupBy(name, step, part).agg(F.count(F.lit(1)).alias("_n"), F.sum("size").alias("size"))
    by_source = groups.select(F.nullif(F.col(name), F.lit("")).alias("source"), "size")
    targets = source_targets(by_source, weights, share, most)
    line = Window.partitionBy(name).orderBy(step, part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select(name, step, part, F.coalesce(F.sum("_n").over(line), F.lit(0)).alias(before))
    placed = offsets.join(targets.select(F.coalesce("source", F.lit("")).alias(name), "source_size", "target"), name)
    own = Window.partitionBy(name, step, part).orderBy("size", key, own_hash)
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    at = F.col(before) + F.col(rank)
    start = _offset(F.col(name), seed)
    return (
        sized.withColumn(rank, F.row_number().over(own))
        .join(placed, [name, step, part])
        .withColumn("copies", (F.floor(start + rate * at) - F.floor(start + rate * (at - 1))).cast("int"))
        .drop(name, step, part, rank, before)
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix emits it."""
    docs_columns = docs.columns
    copies = free_name(docs, "_copies")
    renamed = {c: free_name(docs, f"_in_{c}") for c in docs_columns if c in ("size", "source_size", "target", "copies")}
    options = {k: renamed.get(v, v) if isinstance(v, str) else v for k, v in options.items()}
    sampled = sample_copies(docs.withColumnsRenamed(renamed), **options)
    kept = sampled.filter(F.col("copies") > 0).select(
        *(F.col(renamed.get(c, c)).alias(c) for c in docs_columns), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(copies)
    )
    return kept.drop(copies)
