"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import stored


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Ties neighbours to the smallest one around: larger neighbours, or all smaller ones and the node itself."""
    pairs = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    if both_ways:
        pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Written, so that the join can split the edges of a node with very many neighbours.
    least = stored(pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")), "least-neighbours")
    around = pairs.join(least, "a")
    if both_ways:
        return around.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return around.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of the edges (a, b); a component is named after its smallest node.

    Alternates between tying larger and smaller neighbours to the smallest one,
    until every component is a star.  The number of rounds grows with the
    logarithm of the number of nodes.  No edges give no rows.
    """
    state = stored(edges.select("a", "b").filter("a != b").distinct(), "edges")
    before = None
    while True:
        seen = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == before:
            break
        before = tuple(seen)
        state = stored(_stars(_stars(state, True), False).filter("a != b").distinct(), "edges")
    roots = state.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return state.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
