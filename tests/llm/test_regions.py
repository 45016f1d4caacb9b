"""Pivots divide the regions of the Jaccard join within a task.  All sets are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import jaccard_join


def made(rng, groups, copies, size=60):
    """Groups of near copies, and chains from one group to the next."""
    sets = []
    for _ in range(groups):
        base = rng.integers(1, 1 << 60, size)
        for _ in range(copies):
            one = base.copy()
            one[: rng.integers(0, size // 4)] = rng.integers(1, 1 << 60)
            sets.append(np.unique(one).astype(np.uint64))
    order = rng.permutation(len(sets))
    sets = [sets[i] for i in order]
    return np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets]))


@pytest.mark.parametrize("percent", [50, 80, 90])
@pytest.mark.parametrize(("groups", "copies"), [(1, 1), (1, 40), (12, 6), (40, 2), (3, 30)])
def test_divided_regions_have_the_same_links(groups, copies, percent):
    sets, edges = made(np.random.default_rng(groups), groups, copies)
    expected = jaccard_join.compared(sets, edges, percent)
    for pivots, cell in ((8, 16), (3, 2), (8, 10**6)):
        assert (jaccard_join.region_roots(sets, edges, percent, pivots, cell) == expected).all()


def test_few_sets_are_left_to_compare(monkeypatch):
    sizes, compared = [], jaccard_join.compared
    monkeypatch.setattr(jaccard_join, "compared", lambda sets, edges, percent: sizes.append(len(edges) - 1) or compared(sets, edges, percent))
    sets, edges = made(np.random.default_rng(1), 30, 10)
    jaccard_join.region_roots(sets, edges, 80)
    assert sizes and max(sizes) < 150


def test_texts_without_partners_are_left_out_before_they_move(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("version"))
    wanted = rows.filter("id % 100 = 0")
    likely = jaccard_join._likely(rows, wanted)
    assert likely.columns == rows.columns
    assert wanted.join(likely, ["id", "version"], "left_anti").isEmpty()
    assert likely.count() < 400
