"""Rows that share an id, with equal and with different texts, compared with plain-Python searches.  All texts are made up."""

import random

import pytest

from marketlake.llm.jaccard_join import jaccard_components
from marketlake.llm.line_dedup import drop_repeated_lines
from marketlake.llm.substring_dedup import drop_repeated_passages
from tests.llm.made import SCHEMA, WORD, documents, sentence, shingles
from tests.llm.test_duplicates import linked_groups


def rows_with_shared_ids():
    """Every id stands for two or three texts, and some rows are repeated."""
    docs = documents(seed=8)
    rows = [(i // 7, text, source) for i, text, source in docs]
    return rows + rows[::5]


@pytest.mark.parametrize("region", [10**6, 400])
def test_links_belong_to_texts(spark, region):
    rows = rows_with_shared_ids()
    sets = {k: shingles(text, 5) for k, (_, text, _) in enumerate(rows)}
    groups = linked_groups(sets, 80)
    smallest = {}
    for k, (doc, _, _) in enumerate(rows):
        smallest[groups[k]] = min(smallest.get(groups[k], doc), doc)
    expected = sorted((doc, len(sets[k]), smallest[groups[k]]) for k, (doc, _, _) in enumerate(rows))
    found = jaccard_components(spark.createDataFrame(rows, SCHEMA), region_shingles=region, pivots=3).collect()
    assert sorted(tuple(r) for r in found) == expected


def test_passages_are_cut_from_their_own_text(spark):
    rows, window = rows_with_shared_ids(), 12
    first = {}
    for doc, text, _ in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - window + 1):
            part = tuple(words[k : k + window])
            first[part] = min(first.get(part, doc), doc)
    expected = []
    for doc, text, _ in rows:
        words = WORD.findall(text or "")
        covered = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < doc for j in range(window)}
        expected.append((doc, len(words), len(covered), " ".join(w for k, w in enumerate(words) if k not in covered)))
    for bucket in (4096, 2):
        found = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), window=window, bucket=bucket).collect()
        assert sorted(tuple(r) for r in found) == sorted(expected)


def test_lines_are_cut_from_their_own_text(spark):
    rng = random.Random(6)
    shared = [sentence(rng, 4) for _ in range(5)]
    own = [[sentence(rng, 4) for _ in range(3)] for _ in range(4)]
    rows = [(1, shared), (5, own[0] + shared), (5, own[1]), (5, own[1]), (5, own[2] + shared[:2]), (None, shared), (7, own[3] + shared + own[1])]
    docs = spark.createDataFrame([(i, "\n".join(t), None) for i, t in rows], SCHEMA)
    expected = [(1, shared), (5, own[0]), (5, own[1]), (5, own[1]), (5, own[2] + shared[:2]), (None, shared), (7, own[3])]
    # The text without an id counts as the first one, so that of document 1 goes.
    expected[0] = (1, [])
    assert sorted(map(str, ((r.doc_id, r.text) for r in drop_repeated_lines(docs).collect()))) == sorted(str((i, "\n".join(t))) for i, t in expected)
