import pytest

from marketlake.llm.components import connected_components
from marketlake.llm.jaccard_join import jaccard_components
from marketlake.llm.line_dedup import drop_repeated_lines
from marketlake.llm.minhash import fingerprint, likeness
from marketlake.llm.substring_dedup import drop_repeated_passages
from pyspark.sql import functions as F

from tests.llm.made import SCHEMA, WORD, documents, shingles


def linked_groups(sets, percent):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize(("n", "percent", "region", "pivots"), [(3, 90, 10**6, 8), (5, 80, 400, 3)])
def test_jaccard_join_finds_every_link(spark, n, percent, region, pivots):
    docs = documents()
    found = jaccard_components(
        spark.createDataFrame(docs, SCHEMA), shingle=n, percent=percent, region_shingles=region, pivots=pivots
    ).collect()
    sets = {i: shingles(t, n) for i, t, _ in docs}
    groups = linked_groups(sets, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), groups[i]) for i in sets}
    assert len(found) == len(docs)


def test_repeated_rows_change_no_link_in_divided_regions(spark):
    docs = documents()
    found = jaccard_components(spark.createDataFrame(docs * 2, SCHEMA), region_shingles=400, pivots=3).collect()
    groups = linked_groups({i: shingles(t, 5) for i, t, _ in docs}, 80)
    assert len(found) == 2 * len(docs) and {(r.doc_id, r.component_id) for r in found} == set(groups.items())


def test_jaccard_join_links_sets_of_very_different_size(spark):
    words = [f"w{i}" for i in range(19)]
    docs = spark.createDataFrame([(1, " ".join(words[:13])), (2, " ".join(words))], "doc_id long, text string")
    found = jaccard_components(docs, shingle=3, percent=50).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(1, 11, 1), (2, 17, 1)}


def test_components_of_a_long_chain_and_of_nothing(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
    assert connected_components(edges.limit(0)).count() == 0


def passages_left(docs, window):
    seen, left = set(), {}
    for i, text, _ in sorted(docs):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + window]) for k in range(len(words) - window + 1)]
        covered = {k + j for k, w in enumerate(windows) if w in seen for j in range(window)}
        seen.update(windows)
        left[i] = (len(words), len(covered), " ".join(w for k, w in enumerate(words) if k not in covered))
    return left


@pytest.mark.parametrize(("window", "bucket"), [(50, 4096), (50, 2), (12, 3)])
def test_passage_dedup_matches_a_search_of_all_windows(spark, window, bucket):
    docs = documents()
    found = drop_repeated_passages(spark.createDataFrame(docs, SCHEMA), window=window, bucket=bucket).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == passages_left(docs, window)


def test_line_dedup_keeps_the_first_occurrence(spark):
    rows = [
        (1, "a\nb\nc\nd\nown one"),
        (2, "x\na\nb\nc\nd\ny"),
        (3, "a\nb\nnot c\nd"),
        (4, "a\nb"),
        (5, None),
        (6, ""),
        (7, "r\nr\nr\nr\nr"),
        (8, "\n\n\n\nz"),
        (9, "\n\n\n\nz"),
        (10, "b\nc\nd"),
    ]
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, _positions int")
    found = drop_repeated_lines(docs)
    assert found.columns == docs.columns
    left = {r.doc_id: r.text for r in found.collect()}
    assert left == dict(rows) | {2: "x\ny", 7: "r", 9: "\n", 10: ""}


def test_fingerprints_estimate_similarity(spark):
    docs = documents()
    texts = spark.createDataFrame(docs, SCHEMA).select("doc_id", fingerprint(F.col("text")).alias("f"))
    pairs = texts.crossJoin(texts.select(F.col("doc_id").alias("other"), F.col("f").alias("g"))).select(
        "doc_id", "other", "f", "g", likeness(F.col("f"), F.col("g")).alias("near")
    )
    sets = {i: shingles(t, 5) for i, t, _ in docs}
    errors = []
    for r in pairs.collect():
        a, b = sets[r.doc_id], sets[r.other]
        if a == b:
            assert r.f == r.g and r.near == 1.0
        else:
            errors.append(abs(len(a & b) / len(a | b) - r.near))
    assert sum(errors) / len(errors) < 0.03 and max(errors) < 0.35


def test_duplicate_search_on_an_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert jaccard_components(none).count() == 0
    assert drop_repeated_passages(none).count() == 0
    assert drop_repeated_lines(none).count() == 0
