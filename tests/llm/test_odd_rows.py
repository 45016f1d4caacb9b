"""Rows without an id, repeated rows and columns with names of the operators' own."""

import pytest
from pyspark.sql import functions as F

from marketlake.llm.decontamination import benchmark_matches, drop_contaminated
from marketlake.llm.jaccard_join import jaccard_components
from marketlake.llm.line_dedup import drop_repeated_lines
from marketlake.llm.lm_scoring import score_documents, train_models
from marketlake.llm.minhash import fingerprint
from marketlake.llm.mixing import mix, sample_copies
from marketlake.llm.quality import fit_quality
from marketlake.llm.substring_dedup import drop_repeated_passages

from tests.llm.made import sentence
import random

LONG = sentence(random.Random(1), 80)
ROWS = [(None, LONG, None), (1, LONG, "a"), (1, LONG, "a"), (2, LONG, "a"), (None, None, None), (3, "a\nb\nc\nd", "b"), (None, "a\nb\nc\nd", "b")]


@pytest.fixture(scope="module")
def docs(spark):
    odd = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    names = ("size", "words", "target", "copies", "region", "component_id", "n", "_src", "_doc", "hashes", "spans")
    return odd.withColumns({n: F.lit(1) for n in names})


def test_groups_and_passages(docs):
    groups = jaccard_components(docs)
    assert groups.count() == len(ROWS) and {r.component_id for r in groups.filter("doc_id < 3").collect()} == {1}
    left = drop_repeated_passages(docs)
    assert sorted((r.doc_id or 0, r.n_removed) for r in left.collect()) == [(0, 0), (0, 0), (0, 0), (1, 0), (1, 0), (2, 80), (3, 0)]


def test_filters_keep_their_columns(spark, docs):
    for kept in (drop_repeated_lines(docs), mix(docs), drop_contaminated(docs, spark.createDataFrame([(1, LONG)], "item_id long, text string"))):
        assert kept.columns == docs.columns
        kept.collect()
    assert sample_copies(docs).count() == len(ROWS)


def test_scores(spark, docs):
    model = fit_quality(docs, docs.filter("doc_id = 1"))
    assert docs.select(model.score(F.col("text")).alias("s")).filter("s BETWEEN 0 AND 1").count() == len(ROWS)
    assert docs.select(fingerprint(F.col("text")).alias("f")).distinct().count() == 3
    models = train_models(docs.withColumn("target", F.lit(None).cast("boolean")))
    assert score_documents(docs, models).count() == len(ROWS)
    found = benchmark_matches(docs, spark.createDataFrame([(None, LONG), (None, None)], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {1, 2}
