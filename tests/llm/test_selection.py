import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlake.llm import mixing, url_filter
from marketlake.llm.decontamination import RADIUS, benchmark_matches, drop_contaminated
from marketlake.llm.lm_scoring import score_documents, train_models
from marketlake.llm.mixing import mix, sample_copies, source_targets
from marketlake.llm.quality import fit_quality
from marketlake.llm.url_filter import build_cascade, judge_urls

from tests.llm.made import SCHEMA, documents, sentence


def test_cascade_is_exact_for_all_keys(spark):
    keys = spark.range(6000).select(F.concat(F.lit("k"), F.col("id")).alias("key"))
    listed = keys.filter("crc32(key) % 7 = 0")
    cascade = build_cascade(listed, keys.unionByName(keys))
    judged = keys.select("key", url_filter.bind(cascade.filters(), lambda f: cascade.contains(f, F.col("key"))).alias("found"))
    assert judged.filter("found != (crc32(key) % 7 = 0)").count() == 0
    assert len(cascade.levels) > 1


URLS = [
    ("http://a.example.com/de/x", "example.com/de/", "block"),
    ("https://EXAMPLE.com/de/?q=1", "example.com/de/", "block"),
    ("https://example.com/d", None, "allow"),
    ("https://badexample.com/de/", None, "allow"),
    ("http://x.net/en/1", "net/", "block"),
    ("http://good.net/en/1", "good.net/en/", "allow"),
    ("http://good.net", None, "allow"),
    ("no address", None, "allow"),
    (None, None, "allow"),
    ("http:///de/", None, "allow"),
]


@pytest.mark.parametrize("max_bits", [url_filter.MAX_FILTER_BITS, 1])
def test_longest_rule_decides(spark, max_bits):
    rules = spark.createDataFrame(
        [("example.com/de/", "block"), ("net/", "block"), ("good.net/en/", "allow"), ("net/", "allow"), (None, "block")],
        "rule string, verdict string",
    )
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(URLS * 2)], "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules, max_bits=max_bits).collect()}
    assert found == {i: u[1:] for i, u in enumerate(URLS * 2)}


def test_no_rules_allow_everything(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    none = spark.createDataFrame([], "rule string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, none).collect()] == [(1, "a.b", "/c", None, "allow")]


def test_targets_stop_at_the_cap_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90), ("d", 0)], "source string, size long")
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    # Weights: a 5, b 2, c 1, d 5, NULL 2.  a and d are full; 430 words are left for weights 2, 1 and 2.
    assert found == pytest.approx({"a": 20.0, "b": 172.0, "c": 86.0, "d": 0.0, None: 172.0})


def test_every_document_gets_its_expected_copies(spark, monkeypatch):
    # So few rows a part that sources are split far beyond the least number of parts.
    monkeypatch.setattr(mixing, "LEAST_PARTS", 1)
    monkeypatch.setattr(mixing, "PART_ROWS", 5)
    rows = [(i // 2 if i % 3 else None, f"{'word ' * (i % 7)}{i}", "hot" if i % 3 else None) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    per_source = {}
    for r in sample_copies(docs).collect():
        per_source.setdefault(r.source, []).append(r)
    assert {s: len(found) for s, found in per_source.items()} == {"hot": 200, None: 100}
    for found in per_source.values():
        rate = found[0].target / found[0].source_size
        assert {r.copies for r in found} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(r.copies for r in found) - rate * len(found)) < 1
    # Documents that share an id and a size, or have no id, are still taken alike in every run.
    again = sample_copies(docs.repartition(5))
    assert sorted(map(str, again.collect())) == sorted(str(r) for found in per_source.values() for r in found)


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, rng.choice([1, 5, 40, 90])), f"s{i % 3}", 7) for i in range(3000)] + [(9001, None, None, 7), (9002, "", "s1", 7)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, copies int")
    found = sample_copies(docs).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target"), F.max("copies").alias("most"))
    for r in found.collect():
        assert abs(r.taken - r.target) <= 0.01 * r.target + 90 and r.most <= 2
    first, second = mix(docs), mix(docs.repartition(7))
    assert first.columns == docs.columns and sorted(map(str, first.collect())) == sorted(map(str, second.collect()))


def test_benchmark_items_are_found_in_any_case(spark):
    rng = random.Random(4)
    items = [sentence(rng, n) for n in (8, 20, 37, 37, 55)] + ["too short", None]
    words = items[2].split()
    rows = [
        (1, f"{sentence(rng, 50)} {items[1].upper()}! {sentence(rng, 9)}"),
        (2, items[0]),
        (3, " ".join([*words[:18], "other", *words[19:]])),
        (4, " ".join(words[:15])),
        (5, sentence(rng, 300)),
        (6, "too short"),
        (7, None),
        (8, items[3] + "\n" + items[4]),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, _doc string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()}
    assert found == {(1, 1), (2, 0), (3, 2), (8, 3), (8, 4)}
    left = drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {4, 5, 6, 7}


def test_items_in_scripts_without_spaces_are_found(spark):
    item = "東京で一番高い建物は何ですか"
    docs = spark.createDataFrame([(1, f"前置き。{item}、と聞かれた。"), (2, "東京の建物は高いですか"), (3, item)], "doc_id long, text string")
    found = benchmark_matches(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.position) for r in found} == {(1, 3), (3, 0)}


def test_items_with_another_end_are_found(spark):
    rng = random.Random(12)
    items = [sentence(rng, 24 + i % 9) for i in range(60)]
    rows = []
    for i, item in enumerate(items):
        words = item.split()
        # The longest end that leaves four fifths of the shingles, and one word more.
        other = (len(words) - 4) // 5
        for k, end in enumerate((other, other + 1)):
            rows.append((2 * i + k, f"{sentence(rng, 30)} {' '.join(words[:-end])} {' '.join(f'other{rng.random()}' for _ in range(30))}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = benchmark_matches(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.position) for r in found} == {(2 * i, i, 30) for i in range(60)}
    assert max(r.distance for r in found) > RADIUS


def test_quality_is_learned_from_trusted_documents_alone(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, 60) if i % 4 else " ".join(f"{w}%$#" for w in sentence(rng, 60).split())) for i in range(1200)]
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    model = fit_quality(docs, docs.filter("doc_id % 4 != 0 AND doc_id < 300"))
    assert model.prior == pytest.approx(0.75, abs=0.05)
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score")).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 4 != 0) for r in scored if r.doc_id < 5000]
    assert sum(right) >= 0.97 * len(right)
    assert all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in docs.select(fit_quality(docs, docs.limit(0)).score(F.col("text")).alias("score")).collect()} == {0.5}


def test_language_models_prefer_the_target_domain(spark):
    rng = random.Random(8)
    rows = [(i, "".join(rng.choice("abcd " if i % 2 else "wxyz ") for _ in range(300)), i % 2 == 1 and i < 100) for i in range(200)]
    docs = spark.createDataFrame([*rows, (500, None, None), (501, "", False)], "doc_id long, text string, target boolean")
    models = train_models(docs)
    scores = {r.doc_id: r for r in score_documents(docs, models).collect()}
    # The background knows the target's texts, too, but wastes less on the others.
    assert max(scores[i].difference for i in range(1, 200, 2)) < min(scores[i].difference for i in range(0, 200, 2))
    assert scores[500].difference == scores[501].difference == 0.0 and scores[3].n_bytes == 300
    alone = score_documents(docs.filter("doc_id = 3"), models).first()
    assert alone.target_loss == pytest.approx(scores[3].target_loss)


def test_losses_are_those_of_the_text_alone_in_a_varied_corpus(spark):
    rng = random.Random(9)
    rows = [(i, "".join(chr(rng.randrange(97, 123)) for _ in range(2000)), i % 3 == 0) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    counts = Counter(), Counter()
    for _, text, target in rows:
        padded = "\n" * 4 + text
        for k in range(4, len(padded)):
            for length in (5, 3, 1):
                part = padded[k + 1 - length : k + 1]
                for c in counts if target else counts[1:]:
                    c[part] += 1
                    c["before", part[:-1]] += 1

    def loss(text, c, scale):
        padded, total = "\n" * 4 + text, 0.0
        for k in range(4, len(padded)):
            chance = 1 / 256
            for length in (1, 3, 5):
                part = padded[k + 1 - length : k + 1]
                chance = (c[part] * scale + 2 * chance) / (c["before", part[:-1]] * scale + 2)
            total -= math.log(chance)
        return total / len(text)

    strange = (1000, "Not seen in any of them: \u00e4", False)
    more = spark.createDataFrame([*rows[:5], strange], docs.schema)
    found = {r.doc_id: r for r in score_documents(more, train_models(docs)).collect()}
    for i, text, _ in [*rows[:5], strange]:
        text = text.encode().decode("latin-1")
        assert found[i].target_loss == pytest.approx(loss(text, counts[0], 1))
        assert found[i].background_loss == pytest.approx(loss(text, counts[1], 1 / 3))


def test_selection_of_nothing(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mix(none).count() == 0
    assert benchmark_matches(none, spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")).count() == 0
    assert benchmark_matches(spark.createDataFrame(documents(), SCHEMA), spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert score_documents(none, train_models(none.withColumn("target", F.lit(True)))).count() == 0
