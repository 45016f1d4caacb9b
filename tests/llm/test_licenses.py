"""License notices, compared with a plain-Python search of every block.  All texts are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from marketlake.llm.license_scan import NOTICES, PHRASES, Template, find_blocks, scan_licenses

SCHEMA = "doc_id long, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def blocks(text, templates, containment):
    """Every matching block that begins with a word of its template."""
    w, found = words(text), set()
    for i, template in enumerate(templates):
        order = words(template.text)
        for start in range(len(w)):
            part = w[start : start + len(order)]
            shared = set(part) & set(order)
            if w[start] in order and len(shared) >= containment * len(set(order)) - 1e-9:
                found.add((i, start, round(len(shared) / len(set(order)), 9), part == order))
    return found


def texts():
    rng = random.Random(3)
    parts = [t.text for t in (*PHRASES, *NOTICES)] + ["license", "by", "the", "gnu", "Übung", "4.0", "CC-BY", "mit\x00license", "MIT"]
    made = [None, "", " . ", "license mit", "gnu general public", "Apache, License apache"]
    for _ in range(60):
        pieces = []
        for _ in range(rng.randrange(1, 9)):
            piece = rng.choice(parts).split(" ")
            if rng.random() < 0.5 and len(piece) > 4:
                piece[rng.randrange(len(piece))] = "other"
            if rng.random() < 0.2:
                rng.shuffle(piece)
            pieces += piece
        made.append(" ".join(pieces))
    return made + [made[-1], " ".join(rng.choice(parts) for _ in range(6000))]


@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_every_matching_block_is_found(spark, containment):
    templates = (*PHRASES, *NOTICES, Template("none", "..."))
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], f"{SCHEMA}, n_words int")
    found = {r.doc_id: r for r in find_blocks(docs, templates, containment=containment).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        assert found[i].n_words == len(words(text))
        got = [(b.template, b.start, round(b.share, 9), b.exact) for b in found[i].blocks]
        assert len(got) == len(set(got)) and set(got) == blocks(text, templates, containment), text


def test_phrases_in_order_are_the_base_and_other_blocks_add_labels(spark):
    rows = [
        (1, "Under the MIT License, or the mit-license."),
        (2, "License: MIT. " + NOTICES[1].text.replace("binary", "other")),
        (3, "nothing here"),
        (None, None),
    ]
    scanned = scan_licenses(spark.createDataFrame(rows, SCHEMA)).orderBy(F.col("doc_id").asc_nulls_last())
    found = [tuple(r) for r in scanned.collect()]
    assert found[0] == (1, 8, 2, 2, 6, "mit", "mit", 1.0)
    assert found[1][2:7] == (0, None, None, "", "bsd,mit")
    assert found[2] == (3, 2, 0, None, None, "", "", 0.0) and found[3] == (None, 0, 0, None, None, "", "", 0.0)


def test_an_empty_table_has_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
