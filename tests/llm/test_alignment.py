"""Aligned tokens, compared with a plain-Python reading of the same tokens.  All texts are made up."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlake.llm.token_alignment import ByteLevel, Matrix, Pieces, align_tokens, link_counts, products, read_file, with_link_counts
from marketlake.llm.text import stored

TEXTS = [
    None,
    "",
    " ",
    "Plain words, twice. Plain words, twice.",
    "Plain words, twice. Plain words, twice.",
    "Zażółć gęślą jaźń 漢字かな 🙂🙂🙂 é",
    "a <|endoftext|> b </s> <unk> <0x41>",
    "a ▁ that stands for a space",
    "    indented\n\n\tand   spaced   ",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "\x00 \r\n \x7f",
    "internationalisation 1234567890 " * 900,
]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return ByteLevel(read_file(f"{folder}/byte_bpe_50k.json")), Pieces(read_file(f"{folder}/piece_bpe_32k.model"))


def spans(ids, pieces):
    at, found = 0, []
    for i in ids:
        found.append((i, at, at + len(pieces[i])))
        at = found[-1][2]
    return found


def plain(text, a, b):
    """(tokens of a, tokens of b, groups as text, links as pairs of ids, number of links within groups)"""
    if not text:
        return 0, 0, "", [], 0
    both = [spans(m.encode([text])[0], m.pieces) for m in (a, b)]
    if any(b"".join(m.pieces[i] for i, _, _ in s) != f" {text}".encode() for m, s in zip((a, b), both)):
        return 0, 0, "", [], 0
    cuts = sorted({e for _, _, e in both[0]} & {e for _, _, e in both[1]})
    groups = [[[i for i, s, e in side if low <= s and e <= high] for side in both] for low, high in zip([0, *cuts], cuts)]
    links = [(i, j) for i, s, e in both[0] for j, t, f in both[1] if max(s, t) < min(e, f)] if len(text) < 1000 else None
    named = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
    return len(both[0]), len(both[1]), named, links, sum(len(x) * len(y) for x, y in groups)


def test_alignment_equals_a_plain_reading(spark, tokenizers):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    aligned = stored(align_tokens(docs, *tokenizers), "aligned")
    found = {r.doc_id: r for r in aligned.collect()}
    total, links_of = Counter(), {}
    for i, text in enumerate(TEXTS):
        n_a, n_b, groups, links, within = plain(text, *tokenizers)
        r = found[i]
        assert (r.n_a, r.n_b, r.groups, r.n_group_links) == (n_a, n_b, groups, within), text
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        pairs = Counter({(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(r.pairs, r.times)})
        if links is not None:
            assert pairs == Counter(links)
        assert r.n_links == pairs.total()
        links_of[i] = pairs
        total.update(pairs)
    assert found[3].n_a and not found[7].n_a, "a tokenizer that changes a text has no tokens of it"

    most = Counter()
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    assert {(r.a, r.b): (r.n, r.best) for r in link_counts(aligned).collect()} == {(a, b): (n, n == most[b]) for (a, b), n in total.items()}
    for r in with_link_counts(aligned).collect():
        own = links_of[r.doc_id]
        assert r.count_sum == sum(n * total[p] for p, n in own.items())
        assert r.n_best == sum(n for p, n in own.items() if total[p] == most[p[1]])


def test_byte_level_tokens_are_those_of_the_vocabulary_file(tokenizers):
    reference = Tokenizer.from_buffer(tokenizers[0].file)
    reference.encode_special_tokens = True
    letters = [f"x{chr(c)}x {chr(c)}1{chr(c)}{chr(c)}." for c in (*range(0x3000), *range(0x1F000, 0x1FA00))]
    for texts in ([t for t in TEXTS if t], letters):
        expected = [e.ids for e in reference.encode_batch([f" {t}" for t in texts], add_special_tokens=False)]
        assert tokenizers[0].encode(texts) == expected


def test_no_documents(spark, tokenizers):
    none = stored(align_tokens(spark.createDataFrame([], "doc_id long, text string"), *tokenizers), "aligned")
    assert with_link_counts(none).collect() == []


@pytest.mark.parametrize("terms", [1, 7, 1 << 20])
def test_products_equal_dense_ones(terms):
    rng = np.random.default_rng(1)

    def made(rows, columns):
        dense = rng.integers(0, 4, (rows, columns)) * (rng.random((rows, columns)) < 0.3)
        row, column = np.nonzero(dense)
        return dense, Matrix(np.searchsorted(row, np.arange(rows + 1)), column, dense[row, column])

    (a, sparse_a), (b, sparse_b) = made(9, 12), made(12, 5)
    out = np.zeros((9, 5), int)
    for row, column, value in products(sparse_a, sparse_b, terms):
        out[row, column] += value
    assert (out == a @ b).all()
