"""Aligning the tokens that two tokenizers make of the same text.

Each tokenizer cuts the bytes of a text into tokens, which is a sparse matrix of
tokens by bytes.  The product of one matrix with the other's transpose has an
entry wherever two tokens share a byte: these are the overlap links.  Places
where tokens of both end cut a text into groups; in the same way, the matrices
of groups by tokens give the links between all tokens of a group.

Matrices are kept row by row, and products are formed row by row, too, after
Gustavson: a row of the product gathers those rows of the second matrix that the
entries of the first one's row name.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketlake.llm.text import stored, text_of
from marketlake.llm.token_rollup import SPLIT

# So many bytes of text are encoded at once, unless one text is longer.
BATCH = 1 << 20
# A chunk of documents ends after so many bytes.
CHUNK = 1 << 23
# Products are formed in blocks of about so many terms.
TERMS = 1 << 20
SPACE = "▁"


@dataclass(frozen=True)
class Matrix:
    """A sparse matrix: row i has ``values`` in ``columns`` from edges[i] up to edges[i + 1]."""

    edges: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def products(a: Matrix, b: Matrix, terms: int = TERMS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The entries (rows, columns, values) of a times b in order, block by block."""
    sizes = np.diff(b.edges)[a.columns]
    done = np.concatenate([[0], np.cumsum(sizes)])[a.edges]
    low, last = 0, len(a.edges) - 1
    while low < last:
        high = max(low + 1, int(np.searchsorted(done, done[low] + terms, "right")) - 1)
        part = slice(a.edges[low], a.edges[high])
        n = sizes[part]
        row = np.repeat(np.repeat(np.arange(low, high), np.diff(a.edges[low : high + 1])), n)
        at = np.repeat(b.edges[a.columns[part]] + n - np.cumsum(n), n) + np.arange(n.sum())
        column, value = b.columns[at], np.repeat(a.values[part], n) * b.values[at]
        cell = row << 32 | column
        if np.any(cell[1:] < cell[:-1]):
            order = np.argsort(cell, kind="stable")
            cell, value = cell[order], value[order]
        first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])[: len(cell)])
        if len(first):
            yield cell[first] >> 32, cell[first] & 0xFFFFFFFF, np.add.reduceat(value, first)
        low = high


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Links (token of a, token of b, shared bytes) of two ways to cut the same bytes, given where tokens end."""
    n = int(ends_a[-1]) if len(ends_a) else 0
    each, one = np.arange(n + 1), np.ones(n, np.int64)
    tokens_by_bytes = Matrix(np.append(0, ends_a), each[:n], one)
    bytes_by_tokens = Matrix(each, np.repeat(np.arange(len(ends_b)), np.diff(ends_b, prepend=0)), one)
    return products(tokens_by_bytes, bytes_by_tokens)


def shared_groups(group_a: np.ndarray, ids_a: np.ndarray, group_b: np.ndarray, ids_b: np.ndarray, groups: int) -> Iterator[tuple]:
    """Links (group, id of a, id of b, times) between all tokens of a group; equal ids of a group are one entry with their number."""
    found_a, times_a = np.unique(group_a << 32 | ids_a, return_counts=True)
    found_b, times_b = np.unique(group_b << 32 | ids_b, return_counts=True)
    by_group = Matrix(np.arange(len(found_a) + 1), found_a >> 32, times_a)
    of_group = Matrix(np.searchsorted(found_b >> 32, np.arange(groups + 1)), found_b & 0xFFFFFFFF, times_b)
    for row, column, times in products(by_group, of_group):
        yield found_a[row] >> 32, found_a[row] & 0xFFFFFFFF, column, times


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it is printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class ByteLevel:
    """A byte-level tokenizer from the bytes of its JSON file.  Special tokens in a text are ordinary text.

    Its ids follow the order in which bytes were merged, so they serve as ranks.
    """

    file: bytes

    @cached_property
    def pieces(self) -> list[bytes]:
        letters, ids = byte_letters(), json.loads(self.file)["model"]["vocab"]
        found = [b""] * (max(ids.values()) + 1)
        for piece, i in ids.items():
            found[i] = bytes(letters[c] for c in piece)
        return found

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks={p: i for i, p in enumerate(self.pieces) if p}, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(f" {t}") for t in texts]


@dataclass(frozen=True)
class Pieces:
    """A sentence-piece tokenizer, which puts a space before the text itself, from the bytes of its model file."""

    file: bytes

    @cached_property
    def tokenizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.file)

    @cached_property
    def pieces(self) -> list[bytes]:
        model = self.tokenizer
        every = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in every]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.tokenizer.encode(texts, num_threads=1)


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


ALIGNED = "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups string, pairs array<long>, times array<int>"


def _suffixed(n: int) -> np.ndarray:
    """The texts of all ids, followed by each of the three separators."""
    return np.array([[f"{i}{mark}" for i in range(n)] for mark in ",|;"], object)


def _ordered(ids_a, ids_b, group_a, group_b, names_a, names_b) -> tuple[np.ndarray, np.ndarray]:
    """Ids with their separators, group by group, a's before b's; and where each token of b stands."""
    before_a = np.searchsorted(group_b, group_a)
    before_b = np.searchsorted(group_a, group_b, "right")
    place_a, place_b = np.arange(len(ids_a)) + before_a, np.arange(len(ids_b)) + before_b
    out = np.empty(len(ids_a) + len(ids_b), object)
    out[place_a] = names_a[np.append(group_a[1:] != group_a[:-1], True).astype(int)[: len(ids_a)], ids_a]
    out[place_b] = names_b[np.append(group_b[1:] != group_b[:-1], True).astype(int)[: len(ids_b)] * 2, ids_b]
    return out, place_b


def _slices(lengths: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    ends, low = np.cumsum(lengths), 0
    while low < len(ends):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + limit, "right")))
        yield low, high
        low = high


def align_tokens(docs: DataFrame, a: ByteLevel, b: Pieces, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with both tokenizers' tokens of a space and its text, aligned.

    ``groups`` lists the ids of each group, as in ``a1,a2|b1;a3|b2,b3``.
    ``n_links`` counts the overlap links and ``n_group_links`` the links within
    groups.  ``pairs`` holds the distinct pairs of linked ids, that of ``a`` in
    the upper 32 bits, and ``times`` how many links hold each.  Documents of a
    ``chunk`` follow one another.  A text that is NULL or empty, or that a
    tokenizer does not keep byte for byte, has no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_chunk, done = TaskContext.get().partitionId() << 32, 0
        models = ByteLevel(a.file), Pieces(b.file)
        lengths = [np.array([len(p) for p in m.pieces]) for m in models]
        names = [_suffixed(len(m.pieces)) for m in models]
        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).to_numpy()
            for low, high in _slices(sizes, BATCH):
                part = batch.slice(low, high - low)
                texts = part.column("text").to_pylist()
                tokens = [m.encode(texts) for m in models]
                for i, text_ in enumerate(texts):
                    whole = f" {text_}".encode()
                    if not text_ or any(b"".join([m.pieces[t] for t in found[i]]) != whole for m, found in zip(models, tokens)):
                        tokens[0][i] = tokens[1][i] = []
                counts = [np.array([len(t) for t in found]) for found in tokens]
                ids_a, ids_b = (np.fromiter((t for doc in found for t in doc), np.int64) for found in tokens)
                # Tokens of both end where a document does, so all documents can stand in one line.
                ends_a, ends_b = np.cumsum(lengths[0][ids_a]), np.cumsum(lengths[1][ids_b])
                common = np.intersect1d(ends_a, ends_b, assume_unique=True)
                group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
                doc_a = np.repeat(np.arange(len(texts)), counts[0])
                doc_of_group = np.zeros(len(common), np.int64)
                doc_of_group[group_a] = doc_a

                linked = [(doc_a[r], ids_a[r] << 32 | ids_b[c]) for r, c, _ in overlaps(ends_a, ends_b)]
                doc, pair = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*linked) if linked else ((), ())))
                order = np.lexsort((pair, doc))
                doc, pair = doc[order], pair[order]
                first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (pair[1:] != pair[:-1]))[: len(doc)])
                edges = np.searchsorted(doc[first], np.arange(len(texts) + 1)).astype(np.int32)
                within = np.zeros(len(texts), np.int64)
                for group, _, _, times in shared_groups(group_a, ids_a, group_b, ids_b, len(common)):
                    np.add.at(within, doc_of_group[group], times)

                out, _ = _ordered(ids_a, ids_b, group_a, group_b, *names)
                cuts = np.append(0, np.cumsum(counts[0] + counts[1]))
                strings = ["".join(out[x:y].tolist())[:-1] for x, y in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_pydict(
                    {
                        "chunk": np.full(len(texts), first_chunk + done // CHUNK),
                        "doc_id": part.column("doc_id"),
                        "n_a": counts[0].astype(np.int64),
                        "n_b": counts[1].astype(np.int64),
                        "n_groups": np.bincount(doc_of_group, minlength=len(texts)).astype(np.int64),
                        "n_links": np.bincount(doc, minlength=len(texts)).astype(np.int64),
                        "n_group_links": within,
                        "groups": strings,
                        "pairs": pa.ListArray.from_arrays(edges, pair[first]),
                        "times": pa.ListArray.from_arrays(edges, np.diff(np.append(first, len(doc))).astype(np.int32)),
                    }
                )
                done += int(sizes[low:high].sum())

    return docs.select(F.col(key).cast("long").alias("doc_id"), text_of(text).alias("text")).mapInArrow(run, ALIGNED)


def _by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(chunk, pairs, times) -> the distinct pairs of each chunk and their links: (chunk, pair, n)"""
    for batch in batches:
        chunk = batch.column("chunk").to_numpy()
        cuts = [*np.flatnonzero(np.diff(chunk, prepend=-1)).tolist(), len(chunk)]
        for low, high in zip(cuts, cuts[1:]):
            part = batch.slice(low, high - low)
            pair, where = np.unique(part.column("pairs").flatten().to_numpy(), return_inverse=True)
            n = np.bincount(where, part.column("times").flatten().to_numpy(), minlength=len(pair)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"chunk": np.full(len(pair), chunk[low]), "pair": pair, "n": n})


def _summed(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Adds up what the links of each document count in the whole corpus."""
    counts = counts.sort_by("pair")
    pairs, times = (docs.column(c).combine_chunks() for c in ("pairs", "times"))
    row = np.repeat(np.arange(len(pairs)), pairs.value_lengths().to_numpy())
    at = np.searchsorted(counts.column("pair").to_numpy(), pairs.flatten().to_numpy())
    n = times.flatten().to_numpy().astype(np.int64)
    total, best = np.zeros((2, len(pairs)), np.int64)
    np.add.at(total, row, n * counts.column("n").to_numpy()[at])
    np.add.at(best, row, n * counts.column("best").to_numpy(zero_copy_only=False)[at])
    names = [c for c in docs.column_names if c not in ("chunk", "pairs", "times")]
    return docs.select(names).append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, n, best): how many links of the corpus hold a pair of ids, and whether no other id of ``a`` is linked with ``b`` more often."""
    return _counted(aligned.select("chunk", "pairs", "times").mapInArrow(_by_chunk, "chunk long, pair long, n long")).select(
        F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "n", "best"
    )


def _counted(by_chunk: DataFrame) -> DataFrame:
    counts = stored(by_chunk.groupBy("pair").agg(F.sum("n").alias("n")), "link-counts").withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    # At most one row for each id of the second tokenizer's vocabulary.
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Adds to written rows of ``align_tokens`` what their links count in the whole corpus.

    ``count_sum`` adds up the number of links that hold the pair of ids, over
    all links of a document; ``n_best`` counts its links whose number is the
    highest of their id in the second vocabulary.  ``pairs`` and ``times`` go.
    """
    pairs = aligned.select("chunk", "pairs", "times").mapInArrow(_by_chunk, "chunk long, pair long, n long")
    pairs = stored(pairs, "chunk-links")
    # Pairs grow with the corpus, so they are joined in the same way at every size.
    counts = pairs.select("chunk", "pair").join(_counted(pairs).hint("merge"), "pair").select("chunk", "pair", "n", "best")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name not in ("chunk", "pairs", "times"))
    return aligned.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(_summed, f"{kept}, n_best long, count_sum long")
