"""Removing long passages that an earlier document has, by super-k-mers.

Every run of 50 words is a window.  Its minimiser is the smallest hash of the
eight-word grams in it, and neighbouring windows mostly share theirs, so they
travel as one packed string of words to the bucket of that minimiser.  Equal
windows have equal minimisers and meet there, where sorting brings them
together.  Strings whose minimiser only one document has stay at home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.arrays import BASES, flat, run_hashes, run_minima, small, whole_groups
from marketlake.llm.text import bind, stored, text_of, words

WINDOW = 50
GRAM = 8
# A minimiser with more strings than this is dealt out over several buckets.
BUCKET_STRINGS = 4096


def _hashes(all_words: Column) -> Column:
    return F.transform(all_words, lambda w: F.xxhash64(w))


def _stretches(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch starts, and how long it is, given which elements begin one."""
    starts = np.flatnonzero(first)
    return starts, np.diff(np.append(starts, len(first)))


def _super_kmers(window: int, gram: int):
    """(doc_id, version, hashes) -> (minimiser, doc_id, version, start, n): n windows from word ``start`` on share the minimiser."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            values, edges = flat(batch.column("hashes"))
            if len(values) < window:
                continue
            smallest = run_minima(run_hashes(values, gram), window - gram + 1)
            row = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            at = np.flatnonzero(row[: len(smallest)] == row[window - 1 :])
            if not len(at):
                continue
            key, owner = smallest[at], row[at]
            begins = np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))
            first, n = _stretches(begins)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict(
                {
                    "minimiser": key[first].view(np.int64),
                    "doc_id": ids[owner[first]],
                    "version": batch.column("version").to_numpy()[owner[first]],
                    "start": (at[first] - edges[owner[first]]).astype(np.int32),
                    "n": n.astype(np.int32),
                }
            )

    return run


FOUND = "doc_id long, version long, start int, n int, a long, b long"


def _sorted_windows(window: int):
    """Sorts the windows of each bucket.

    Gives stretches of windows that a smaller document has too (a and b NULL),
    and, for minimisers dealt out over several buckets, every other window with
    its two hashes, as another bucket may hold it for a smaller document.
    """

    def compare(bucket: pa.Table) -> pa.RecordBatch | None:
        values, edges = flat(bucket.column("hashes"))
        if len(values) < window:
            return None
        row = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        a, b = (run_hashes(values, window, base) for base in BASES)
        at = np.flatnonzero(row[: len(a)] == row[window - 1 :])
        a, b, owner = a[at], b[at], row[at]
        doc, version = (bucket.column(c).to_numpy()[owner] for c in ("doc_id", "version"))
        start = at - edges[owner] + bucket.column("start").to_numpy()[owner]
        order = np.lexsort((doc, b, a))
        sa, sb = a[order], b[order]
        first, n = _stretches(np.append(True, (sa[1:] != sa[:-1]) | (sb[1:] != sb[:-1])))
        later = np.empty(len(at), bool)
        later[order] = doc[order] > np.repeat(doc[order[first]], n)
        hit = np.flatnonzero(later)
        begins = np.append(True, (np.diff(hit) != 1) | (np.diff(owner[hit]) != 0))[: len(hit)]
        first, n = _stretches(begins)
        rest = np.flatnonzero(~later & bucket.column("dealt").to_numpy()[owner])
        none = pa.nulls(len(first), pa.int64())
        ends = hit[first]
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": np.concatenate([doc[ends], doc[rest]]),
                "version": np.concatenate([version[ends], version[rest]]),
                "start": np.concatenate([start[ends], start[rest]]).astype(np.int32),
                "n": np.concatenate([n, np.ones(len(rest))]).astype(np.int32),
                "a": pa.concat_arrays([none, pa.array(a[rest].view(np.int64))]),
                "b": pa.concat_arrays([none, pa.array(b[rest].view(np.int64))]),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in whole_groups(batches, "minimiser", "salt"):
            found = compare(buckets)
            if found is not None:
                yield found

    return run


def _versions(docs: DataFrame, key: str, text: str) -> DataFrame:
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), text_of(text).alias("text"))
    return texts.withColumn("version", F.xxhash64("text"))


def repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, bucket: int = BUCKET_STRINGS
) -> DataFrame:
    """Windows that start in a document with a smaller id, too: (doc_id, version, spans of start and n windows).

    ``version`` is a hash of the text, which tells rows with the same id apart.
    """
    texts = _versions(docs, key, text)
    gram = min(GRAM, window)
    kmers = stored(
        texts.filter("doc_id IS NOT NULL").select("doc_id", "version", _hashes(words(F.col("text"))).alias("hashes")).mapInArrow(
            _super_kmers(window, gram), "minimiser long, doc_id long, version long, start int, n int"
        ),
        "super-k-mers",
    )
    # Written, so that the join below can split the rows of a very common minimiser.
    shared = stored(
        kmers.groupBy("minimiser")
        .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count(F.lit(1)).alias("strings"))
        .filter("least < most")
        .select("minimiser", F.ceil(F.col("strings") / bucket).cast("int").alias("buckets")),
        "shared-minimisers",
    )
    travelling = (
        # A set, as rows can be repeated.
        kmers.join(shared, "minimiser").groupBy("doc_id", "version").agg(F.collect_set(F.struct("minimiser", "buckets", "start", "n")).alias("kmers"))
    )

    def packed(all_words: Column) -> Column:
        def string(k: Column) -> Column:
            part = F.array_join(F.slice(all_words, k["start"] + 1, k["n"] + (window - 1)), " ")
            return F.struct(k["minimiser"].alias("minimiser"), k["buckets"].alias("buckets"), k["start"].alias("start"), part.alias("packed"))

        return F.transform("kmers", string)

    strings = texts.join(travelling, ["doc_id", "version"]).select("doc_id", "version", F.inline(bind(words(F.col("text")), packed)))
    met = (
        strings.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.col("buckets")))
        .repartition("minimiser", "salt")
        .sortWithinPartitions("minimiser", "salt")
        .select(
            "minimiser", "salt", "doc_id", "version", "start", (F.col("buckets") > 1).alias("dealt"), _hashes(F.split("packed", " ")).alias("hashes")
        )
        .mapInArrow(_sorted_windows(window), FOUND)
    )
    met = stored(met, "repeated-windows")
    across = met.filter("a IS NOT NULL").withColumn("least", F.min("doc_id").over(Window.partitionBy("a", "b"))).filter("doc_id > least")
    found = met.filter("a IS NULL").select("doc_id", "version", "start", "n").unionByName(across.select("doc_id", "version", "start", "n"))
    return found.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "n")).alias("spans"))


def drop_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, bucket: int = BUCKET_STRINGS
) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): every text without the words of passages that a smaller document has.

    Windows are judged on the texts as they come in, and ``kept`` joins the
    other words by single spaces.  A text shorter than a window keeps all its
    words, and so does a document without an id; a NULL text has none.
    Passages repeated only within one document stay, and so do those that only
    rows with the same id share.
    """
    spans = repeated_passages(docs, key, text, window, bucket)
    texts = _versions(docs, key, text)

    def kept(all_words: Column) -> Column:
        covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["n"] + (window - 2))))
        left = F.array_except(F.sequence(F.lit(0), F.size(all_words) - 1), covered)
        return F.transform(left, lambda i: F.get(all_words, i))

    # Texts are shorter to send than their words, so they are split after the join.
    cut = texts.join(spans, ["doc_id", "version"], "left").withColumn("words", words(F.col("text"))).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.when(F.col("spans").isNull(), F.col("words")).otherwise(bind(F.col("words"), kept)).alias("left"),
    )
    return cut.select(
        "doc_id", "n_words", (F.col("n_words") - F.size("left")).alias("n_removed"), F.array_join("left", " ").alias("kept")
    )
