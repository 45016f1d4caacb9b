"""Scoring documents by the difference of two language models' losses.

One model is counted over the documents of a target domain, the other over the
whole corpus.  Both predict a text byte by byte from the four bytes before, over
the same vocabulary of byte sequences and with the same smoothing; the counts of
the background are scaled to the size of the target, so that neither smooths
more.  A document scores the mean loss of the target model less that of the
background: the lower, the more it resembles the target.

The models are a table with every sequence of the corpus, which grows with it.
Documents are scored in chunks: the distinct sequences of a chunk are joined to
the table once, and the losses found go back to the chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import stored, text_of

CONTEXT = 4
SMOOTHING = 2.0
# Texts are read in pieces of so many bytes, however long they are.
PIECE = 1 << 22
# A chunk of documents ends after so many bytes.
CHUNK = 1 << 23
# Sequences that predict a byte, from long to short, by their length; all bytes but the last are the context.
LENGTHS = (5, 3, 1)
MODELS = ("target", "background")
SCORES = "doc_id long, n_bytes long, target_loss double, background_loss double, difference double"


def _pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sequence that ends at each byte of padded texts, piece by piece, and the row of the byte; padding is left out."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    for start in range(CONTEXT, len(data), PIECE):
        at = np.arange(start, min(start + PIECE, len(data)))
        row = np.searchsorted(offsets, at, "right") - 1
        sequence = np.zeros(len(at), np.int64)
        for back in range(CONTEXT, -1, -1):
            sequence = (sequence << 8) | data[start - back : start - back + len(at)]
        inside = at - offsets[row] >= CONTEXT
        yield sequence[inside], row[inside]


def _padded(text: str) -> Column:
    return F.concat(F.lit("\n" * CONTEXT), text_of(text))


def _end(length: int) -> Column:
    """The last bytes of a sequence."""
    return F.col("sequence").bitwiseAND((1 << 8 * length) - 1)


@dataclass(frozen=True)
class DomainModels:
    """How often each sequence of five bytes occurs: (sequence, target, background).

    ``scale`` brings the counts of the background to the total of the target.
    """

    counts: DataFrame
    scale: float

    def losses(self, sequences: DataFrame) -> DataFrame:
        """(sequence, target_loss, background_loss) of distinct sequences, in nats, whether they were counted or not."""
        shorter = None
        for length in reversed(LENGTHS):
            # Shorter sequences and contexts occur as often as all that end or begin with them.
            counts = self.counts.groupBy(_end(length).alias("sequence")).agg(*(F.sum(m).alias(m) for m in MODELS))
            contexts = counts.groupBy(F.shiftright("sequence", 8).alias("context")).agg(*(F.sum(m).alias(f"{m}_context") for m in MODELS))
            found = sequences.select(_end(length).alias("sequence")).distinct().withColumn("context", F.shiftright("sequence", 8))
            # All tables but those of single bytes grow with the corpus, so they are joined in the same way at every size.
            found = found.join(counts.hint("merge"), "sequence", "left").join(contexts.hint("merge"), "context", "left")
            if shorter is None:
                found = found.withColumns({f"{m}_shorter": F.lit(1 / 256) for m in MODELS})
            else:
                found = found.withColumn("end", _end(length - 2)).join(shorter, "end")
            chances = []
            for m, scale in zip(MODELS, (1.0, self.scale)):
                seen, of = (F.coalesce(c, F.lit(0)) * F.lit(scale) for c in (m, f"{m}_context"))
                chances.append((seen + SMOOTHING * F.col(f"{m}_shorter")) / (of + SMOOTHING))
            shorter = found.select(F.col("sequence").alias("end"), *(c.alias(f"{m}_shorter") for m, c in zip(MODELS, chances)))
            shorter = F.broadcast(shorter) if length == 1 else shorter.hint("merge")
        return shorter.select(F.col("end").alias("sequence"), *((-F.ln(f"{m}_shorter")).alias(f"{m}_loss") for m in MODELS))


def train_models(docs: DataFrame, text: str = "text", target: str = "target") -> DomainModels:
    """Counts all of ``docs``; the column ``target`` marks the documents of the target domain."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.column("target").to_numpy(zero_copy_only=False).astype(np.int64)
            for sequence, row in _pieces(batch.column("text")):
                found, n = np.unique(sequence << 1 | chosen[row], return_counts=True)
                yield pa.RecordBatch.from_pydict({"sequence": found >> 1, "target": n * (found & 1), "background": n})

    rows = docs.select(F.coalesce(target, F.lit(False)).alias("target"), _padded(text).alias("text"))
    counted = rows.mapInArrow(count, "sequence long, target long, background long")
    counts = stored(counted.groupBy("sequence").agg(*(F.sum(m).alias(m) for m in MODELS)), "sequence-counts")
    totals = counts.agg(*(F.sum(m).alias(m) for m in MODELS)).first()
    return DomainModels(counts, totals.target / totals.background if totals.background else 1.0)


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) -> (chunk, doc_id, text)"""
    first, done = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        if batch.num_rows:
            ends = done + np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
            done = int(ends[-1])
            yield pa.RecordBatch.from_pydict({"chunk": first + ends // CHUNK, "doc_id": batch.column("doc_id"), "text": batch.column("text")})


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(chunk, text) -> the sequences of each chunk: (chunk, sequence)"""
    for batch in batches:
        chunk = batch.column("chunk").to_numpy()
        cuts = [*np.flatnonzero(np.diff(chunk, prepend=-1)).tolist(), len(chunk)]
        for low, high in zip(cuts, cuts[1:]):
            parts = [np.unique(sequence) for sequence, _ in _pieces(batch.column("text").slice(low, high - low))]
            found = np.unique(np.concatenate([np.zeros(0, np.int64), *parts]))
            yield pa.RecordBatch.from_pydict({"chunk": np.full(len(found), chunk[low]), "sequence": found})


def _scored(docs: pa.Table, losses: pa.Table) -> pa.Table:
    """Scores the documents of a chunk by the losses of its sequences."""
    losses = losses.sort_by("sequence")
    known = losses.column("sequence").to_numpy()
    values = [losses.column(f"{m}_loss").to_numpy() for m in MODELS]
    total, n = np.zeros((2, docs.num_rows)), np.zeros(docs.num_rows, np.int64)
    for sequence, row in _pieces(docs.column("text").cast(pa.large_binary()).combine_chunks()):
        at = np.searchsorted(known, sequence)
        n += np.bincount(row, minlength=docs.num_rows)
        for i, value in enumerate(values):
            total[i] += np.bincount(row, value[at], minlength=docs.num_rows)
    mean = total / np.maximum(n, 1)
    return pa.table(
        {"doc_id": docs.column("doc_id"), "n_bytes": n, "target_loss": mean[0], "background_loss": mean[1], "difference": mean[0] - mean[1]}
    )


def score_documents(docs: DataFrame, models: DomainModels, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, target_loss, background_loss, difference), losses a byte; all 0 for an empty or NULL text."""
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), _padded(text).alias("text"))
    chunks = stored(rows.mapInArrow(_chunked, "chunk long, doc_id long, text string"), "text-chunks")
    asked = stored(chunks.select("chunk", "text").mapInArrow(_asked, "chunk long, sequence long"), "chunk-sequences")
    losses = asked.join(models.losses(asked).hint("merge"), "sequence").select("chunk", "sequence", *(f"{m}_loss" for m in MODELS))
    return chunks.groupBy("chunk").cogroup(losses.groupBy("chunk")).applyInArrow(_scored, SCORES)
