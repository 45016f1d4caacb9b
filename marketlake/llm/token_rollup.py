"""Token totals by source, language and tokenizer version, kept up to date by changes.

Every batch of changes adds signed rows: an inserted document counts plus, a
deleted one minus, and a revised one both, its old count and its new one.  The
totals are the sums of all batches, so a batch costs what its own documents
cost, not what the corpus does.

A batch is written to a folder of its own attempt and then entered in the
commit log.  Only entered attempts count, one for each batch, so a batch that
is sent again, or again after a failure, changes nothing.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.text import text_of

# How the vocabulary's own tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "version"]
CHANGE = "doc_id long, source string, lang string, version string, docs long, tokens long"
TOTAL = "source string, lang string, version string, docs long, tokens long"
COMMIT = "batch long, attempt string"


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level vocabulary file (one token and its rank a line) under a version name."""

    version: str
    ranks: bytes

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        with open(path, "rb") as file:
            return cls(os.path.basename(path).rsplit(".", 1)[0], file.read())

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.ranks.splitlines())}
        return tiktoken.Encoding(self.version, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """(doc_id, source, lang, version, docs, tokens) of documents with doc_id, text, source and lang; NULL text has none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = Tokenizer(tokenizer.version, tokenizer.ranks).encoding.encode_ordinary
        for batch in batches:
            tokens = [len(encode(t)) for t in batch.pop("text")]
            yield batch.assign(version=tokenizer.version, docs=1, tokens=tokens)

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", text_of("text").alias("text"))
    return chosen.mapInPandas(count, CHANGE)


class TokenRollup:
    """The totals under one folder of shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._write(spark.createDataFrame([], COMMIT), "commits")

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.mode("append").parquet(f"{self.root}/{folder}")

    def _attempts(self, before: int | None = None) -> dict[int, str]:
        """The attempt that counts for each batch."""
        log = self.spark.read.schema(COMMIT).parquet(f"{self.root}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return {r.batch: r.attempt for r in log.collect() if before is None or r.batch < before}

    def _read(self, kind: str, schema: str, attempts: dict[int, str]) -> DataFrame:
        if not attempts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{kind}/{a}" for a in attempts.values()))

    def commit(self, batch: int, changes: DataFrame, tokenizer: Tokenizer) -> bool:
        """Applies a batch of changes once; False if it had been applied before.

        ``changes`` has doc_id, text, source, lang and ``deleted``.  A document
        that is known is revised, or removed if ``deleted``; deleting an unknown
        one changes nothing.  Batches apply in the order of their numbers; one
        that comes after a later batch is refused, as that one did not know of
        its documents.  A document changes once a batch.
        """
        entered = self._attempts()
        if batch in entered:
            return False
        if entered and max(entered) > batch:
            raise ValueError(f"batch {batch} comes too late: batch {max(entered)} has been applied")
        attempt = uuid.uuid4().hex
        known = self._read("changes", CHANGE, self._attempts(before=batch))
        old = (
            known.join(changes.select(F.col("doc_id").cast("long").alias("doc_id")).distinct(), "doc_id", "left_semi")
            .groupBy("doc_id", *GROUP)
            .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
            .filter("docs != 0 OR tokens != 0")
        )
        new = count_tokens(changes.filter(~F.coalesce("deleted", F.lit(False))), tokenizer)
        signed = old.withColumns({"docs": -F.col("docs"), "tokens": -F.col("tokens")}).unionByName(new)
        self._write(signed, f"changes/{attempt}")
        written = self.spark.read.schema(CHANGE).parquet(f"{self.root}/changes/{attempt}")
        self._write(written.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")), f"totals/{attempt}")
        self._write(self.spark.createDataFrame([(batch, attempt)], COMMIT).coalesce(1), "commits")
        return True

    def totals(self) -> DataFrame:
        """(source, lang, version, docs, tokens) after all batches; groups without documents are left out."""
        sums = self._read("totals", TOTAL, self._attempts()).groupBy(*GROUP)
        return sums.agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).filter("docs != 0 OR tokens != 0")
