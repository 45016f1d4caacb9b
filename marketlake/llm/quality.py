"""A quality classifier learned from trusted documents and unlabelled text.

Only good documents are known; the rest of the corpus is a mixture of good and
bad in unknown parts.  The classifier minimises the non-negative unbiased risk:
unlabelled text counts as bad, less what the share of good text in it must have
added, and where that difference turns negative the model has overfitted and is
moved back.  The share itself, the class prior, is estimated from the data.

Every fitting step reads the features of the whole corpus and returns a small
table of sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import bind, stored, text_of, words

STEPS = 12
RIDGE = 1e-3
# Standardised features beyond this many deviations count as that many.
FAR = 4.0


def features(text: Column) -> Column:
    """What a text looks like, whatever it is about: an array of numbers, zeros for an empty text."""

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def of_words(w: Column) -> Column:
        n, chars = F.size(w), F.char_length(text)
        again = F.size(F.filter(w, lambda x, i: (i > 0) & (x == F.get(w, i - 1))))
        return F.array(
            share(count(r"[^\p{L}\p{N}\s]"), chars),
            share(count(r"[^\p{L}\p{N}\s.,;:'\"?()-]"), chars),
            share(count(r"\p{Lu}"), chars),
            share(count(r"\p{N}"), chars),
            share(chars, n),
            share(again, n),
            share(F.size(F.array_distinct(w)), n),
            F.log1p(n.cast("double")),
        )

    return bind(words(text), of_words)


@dataclass(frozen=True)
class QualityModel:
    means: tuple[float, ...]
    scales: tuple[float, ...]
    weights: tuple[float, ...]
    prior: float

    def score(self, text: Column) -> Column:
        """How likely (0 to 1) a text is good; NULL reads as an empty text."""
        k = len(self.means)

        def logistic(f: Column) -> Column:
            total = F.lit(self.weights[0])
            for i, (mean, scale) in enumerate(zip(self.means, self.scales)):
                z = F.greatest(F.lit(-FAR), F.least(F.lit(FAR), (F.get(f, F.lit(i)) - mean) / scale))
                total = total + z * self.weights[1 + i] + z * z * self.weights[1 + k + i]
            return 1.0 / (1.0 + F.exp(-total))

        return bind(features(text_of(text)), logistic)


def _inputs(batch: pd.DataFrame, means: np.ndarray, scales: np.ndarray) -> np.ndarray:
    z = np.clip((np.stack(batch["f"].to_numpy()) - means) / scales, -FAR, FAR)
    return np.hstack([np.ones((len(z), 1)), z, z * z])


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, x)


def _sums(rows: DataFrame, of_batch) -> np.ndarray:
    """The sum over all rows of the vector that ``of_batch`` makes of a batch."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((of_batch(b) for b in batches if len(b)), 0.0)
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"slot": np.arange(len(total)), "value": total})

    parts = rows.mapInPandas(partial, "slot long, value double")
    return np.array([r.value for r in sorted(parts.groupBy("slot").agg(F.sum("value").alias("value")).collect())])


def _fit(rows: DataFrame, means: np.ndarray, scales: np.ndarray, prior: float, n: int, trusted: int) -> np.ndarray:
    """Weights of least non-negative risk, by Newton steps."""
    k = 1 + 2 * len(means)
    weights = np.zeros(k)
    for _ in range(STEPS):

        def of_batch(batch: pd.DataFrame, weights=weights) -> np.ndarray:
            x, good = _inputs(batch, means, scales), batch["trusted"].to_numpy()
            f = x @ weights
            p = 1.0 / (1.0 + np.exp(-f))
            curve = (x * (p * (1 - p))[:, None]).T @ x
            return np.concatenate(
                [[_softplus(f).sum(), _softplus(f[good]).sum()], x.T @ p, x[good].T @ p[good], x[good].sum(axis=0), curve.ravel()]
            )

        total = _sums(rows, of_batch)
        risk, risk_good = total[0] / n, total[1] / trusted
        pull, pull_good, mean_good = (total[2 + i * k : 2 + (i + 1) * k] for i in range(3))
        as_bad = pull / n - prior * pull_good / trusted
        if risk - prior * risk_good < 0:
            weights = weights + 0.1 * as_bad
            continue
        slope = as_bad + prior * (pull_good - mean_good) / trusted + RIDGE * weights
        step = np.linalg.solve(total[2 + 3 * k :].reshape(k, k) / n + RIDGE * np.eye(k), slope)
        weights = weights - step * min(1.0, 5.0 / max(np.linalg.norm(step), 1e-12))
        if np.linalg.norm(step) < 1e-4:
            break
    return weights


def _estimate_prior(rows: DataFrame, means: np.ndarray, scales: np.ndarray, weights: np.ndarray, n: int, trusted: int) -> float:
    """The share of good text in the corpus.

    Above any score, the corpus holds at least that share of what the trusted
    documents hold; where bad text has run out, it holds just that.  Each ratio
    gets two standard errors on top, or the least of many would be too small.
    """
    edges = np.linspace(-12.0, 12.0, 481)

    def of_batch(batch: pd.DataFrame) -> np.ndarray:
        f = np.clip(_inputs(batch, means, scales) @ weights, -11.99, 11.99)
        good = batch["trusted"].to_numpy()
        return np.concatenate([np.histogram(f, edges)[0], np.histogram(f[good], edges)[0]]).astype(float)

    both = _sums(rows, of_batch).reshape(2, -1)
    above = both[:, ::-1].cumsum(axis=1) / np.array([[n], [trusted]])
    corpus, known = above[:, above[1] >= 0.3]
    highest = corpus / known * (1 + 2 * np.sqrt((1 - known) / (known * trusted)))
    return float(np.clip(highest.min(), 0.01, 0.99))


def fit_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> QualityModel:
    """Learns from ``docs``, all unlabelled, and ``trusted``, the keys of known good ones.

    Without any trusted document there is nothing to learn, and every text
    scores 0.5.
    """
    known = trusted.select(F.col(key).alias("doc_id"), F.lit(True).alias("trusted")).distinct()
    rows = stored(
        docs.select(F.col(key).alias("doc_id"), features(text_of(text)).alias("f"))
        .join(known, "doc_id", "left")
        .select("f", F.coalesce("trusted", F.lit(False)).alias("trusted")),
        "quality-features",
    )

    def moments(batch: pd.DataFrame) -> np.ndarray:
        f = np.stack(batch["f"].to_numpy())
        return np.concatenate([[len(f), batch["trusted"].sum()], f.sum(axis=0), (f * f).sum(axis=0)])

    total = _sums(rows, moments)
    if len(total) == 0 or total[1] == 0:
        return QualityModel((), (), (0.0,), 0.5)
    n, good = int(total[0]), int(total[1])
    means, squares = total[2:].reshape(2, -1) / n
    scales = np.sqrt(np.maximum(squares - means**2, 0.0))
    scales[scales < 1e-9] = 1.0
    first = _fit(rows, means, scales, 0.5, n, good)
    prior = _estimate_prior(rows, means, scales, first, n, good)
    weights = _fit(rows, means, scales, prior, n, good)
    return QualityModel(tuple(map(float, means)), tuple(map(float, scales)), tuple(map(float, weights)), prior)
