"""Quality classifier: logistic regression on hashed word n-grams.

Features are single tokens and pairs of neighbours, hashed into a fixed number of buckets and
counted as a share of the text. A token that repeats its neighbour gives one feature whatever the
token is, so that stuttering text is recognised by its form. The model is trained with
follow-the-regularised-leader updates, which keep most weights at exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aerocast.llm.hashing import Tokens, mixed, tokens

BUCKETS = 1 << 18
_BIAS, _REPEAT = 0, 1
#: A model is fitted on about this many rows of each class at most.
PER_CLASS = 8_000
FIT_TASKS = 4
#: Small samples are passed over until so many updates are made.
LEAST_UPDATES = 10_000


def buckets(t: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of each token and of each pair of neighbours in a text."""
    h = t.hashes()
    near = t.text[1:] == t.text[:-1]
    pair = mixed(h[:-1] * np.uint64(3) + h[1:]) % np.uint64(BUCKETS - 2) + np.uint64(2)
    pair[h[1:] == h[:-1]] = _REPEAT
    single = h % np.uint64(BUCKETS - 2) + np.uint64(2)
    return np.concatenate([t.text, t.text[1:][near]]), np.concatenate([single, pair[near]]).astype(np.int64)


@dataclass(frozen=True)
class Ftrl:
    """Settings of the updates: learning rate, its smoothing, and the two penalties."""

    rate: float = 1.0
    smooth: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        w = (np.sign(z) * self.l1 - z) / ((self.smooth + np.sqrt(n)) / self.rate + self.l2)
        return np.where(np.abs(z) <= self.l1, 0.0, w)

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, float]]) -> np.ndarray:
        """Weights after passes over rows of (distinct buckets, values, label 0 or 1)."""
        z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
        for _ in range(-(-LEAST_UPDATES // len(rows)) if rows else 0):
            for at, x, y in rows:
                w = self.weights(z[at], n[at])
                g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
                step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / self.rate
                z[at] += g - step * w
                n[at] += g * g
        return self.weights(z, n)


def _example_rows(texts: pa.Array, labels: list[int]) -> list[tuple[np.ndarray, np.ndarray, float]]:
    rows = []
    for i, y in enumerate(labels):
        found = [buckets(t)[1] for t in tokens(texts.slice(i, 1))]
        at, count = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
        x = count / max(1, count.sum())
        rows.append((np.append(at, _BIAS), np.append(x, 1.0), float(y)))
    return rows


def fit(examples: DataFrame, text: str = "text", label: str = "quality", settings: Ftrl = Ftrl()) -> np.ndarray:
    """Weights learnt from a bounded set of rows labelled 0 or 1.

    Each of a few tasks fits its share of the rows; the result is the mean of their weights.
    Without any row all weights are zero, and every text scores 0.5.
    """
    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for b in batches:
            rows += _example_rows(b.column(0), b.column(1).to_pylist())
        if rows:
            order = np.random.default_rng(0).permutation(len(rows))
            w = settings.fit([rows[i] for i in order]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([len(rows)]), pa.array([w.tobytes()])], ["n", "w"])

    picked = examples.select(F.col(text), F.col(label).cast("int")).repartition(FIT_TASKS)
    parts = picked.mapInArrow(fitted, "n long, w binary").collect()
    if not parts:
        return np.zeros(BUCKETS, np.float32)
    return np.average([np.frombuffer(p.w, np.float32) for p in parts], axis=0, weights=[p.n for p in parts]).astype(np.float32)


def with_score(docs: DataFrame, weights: np.ndarray, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1, from each whole text.

    Null and empty texts get the probability that the bias alone gives. A column named like
    ``score`` is replaced; all others stay.
    """
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        total, n = np.zeros(len(texts)), np.zeros(len(texts))
        for t in tokens(texts):
            row, at = buckets(t)
            total += np.bincount(row, weights[at], len(texts))
            n += np.bincount(row, minlength=len(texts))
        return pa.array(1 / (1 + np.exp(-(weights[_BIAS] + total / np.maximum(n, 1)))))

    return docs.withColumn(score, scored(F.col(text)))
