"""Toxicity grades: a cumulative-link ordinal regression on sparse text features.

Features are tokens and beginnings of tokens, which catch inflected forms. One weight for each
feature is shared by all thresholds: P(grade > k) = sigmoid(w . x - threshold k), where x counts
the features of the whole text. Weights can't be negative, so clean words never hide a toxic one
however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aerocast.llm.hashing import Tokens, tokens

#: Lengths in bytes of the beginnings of tokens that are features beside the whole tokens.
PREFIXES = (4, 5, 6)
#: A model is fitted on about this many rows of each class at most.
PER_CLASS = 8_000
#: Least log-likelihood ratio (G) of a feature's link with toxic rows; chance gives 20 to about 1 in 10**5.
LEAST_G = 20.0
#: A text counts as toxic if its expected grade is so much over that of a text without evidence.
TOXIC_MARGIN = 0.15
#: Features are looked up in a table of 2**20 flags first, and exactly only where the flag is set.
_FLAGS = np.uint64((1 << 20) - 1)


def features(t: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The text and the 64-bit hash of each feature; runs of symbols have none."""
    word = ~t.symbol
    row, h = [t.text[word]], [t.hashes()[word]]
    for first in PREFIXES:
        longer = word & (t.end - t.start > first)
        row.append(t.text[longer])
        h.append(t.hashes(first)[longer] + np.uint64(first))
    return np.concatenate(row), np.concatenate(h)


class Lexicon:
    """Finds the few features that have a weight among all features of a text."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.sort(hashes.astype(np.uint64))
        self.flags = np.zeros(int(_FLAGS) + 1, bool)
        self.flags[self.hashes & _FLAGS] = True

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Row and feature number of every occurrence."""
        rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for t in tokens(texts) if len(self.hashes) else ():
            row, h = features(t)
            maybe = np.flatnonzero(self.flags[h & _FLAGS])
            at = np.minimum(np.searchsorted(self.hashes, h[maybe]), len(self.hashes) - 1)
            same = self.hashes[at] == h[maybe]
            rows.append(row[maybe[same]])
            found.append(at[same])
        return np.concatenate(rows), np.concatenate(found)


@dataclass(frozen=True)
class Ordinal:
    """A fitted model: a non-negative weight by feature and rising thresholds between grades."""

    lexicon: Lexicon
    weights: np.ndarray
    thresholds: np.ndarray

    @property
    def toxic_from(self) -> float:
        """The expected grade from which a text counts as toxic."""
        return float(_sigmoid(-self.thresholds).sum()) + TOXIC_MARGIN

    def above(self, texts: pa.Array) -> np.ndarray:
        """P(grade > k) by text and threshold."""
        row, at = self.lexicon.find(texts)
        return _sigmoid(np.bincount(row, self.weights[at], len(texts))[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(row: np.ndarray, feature: np.ndarray, grade: np.ndarray, n_features: int, steps: int = 1000, l1: float = 5e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by scaled gradient steps on the cumulative-link likelihood.

    ``row`` and ``feature`` list the occurrences. Clean and toxic rows count the same in total.
    The penalty ``l1`` leaves features at zero that others make superfluous, such as rare words
    of one toxic text with many copies.
    """
    above = (grade[:, None] > np.arange(grade.max())).astype(float)
    toxic = grade > 0
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))[:, None]
    w, cuts = np.full(n_features, 1.0), 1.0 + np.arange(grade.max())
    seen_w, seen_cuts = np.full(n_features, 1e-12), np.full(len(cuts), 1e-12)
    for _ in range(steps):
        error = (_sigmoid(np.bincount(row, w[feature], len(grade))[:, None] - cuts) - above) * share
        g = np.bincount(feature, error.sum(axis=1)[row], n_features) + l1 * (w > 0)
        seen_w += g * g
        w = np.maximum(0, w - 0.5 * g / np.sqrt(seen_w))
        g = -error.sum(axis=0)
        seen_cuts += g * g
        cuts = np.sort(cuts - 0.5 * g / np.sqrt(seen_cuts))
    return w, cuts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By feature, the clean and the toxic rows that have it."""
    for b in batches:
        toxic = np.array(b.column(1).to_pylist(), np.int64)
        for t in tokens(b.column(0)):
            row, h = features(t)
            order = np.lexsort((row, h))
            row, h = row[order], h[order]
            new = np.ones(len(h), bool)
            new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
            h, at, n = np.unique(h[new], return_inverse=True, return_counts=True)
            bad = np.bincount(at, toxic[row[new]], len(h)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(n - bad), pa.array(bad)], ["feature", "clean", "toxic"])


def fit(examples: DataFrame, text: str = "text", label: str = "toxic", grades: int = 3) -> Ordinal:
    """A model learnt from a bounded set of rows marked toxic (1) or not (0).

    The marks say yes or no only. Toxic rows are graded 1 to ``grades`` in about equal parts by
    how many telling features they hold; other rows have grade 0. Without toxic rows every
    severity is 0 or nearly so.
    """
    rows = examples.select(F.col(text), F.col(label).cast("int").alias(label)).persist()
    n = dict(rows.groupBy(label).count().collect())
    clean, toxic = max(1, n.get(0, 0)), n.get(1, 0)
    if not toxic:
        rows.unpersist()
        return Ordinal(Lexicon(np.zeros(0)), np.zeros(1), np.full(grades, 10.0))
    sums = rows.mapInArrow(_counted, "feature long, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t"))
    both = F.col("c") + F.col("t")
    g = 2 * (F.col("t") * F.log(F.col("t") * (clean + toxic) / (both * toxic))
             + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") * (clean + toxic) / (both * clean))).otherwise(0))
    telling = sums.where((F.col("t") / toxic > 10 * F.col("c") / clean) & (g >= LEAST_G)).select("feature").toArrow()
    lexicon = Lexicon(telling["feature"].to_numpy().view(np.uint64))

    @F.arrow_udf("array<int>")
    def hits(texts: pa.Array) -> pa.Array:
        row, at = lexicon.find(texts)
        ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(texts)))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(at[np.argsort(row, kind="stable")].astype(np.int32)))

    seen = rows.select(hits(F.col(text)).alias("at"), F.col(label).alias("y")).toArrow().combine_chunks()
    rows.unpersist()
    found, y = seen["at"].combine_chunks(), seen["y"].to_numpy()
    size = np.diff(found.offsets.to_numpy())
    at = found.flatten().to_numpy()
    cuts = np.quantile(size[y == 1], np.arange(1, grades) / grades)
    grade = np.where(y == 1, 1 + np.searchsorted(cuts, size), 0)
    weights, thresholds = fit_ordinal(np.repeat(np.arange(len(size)), size), at, grade, max(1, len(lexicon.hashes)))
    return Ordinal(lexicon, weights, thresholds)


def with_severity(docs: DataFrame, model: Ordinal, text: str = "text", severity: str = "severity") -> DataFrame:
    """``docs`` with the expected grade of each whole text, from 0 to the number of grades.

    Null and empty texts hold no evidence and get the lowest severity. A column named like
    ``severity`` is replaced; all others stay.
    """
    graded = F.arrow_udf(lambda texts: pa.array(model.above(texts).sum(axis=1)), "double")
    return docs.withColumn(severity, graded(F.col(text)))
