"""Whitening of vectors: directions of greatest variance, each scaled to variance one.

The centred vectors form a tall matrix A. Its factor R, with A = QR and orthonormal Q, has the same
principal directions and is tiny. Spark computes Gram matrices of the rows in parallel; the driver
factorises them. The first factor is shifted so that it exists however the columns depend on each
other; rows solved by it are nearly orthonormal, and further passes make them so to full precision.
The product of all factors is R, whose singular values and vectors give the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aerocast.llm.storage import stored

#: Largest entry by which the Gram matrix of orthonormal rows may differ from the identity.
ORTHONORMAL = 1e-12
_MOST_PASSES = 6
#: Components with less than this share of the greatest variance are rounding errors.
_LEAST_VARIANCE = 1e-13
#: Rows multiplied at once.
_ROWS = 10_000


@dataclass
class Whitening:
    """What whitens a vector: subtract ``sums / n`` and multiply with ``directions``."""

    n: int  #: different vectors that it was fitted on
    sums: np.ndarray  #: their sum
    variances: np.ndarray  #: of the kept components, falling
    total_variance: float
    directions: np.ndarray  #: one column for each component: unit vector over standard deviation
    identity_error: float  #: largest entry by which the covariance of whitened vectors misses the identity


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(rows: DataFrame, column: str, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the matrices that ``of`` gives for blocks of rows; only their entries leave the tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = of(_matrix(batch.column(0).slice(at, _ROWS)))
                total = part if total is None else total + part
        if total is not None:
            entries = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(entries))), pa.array(entries)], ["place", "value"])

    kind = rows.schema[column].dataType.elementType.simpleString() if of is _sum else "double"
    parts = rows.select(column).mapInArrow(add, f"place long, value {kind}")
    return np.array([r[1] for r in sorted(parts.groupBy("place").agg(F.sum("value")).collect())])


def _sum(x: np.ndarray) -> np.ndarray:
    return x.sum(axis=0)


def _solved(centred: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """The rows q with q @ factor = row, for an upper triangular factor."""
    q = np.empty_like(centred)
    for k in range(len(factor)):
        q[:, k] = (centred[:, k] - q[:, :k] @ factor[:k, k]) / factor[k, k]
    return q


def _factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """Upper triangular R with R'R = gram, plus a small multiple of the identity if ``shifted``."""
    d = len(gram)
    shift = 11 * (_ROWS * d + d * (d + 1)) * np.finfo(float).eps * np.linalg.norm(gram, 2) if shifted else 0.0
    return np.linalg.cholesky(gram + shift * np.eye(d)).T


def fit(vectors: DataFrame, column: str, components: int = 4) -> Whitening:
    """Fits on each different vector once. Vectors must be of one length, without null entries.

    There are fewer ``components`` if the vectors vary in fewer directions, and none without two
    different vectors.
    """
    rows = stored(vectors.select(column).distinct(), "vectors")
    n = rows.count()
    if n == 0:
        return Whitening(0, np.zeros(0), np.zeros(0), 0.0, np.zeros((0, 0)), 0.0)
    sums = _total(rows, column, _sum)
    mean, d = sums / n, len(sums)
    factor = np.eye(d)
    total_variance = float(_total(rows, column, lambda x: ((x - mean) ** 2).sum(axis=0)).sum()) / n
    for step in range(_MOST_PASSES if total_variance > 0 else 0):
        solve = factor
        gram = _total(rows, column, lambda x: (q := _solved(x - mean, solve)).T @ q).reshape(d, d)
        if step and np.abs(gram - np.eye(d)).max() < ORTHONORMAL:
            break
        try:
            factor = _factor(gram, shifted=step == 0) @ factor
        except np.linalg.LinAlgError:  # The vectors vary in fewer directions than they have entries.
            factor = _factor(gram, shifted=True) @ factor
    _, size, directions = np.linalg.svd(factor)
    variances = size**2 / n
    kept = int((variances[:components] > _LEAST_VARIANCE * variances[0]).sum()) if total_variance > 0 else 0
    # Of the two directions of a line, the one whose largest entry is positive.
    directions = directions[:kept].T
    directions = directions * np.sign(np.take_along_axis(directions, np.abs(directions).argmax(axis=0)[None], axis=0)) / np.sqrt(variances[:kept])
    error = 0.0
    if kept:
        both = _total(rows, column, lambda x: np.vstack([(w := (x - mean) @ directions).T @ w, w.sum(axis=0)])).reshape(-1, kept) / n
        error = float(np.abs(both[:-1] - np.outer(both[-1], both[-1]) - np.eye(kept)).max())
    return Whitening(n, sums, variances[:kept], total_variance, directions, error)


def with_whitened(vectors: DataFrame, column: str, model: Whitening, whitened: str = "whitened") -> DataFrame:
    """Adds the whitened vector, one entry for each component of the model; null for a null vector."""
    mean, directions = model.sums / max(1, model.n), model.directions

    @F.arrow_udf("array<double>")
    def whiten(column: pa.Array) -> pa.Array:
        there = column.is_valid().to_numpy(zero_copy_only=False)
        out = (_matrix(column.drop_null()) - mean) @ directions if there.any() else np.zeros((0, 0))
        ends = np.append(0, np.cumsum(np.where(there, directions.shape[1], 0)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(out.ravel()), mask=pa.array(~there))

    return vectors.withColumn(whitened, whiten(column))
