"""Forecast models shared by the whole network.

A station must not be forecast by a model that has seen its own readings.  Each magnitude therefore has two
linear models for every bit of the station code: one learned from the stations where the bit is set, one
from the rest.  Two codes differ in some bit, so every station finds a model of others, and the
number of models doesn't grow with the network.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.operators.features import SERIES_KEY

INPUTS = ["valor_lag1", "valor_lag24", "valor_roll3", "valor_roll12", "valor_roll24", "VV_lag1", "hour_sin", "hour_cos"]
CODE_BITS = 63
MODEL = "magnitud int, bit int, seen int, n bigint, weights array<double>"


def _bits(value: str) -> Column:
    """One row for each bit of the station code: ``bit`` and the ``value`` of it."""
    return F.expr(f"inline(transform(sequence(0, {CODE_BITS - 1}), b -> struct(b as bit, cast(getbit(estacion, b) as int) as {value})))")


def fit_network_models(rows: DataFrame) -> DataFrame:
    """Least-squares models from feature rows: ``magnitud, bit, seen, n, weights``.

    A model has learned from the stations whose code has the value ``seen`` in ``bit``, ``n`` rows in all.
    ``weights`` follow ``INPUTS``; the last is the constant.  Rows are reduced to sums of products for each
    station first, so only those sums are shared out among the models.
    """
    names = [*INPUTS, "one", "valor"]
    size = len(names)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    values = {name: F.lit(1.0) if name == "one" else F.col(name).cast("double") for name in names}
    stations = rows.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(values[names[i]] * values[names[j]]).alias(f"p_{i}_{j}") for i, j in pairs])
    sums = stations.select("*", _bits("seen")).groupBy("magnitud", "bit", "seen").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(f"p_{i}_{j}") for i, j in pairs]).alias("products"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for models in batches:
            weights = []
            for products in models["products"]:
                square = np.zeros((size, size))
                for (i, j), p in zip(pairs, products):
                    square[i, j] = square[j, i] = p
                scale = np.sqrt(np.maximum(np.diag(square)[:-1], 1e-12))
                inputs = square[:-1, :-1] / np.outer(scale, scale) + 1e-9 * np.eye(size - 1)
                weights.append(np.linalg.solve(inputs, square[:-1, -1] / scale) / scale)
            yield models.drop(columns="products").assign(weights=weights)

    return sums.mapInPandas(solve, MODEL)


def forecast_network(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Feature rows with ``y_pred`` by a model of other stations, the one that learned from most rows.

    The stations may be new to the network.  Rows of a magnitude that no other station had are absent.
    """
    series = rows.select(*SERIES_KEY).distinct().select(*SERIES_KEY, _bits("own"))
    others = series.withColumn("seen", 1 - F.col("own")).join(models, ["magnitud", "bit", "seen"])
    chosen = others.groupBy(*SERIES_KEY).agg(F.max_by("weights", F.struct("n", -F.col("bit"))).alias("weights"))
    value = F.get("weights", F.lit(len(INPUTS)))
    for i, name in enumerate(INPUTS):
        value = value + F.get("weights", F.lit(i)) * F.col(name)
    return rows.join(chosen, list(SERIES_KEY)).withColumn("y_pred", F.greatest(value, F.lit(0.0))).drop("weights")
