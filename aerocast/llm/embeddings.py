"""Near-duplicate vectors: spherical k-means cells and blocked cosine products."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from aerocast.llm.components import components, roots
from aerocast.llm.storage import small_side, stored

LEAST_COSINE = 0.98
#: Vectors that a cell should hold, and most that one side of a block of products has.
CELL_SIZE, BLOCK = 4096, 2048
#: Centroids are fitted on about this many vectors; there are this many centroids at most.
FIT_ROWS, MOST_CELLS = 20_000, 1024


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of unit length, in double precision."""
    v = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def fit_centroids(unit: np.ndarray, n: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """Spherical k-means: centroids are the normalised means of the vectors nearest by cosine."""
    centroids = unit[np.random.default_rng(seed).choice(len(unit), min(n, len(unit)), replace=False)]
    for _ in range(rounds):
        nearest = (unit @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, unit)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 0, sums / np.maximum(length, 1e-300), centroids)
    return centroids


def cells_of(unit: np.ndarray, centroids: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and every cell that may hold a vector within ``cosine`` of it.

    The plane between two centroids parts their cells. A vector whose angle to the plane is
    larger than that of ``cosine`` can have no link across it.
    """
    near = unit @ centroids.T
    own = near.argmax(axis=1)
    between = np.sqrt(np.maximum(0, 2 - 2 * centroids @ centroids.T))[own]
    reach = math.sqrt(1 - cosine * cosine) + 1e-9
    return own, near[np.arange(len(unit)), own][:, None] - near <= reach * between


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(rows: DataFrame, key: str, vector: str, label: str, cosine: float = LEAST_COSINE) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows link if their labels are equal, their vectors equally long and the cosine is at least
    ``cosine``. Equal vectors are compared once and counted with their number. Rows whose label is
    null or whose vector has no direction have no links and stay. Of each component the row with
    the smallest key is kept.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    able = usable(F.col("vector")) & F.col("label").isNotNull()
    groups = stored(rows.where(able).groupBy("label", "vector").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
                    .withColumn("id", F.monotonically_increasing_id()).withColumn("length", F.size("vector")), "vectors")
    lengths = groups.groupBy("length").count().collect()
    links = [_links(groups.where(F.col("length") == n), count, cosine) for n, count in lengths]
    named = groups.select("id", "label", "vector", "first", "copies")
    if links:
        found = links[0]
        for more in links[1:]:
            found = found.union(more)
        found = stored(found, "vector-links")
        near = found.groupBy("a").agg(F.sum("n").alias("n"))
        group = components(found.where("b is not null"), "a", "b")
        named = named.join(near, F.col("id") == F.col("a"), "left").join(group, F.col("id") == F.col("node"), "left")
    else:
        named = named.withColumns({"n": F.lit(0), "component": F.lit(None).cast("long")})
    named = named.withColumns({"n": F.coalesce("n", F.lit(0)) + F.col("copies") - 1, "component": F.coalesce("component", "id")})
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(lowest, "component").select(F.col("label").alias("label_"), F.col("vector").alias("vector_"), "n", "component_id")
    out = rows.join(named, (F.col("label") == F.col("label_")) & (F.col("vector") == F.col("vector_")), "left")
    component = F.coalesce("component_id", "key")
    return out.select(F.col("key").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept"))


def _links(groups: DataFrame, count: int, cosine: float) -> DataFrame:
    """For vectors of one length: ``a``, the copies ``n`` linked to it, and ``b``, a vector linked over others."""
    sample = groups.where(F.rand(7) < FIT_ROWS / count).select("vector").toArrow().column(0).combine_chunks()
    per_label = count / max(1, groups.select("label").distinct().count())
    wanted = min(MOST_CELLS, max(2, math.ceil(per_label / CELL_SIZE)))
    centroids = fit_centroids(_unit(sample), wanted) if len(sample) else np.ones((1, 1))

    @F.arrow_udf("array<int>")
    def placed(vectors: pa.Array) -> pa.Array:
        if not len(sample):
            return pa.array([[0]] * len(vectors), pa.list_(pa.int32()))
        own, near = cells_of(_unit(vectors), centroids, cosine)
        near[np.arange(len(own)), own] = False
        return pa.array([[int(o), *np.flatnonzero(n).tolist()] for o, n in zip(own, near)], pa.list_(pa.int32()))

    members = stored(groups.withColumn("cells", placed("vector")).select("id", "label", "vector", "copies", F.posexplode_outer("cells").alias("visit", "cell")), "vector-cells")
    sizes = members.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = members.join(small_side(sizes), ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    kept = ["label", "cell", "id", "copies", "vector"]
    left = members.where("visit = 0").select(*kept, F.col("block").alias("i"), every.alias("j"), F.lit(True).alias("asks"))
    right = members.select(*kept, every.alias("i"), F.col("block").alias("j"), F.lit(False).alias("asks"))

    def products(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        unit, ids, copies = _unit(table["vector"].combine_chunks()), table["id"].to_numpy(), table["copies"].to_numpy()
        a, b = np.flatnonzero(asks), np.flatnonzero(~asks)
        n, first, second = np.zeros(len(a), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(a), 512):
            x, y = np.nonzero((unit[a[at : at + 512]] @ unit[b].T >= cosine) & (ids[a[at : at + 512]][:, None] != ids[b]))
            n += np.bincount(x + at, copies[b[y]], len(a)).astype(np.int64)
            first.append(a[x + at])
            second.append(b[y])
        root = roots(len(ids), np.concatenate(first), np.concatenate(second))
        linked = np.flatnonzero(root != np.arange(len(ids)))
        counted = np.flatnonzero(n)
        return pa.table({
            "a": np.concatenate([ids[a[counted]], ids[linked]]),
            "n": np.concatenate([n[counted], np.zeros(len(linked), np.int64)]),
            "b": pa.array(np.concatenate([np.zeros(len(counted), np.int64), ids[root[linked]]]), mask=np.arange(len(counted) + len(linked)) < len(counted)),
        })

    return left.union(right).groupBy("label", "cell", "i", "j").applyInArrow(products, "a long, n long, b long")
