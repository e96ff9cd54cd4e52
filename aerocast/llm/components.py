"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from aerocast.llm.storage import stored


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that has a link.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones. Each step is a grouped minimum and a join, and
    halves the depth of long chains at least.
    """
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node != to").distinct()
    links, before = stored(links, "links"), None
    while True:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        larger = larger.where("node != to").distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(least, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("low").alias("to"))
        links = stored(smaller.where("node != to").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = links.select("node", F.col("to").alias("component"))
    return nodes.union(links.select("to", "to").distinct())


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest reachable of the nodes 0 to n - 1 for each of them, within one task."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
