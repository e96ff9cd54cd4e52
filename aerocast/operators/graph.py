"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is joined to, for every node with a link.

    Nodes may be of any type that can be ordered, structs included.  Each pass hands the smallest
    neighbour of a node first to its larger, then to its smaller neighbours, which shortens chains by
    a fixed share, so long ones take few passes.  A node's links are only grouped, never gathered.
    """
    links = materialize(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node != low").distinct())
    while True:
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        root = both.groupBy("node").agg(F.min("low").alias("root")).withColumn("root", F.least("node", "root"))
        up = both.where("low > node").join(root, "node").select(F.col("low").alias("node"), F.col("root").alias("low")).distinct()
        root = up.groupBy("node").agg(F.min("low").alias("root"))
        down = up.join(root, "node")
        moved = down.where("low != root").select(F.col("low").alias("node"), F.col("root").alias("low"))
        after = materialize(moved.unionByName(root.withColumnRenamed("root", "low")).distinct())
        if after.count() == links.count() and after.join(links, ["node", "low"], "left_anti").isEmpty():
            break
        links = after
    members = links.select("node", F.col("low").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
