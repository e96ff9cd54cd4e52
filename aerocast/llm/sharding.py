"""Shuffles a corpus into shards in two passes, each with bounded memory.

Seeded hashes first scatter the rows evenly over buckets that fit in a task's memory. Each bucket is
then put in random order by a Fisher-Yates shuffle and written. Buckets follow one another in their
shard, so the whole shard is in random order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from aerocast.llm.storage import fresh_path, small_side, unused_name

#: Bytes of text that a bucket should hold.
BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int) -> Column:
    """The shard whose hash with the key is largest; one more shard only takes rows into itself."""
    return F.greatest(*(F.struct(F.xxhash64(key, F.lit(s)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)))["shard"]


def shuffle_into_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """Writes ``docs`` as Parquet, a folder for each shard, and returns the written rows.

    The key and the number of shards decide the shard; rows with a null key go together. New
    columns are ``size`` (bytes of the text plus one), ``shard``, ``grown_shard`` (with one
    shard more) and ``slot``, the place in the shard from 0. They replace columns of these names.
    """
    new = ["size", "shard", "grown_shard", "slot"]
    rows = docs.drop(*new).withColumns({
        "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1,
        "shard": shard_of(F.col(key), shards),
        "grown_shard": shard_of(F.col(key), shards + 1),
    })
    buckets = 1 + (rows.agg(F.sum("size")).first()[0] or 0) // (shards * BUCKET_BYTES)
    bucket, draw = unused_name(rows, "bucket"), unused_name(rows, "draw")
    rows = rows.withColumn(bucket, F.pmod(F.xxhash64(F.lit(seed), key, text), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("shard", bucket).agg(F.count("*").alias("n"))
    sizes = sizes.select("shard", bucket, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("slot"))
    rows = rows.join(small_side(sizes), ["shard", bucket])
    rows = rows.withColumn(draw, F.xxhash64(F.lit(seed), text, key))

    def shuffled(table: pa.Table) -> pa.Table:
        order = np.argsort(table[draw].to_numpy(), kind="stable")  # rows arrive in any order
        place = table[bucket][0].as_py() * shards + table["shard"][0].as_py()
        np.random.default_rng([seed, place]).shuffle(order)
        table = table.take(pa.array(order))
        slots = pa.array(table["slot"].to_numpy() + np.arange(len(order)))
        return table.set_column(table.schema.get_field_index("slot"), "slot", slots)

    path = fresh_path(docs.sparkSession, "shards")
    rows.groupBy("shard", bucket).applyInArrow(shuffled, rows.schema).drop(bucket, draw).write.partitionBy("shard").parquet(path)
    schema = rows.drop(bucket, draw).schema
    return docs.sparkSession.read.schema(schema).parquet(path)
