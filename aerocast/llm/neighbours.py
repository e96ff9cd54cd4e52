"""Rows beside their neighbours in key order, without sorting a whole table in one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Bytes of text that one bucket holds, roughly.
BUCKET = 1 << 20
#: The driver keeps one bound for each bucket; beyond this number, buckets grow instead.
MOST_BUCKETS = 100_000
#: Sampled keys for each bucket, from which its bounds are taken.
_SAMPLES = 10


def _place(key: str) -> Column:
    return F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))


def in_buckets(rows: DataFrame, key: str, text: str, bucket: str = "bucket", guest: str = "guest") -> DataFrame:
    """Splits rows into buckets of neighbouring keys, each with a copy of the row that follows it.

    Order runs from the greatest whole-number ``key`` to the smallest, with null last; after the last
    row comes the first again. In each ``bucket`` the row marked ``guest`` follows all others, so a
    window over ``bucket``, ordered by ``guest`` and falling key, finds the next row of each row.
    Such a window needs no further shuffle. Drop guests afterwards. Keys must be nearly unique, since rows
    of one key share a bucket.
    """
    n, size, greatest = rows.agg(F.count("*"), F.sum(F.octet_length(text)), F.max(_place(key))).first()
    buckets = min(1 + (size or 0) // BUCKET, MOST_BUCKETS)
    bounds = np.array([] if n == 0 else [greatest], np.int64)
    if buckets > 1:
        sample = rows.select(_place(key)).sample(min(1.0, _SAMPLES * buckets / n), seed=1).collect()
        # Each bound is the key of a row, which is the first of its bucket.
        bounds = np.unique(np.append(bounds, np.sort([r[0] for r in sample])[_SAMPLES - 1 :: _SAMPLES].astype(np.int64)))

    @F.arrow_udf("array<struct<bucket: int, guest: boolean>>")
    def buckets_of(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy()
        own = np.searchsorted(bounds, keys)
        first = bounds[own] == keys
        where = np.repeat(own, 1 + first)
        ends = np.append(0, np.cumsum(1 + first))
        is_guest = np.zeros(len(where), bool)
        is_guest[ends[1:][first] - 1] = True
        where[is_guest] = (where[is_guest] + 1) % len(bounds)
        pairs = pa.StructArray.from_arrays([pa.array(where, pa.int32()), pa.array(is_guest)], ["bucket", "guest"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)

    return rows.select("*", F.inline(buckets_of(_place(key))).alias(bucket, guest)).repartitionByRange(F.col(bucket))
