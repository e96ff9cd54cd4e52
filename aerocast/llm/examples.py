"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from aerocast.llm.hashing import mixed, tokens
from aerocast.llm.storage import small_side, unused_name

#: Odd numbers that make independent hashes of one.
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def sampled(rows: DataFrame, label: str, per_class: int, seed: int = 42) -> DataFrame:
    """About ``per_class`` rows of each class at most, drawn at random; rows without a label go.

    A class with fewer rows is taken whole. The number of classes must be small.
    """
    rows = rows.where(F.col(label).isNotNull())
    share = F.lit(0.0)
    for value, n in rows.groupBy(label).count().collect():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_class / n))).otherwise(share)
    return rows.where(F.rand(seed) < share)


def with_texts(labels: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """The texts of the sampled ``labels``; the sample is small, so texts aren't shuffled for it.

    Of near copies with the same label most go, since they would count the same evidence again and
    again; the row with the smallest key stays.
    """
    rows = docs.select(key, text).join(small_side(labels.dropDuplicates([key])), key)
    mark, first = unused_name(rows, "mark"), unused_name(rows, "first")
    same = [F.col(c) for c in labels.columns if c != key]
    marked = rows.withColumn(mark, F.arrow_udf(lowest_pairs, "binary")(text))
    return marked.groupBy(mark, *same).agg(F.min(F.struct(key, text)).alias(first)).select(f"{first}.*", *same)


def lowest_pairs(texts: pa.Array) -> pa.Array:
    """The lowest of each of several hashes of two neighbouring words.

    Near copies mostly share all of them. Other texts may share one, if a common pair has a low
    hash, but hardly ever all.
    """
    low = np.full((len(texts), len(_FACTORS)), np.iinfo(np.uint64).max, np.uint64)
    for t in tokens(texts):
        if not len(t.text):
            continue
        h = t.hashes()
        pairs = mixed(h + np.append(h[1:], h[:1]) * np.uint64(5))
        first = np.flatnonzero(np.append(True, t.text[1:] != t.text[:-1]))
        for k, factor in enumerate(_FACTORS):
            low[t.text[first], k] = np.minimum(low[t.text[first], k], np.minimum.reduceat(mixed(pairs * factor), first))
    return pa.array([row.tobytes() for row in low], pa.binary())


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row's key falls in the fold that no model may learn from; never null."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))
