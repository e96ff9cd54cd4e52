"""Finds passages of a benchmark in a corpus.

Windows as long as a benchmark item are cut from the texts wherever a shingle of the item stands,
since a passage that is similar enough has at least one. Each window gets a SimHash fingerprint.
A multi-index lookup finds all items of that length whose fingerprints lie within a fixed number
of bits: if both are cut into one block more than that number, one block is equal. Similarity of
the shingles, weighted by how often they occur, then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from aerocast.llm.licences import SEPARATORS
from aerocast.llm.storage import small_side, stored

SHINGLE = 5
LEAST_SIMILARITY = 0.8
#: Bits in which fingerprints may differ. Passages with a similarity of 0.8 differ in 10 on average.
RADIUS = 20


def words(text: str) -> Column:
    """Words in small letters, without punctuation; null has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SEPARATORS), "")


def shingles(words: str) -> Column:
    """Hashes of all runs of five words; fewer words have none."""
    w = F.col(words)
    each = F.transform(F.sequence(F.lit(1), F.size(w) - (SHINGLE - 1)), lambda i: F.xxhash64(*(F.element_at(w, (i + k).cast("int")) for k in range(SHINGLE))))
    return F.when(F.size(w) >= SHINGLE, each).otherwise(F.array().cast("array<bigint>"))


def simhash(hashes: str) -> Column:
    """Bits that are set in more than half of the hashes."""
    bit = f"if(2 * size(filter({hashes}, h -> getbit(h, bit) = 1)) > size({hashes}), shiftleft(1L, bit), 0L)"
    return F.expr(f"aggregate(sequence(0, 63), 0L, (print, bit) -> print | {bit})")


def blocks(fingerprint: str, radius: int) -> Column:
    """The parts of a fingerprint, one more than the bits that may differ, each with its number."""
    cuts = [64 * k // (radius + 1) for k in range(radius + 2)]
    part = lambda a, b: F.shiftrightunsigned(F.col(fingerprint), a).bitwiseAND(F.lit((1 << (b - a)) - 1))
    return F.array(*(F.struct(F.lit(k).alias("block"), part(a, b).alias("value")) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))))


def similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two lists of hashes: smaller over larger numbers of occurrences."""
    times = lambda hashes, x: F.size(F.filter(hashes, lambda y: y == x))
    both = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return both / (F.size(a) + F.size(b) - both)


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``key``, ``item``, first word (from 0), number of words and similarity of each passage found.

    Of overlapping windows for one item the most similar counts; an item that stands at several
    places of a text gives a row for each. Empty and null texts, and items
    of fewer than five words, have no passages. Rows with equal keys and texts give one result.
    """
    items = benchmark.select(F.col(item).alias("item"), words(item_text).alias("w"))
    items = stored(items.select("item", F.size("w").alias("n"), shingles("w").alias("wanted")).where(F.size("wanted") > 0).withColumn("item_print", simhash("wanted")), "items")
    anchors = items.select("n", F.posexplode("wanted").alias("item_at", "hash")).distinct()

    same_text = [F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("text_size")]
    read = docs.where(F.octet_length(text) > 0).select(*same_text, words(text).alias("w"))
    # The outer form keeps Spark from computing the shingles once more to look for empty lists.
    hits = read.select("text_hash", "text_size", F.posexplode_outer(shingles("w")).alias("at", "hash")).join(small_side(anchors), "hash")
    starts = hits.select("text_hash", "text_size", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("start"), "n").distinct()
    cuts = stored(starts.groupBy("text_hash", "text_size").agg(F.collect_set(F.struct("start", "n")).alias("cuts")), "windows")

    found = docs.where(F.octet_length(text) > 0).select(F.col(key).alias("key"), F.col(text).alias("text_"), *same_text)
    found = found.join(small_side(cuts), ["text_hash", "text_size"]).select("key", "text_hash", "cuts", words("text_").alias("w"))
    found = found.select("key", "text_hash", "cuts", shingles("w").alias("all"))
    cut = F.transform("cuts", lambda c: F.struct(c["start"].alias("start"), c["n"].alias("n"), F.slice("all", c["start"] + 1, c["n"] - (SHINGLE - 1)).alias("window")))
    windows = found.select("key", "text_hash", F.explode(cut).alias("cut")).select("key", "text_hash", "cut.*").withColumn("window_print", simhash("window"))
    windows = stored(windows, "window-prints")

    near = windows.select("*", F.explode(blocks("window_print", RADIUS)).alias("part")).select("*", "part.block", "part.value").drop("part")
    lookup = items.select("*", F.explode(blocks("item_print", RADIUS)).alias("part")).select("item", "wanted", "item_print", "n", "part.block", "part.value")
    apart = F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print")))
    pairs = near.join(small_side(lookup), ["n", "block", "value"]).where(apart <= RADIUS)
    pairs = pairs.withColumn("similarity", similarity("window", "wanted")).where(F.col("similarity") >= LEAST_SIMILARITY)
    ranked = F.sort_array(F.collect_set(F.struct((-F.col("similarity")).alias("rank"), "start", "n")))
    pairs = pairs.groupBy("key", "text_hash", "item").agg(ranked.alias("ranked"))
    overlaps = lambda kept, w: F.exists(kept, lambda k: F.abs(k["start"] - w["start"]) < w["n"])
    best = F.aggregate("ranked", F.slice("ranked", 1, 0), lambda kept, w: F.when(overlaps(kept, w), kept).otherwise(F.concat(kept, F.array(w))))
    pairs = pairs.select("key", "item", F.explode(best).alias("best"))
    return pairs.select(F.col("key").alias(key), F.col("item").alias(item), "best.start", F.col("best.n").alias("n_words"), (-F.col("best.rank")).alias("similarity"))
