"""Fingerprints that compare texts as a compressor would.

A text is parsed into the phrases of a Lempel-Ziv dictionary: each phrase is the shortest stretch that
has not been a phrase yet. Texts that compress well together share many phrases, so the similarity
of the phrase sets stands for that. A fingerprint keeps the lowest hashes of the set, which are a
random sample of it, and all hashes of a short text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F
from xxhash import xxh32_intdigest

#: Hashes in a fingerprint. The likeness of long texts is off by about 0.04.
HASHES = 128


def phrases(text: str) -> set[str]:
    """The Lempel-Ziv phrases of a text."""
    known: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in known:
            known.add(phrase)
            phrase = ""
    return known


@lru_cache(maxsize=8)
def _fingerprint(text: str | None) -> str:
    hashes = np.fromiter(map(xxh32_intdigest, phrases(text or "")), np.uint32)
    return np.unique(hashes)[:HASHES].astype(">u4").tobytes().hex()


def fingerprints(*texts: Column | str) -> Column:
    """An array with the fingerprint of each of some texts.

    It is the lowest hashes of the phrases as hexadecimal text in rising order, empty for an empty or
    null text. A text that comes again in the next row is parsed once.
    """
    def of_rows(*columns: pa.Array) -> pa.Array:
        return pa.array(([_fingerprint(text.as_py()) for text in row] for row in zip(*columns)), pa.list_(pa.string()))

    return F.arrow_udf(of_rows, "array<string>")(*texts)


def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(left.to_pylist(), right.to_pylist()):
        if a is None or b is None or a == b:
            out.append(None if a is None or b is None else 1.0)
            continue
        a, b = (np.frombuffer(bytes.fromhex(x), ">u4") for x in (a, b))
        lowest, times = np.unique(np.concatenate([a, b]), return_counts=True)
        # A fingerprint that is not full holds its whole set, so more hashes of the two can be used.
        size = min([len(x) for x in (a, b) if len(x) == HASHES], default=len(lowest))
        out.append(float((times[:size] == 2).mean()))
    return pa.array(out, pa.float64())


def likeness(left: Column | str, right: Column | str) -> Column:
    """The share of phrases that two texts have in common, estimated from their fingerprints: 0 to 1.

    Equal fingerprints give 1, also those of two empty texts; null gives null.
    """
    return F.arrow_udf(_likeness, "double")(left, right)
