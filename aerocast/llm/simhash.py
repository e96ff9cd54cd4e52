"""Near-duplicate documents by SimHash fingerprints and tables of pivot distances.

Two fingerprints that differ in few bits lie at nearly the same distance from any third one. The
distances to a fixed set of pivots therefore sort fingerprints into cells, and within a cell
rule out most pairs before any two fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from aerocast.llm.components import components, roots
from aerocast.llm.hashing import LOWER
from aerocast.llm.storage import stored

SHINGLE = 3
#: Bits in which two linked fingerprints may differ.
RADIUS = 2
_BLOCKS = 8
#: Pivots for the cells: zero, and a fingerprint with ones in one block of eight bits each.
CELL_PIVOTS = [0, *(0xFF << (8 * k) for k in range(_BLOCKS))]
#: Pivots that rule out pairs within a cell.
PAIR_PIVOTS = np.array([0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F, 0x6996966996696996], np.uint64)
#: Cells up to this size are compared pair by pair, larger ones through shared neighbours.
PAIRWISE = 2048


def fingerprint(text: bytes, size: int = SHINGLE) -> int:
    """Bits set in over half of the XXH64 hashes (seed 42) of all shingles; 0 without words."""
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1])
    size = min(size, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", size: int = SHINGLE, out: str = "fingerprint") -> DataFrame:
    """``docs`` with the 64-bit fingerprint of each whole text, as a signed long.

    Words are runs without ASCII white space, in small ASCII letters. Null counts as empty.
    """
    small = LOWER.tobytes()

    @F.arrow_udf("long")
    def printed(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("").cast(pa.binary())
        return pa.array(np.array([fingerprint(t.as_py().translate(small), size) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(out, printed(F.col(text)))


def _cells(fingerprint: str) -> F.Column:
    """Codes of the pivot distances of a fingerprint and of all that differ from it in one bit.

    A changed bit in one block moves the distances to all pivots in the same way wherever it is
    in the block, so there are 17 codes. Fingerprints that differ in two bits have a fingerprint
    between them that differs from each in one, and so share a code.
    """
    value = F.col(fingerprint)
    apart = [F.bit_count(value.bitwiseXOR(F.lit(p - (1 << 64) if p >> 63 else p))) for p in CELL_PIVOTS]
    inside = [(apart[0] - d + 8) / 2 for d in apart[1:]]
    code = sum(((n.cast("long") + 1) * (1 << (4 * k)) for k, n in enumerate(inside)), F.lit(0))
    return F.array(code, *(code + sign * (1 << (4 * k)) for k in range(_BLOCKS) for sign in (1, -1)))


def _close_pairs(cell: np.ndarray, value: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in a cell within the radius; ``cell`` is sorted."""
    table = np.bitwise_count(value[:, None] ^ PAIR_PIVOTS).astype(np.int8)
    first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at, step = np.arange(len(cell)), 1
    while True:
        at = at[at + step < len(cell)]
        at = at[cell[at] == cell[at + step]]
        if not len(at):
            return np.concatenate(first), np.concatenate(second)
        left = at
        for k in range(len(PAIR_PIVOTS)):
            left = left[np.abs(table[left, k] - table[left + step, k]) <= radius]
        left = left[np.bitwise_count(value[left] ^ value[left + step]) <= radius]
        first.append(left)
        second.append(left + step)
        step += 1


def _shared_neighbours(value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within two bits: both have a common one-bit neighbour."""
    flips = np.append(np.uint64(0), np.uint64(1) << np.arange(64, dtype=np.uint64))
    parts = -(-len(value) // 65_536)
    first, second = [], []
    for part in range(parts):
        near, who = [], []
        for flip in flips:
            code = value ^ flip
            mine = np.flatnonzero((code ^ (code >> np.uint64(33))) % np.uint64(parts) == part)
            near.append(code[mine])
            who.append(mine)
        near, who = np.concatenate(near), np.concatenate(who)
        order = np.argsort(near, kind="stable")
        same = near[order][1:] == near[order][:-1]
        first.append(who[order][1:][same])
        second.append(who[order][:-1][same])
    return np.concatenate(first), np.concatenate(second)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by cell, a link from each fingerprint to the first of its group in the cell."""
    held = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    for batch in _with_end(batches):
        cell, value = held
        if batch is not None:
            cell = np.append(cell, batch.column(0).to_numpy())
            value = np.append(value, batch.column(1).to_numpy().view(np.uint64))
        done = len(cell) if batch is None else int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
        held = cell[done:], value[done:]
        cell, value = cell[:done], value[:done]
        edges = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if done else np.zeros(0, np.int64)
        size = np.diff(np.append(edges, done))
        small = np.repeat(size <= PAIRWISE, size)
        at = np.flatnonzero(small)
        a, b = _close_pairs(cell[at], value[at], RADIUS)
        pairs = [(at[a], at[b])]
        for start, n in zip(edges[size > PAIRWISE], size[size > PAIRWISE]):
            a, b = _shared_neighbours(value[start : start + n])
            pairs.append((a + start, b + start))
        root = roots(done, *map(np.concatenate, zip(*pairs)))
        moved = np.flatnonzero(root != np.arange(done))
        yield pa.RecordBatch.from_arrays([pa.array(value[moved].view(np.int64)), pa.array(value[root[moved]].view(np.int64))], ["a", "b"])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, the smallest key reachable over links.

    Fingerprints link if they differ in two bits at most. Equal fingerprints are compared once,
    so copies cost no comparisons. Rows keep their number; null keys are kept and never name a
    component unless all its keys are null.
    """
    prints = stored(with_fingerprint(docs.select(key, text), text, size).select(key, "fingerprint"), "fingerprints")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    cells = firsts.select(F.explode(_cells("fingerprint")).alias("cell"), "fingerprint")
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_linked, "a long, b long")
    groups = components(links, "a", "b")
    named = firsts.join(groups, firsts.fingerprint == groups.node, "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint").select(key, "fingerprint", "component_id")
