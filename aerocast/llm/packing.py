"""Packs tokenised documents into sequences of a fixed length with little padding.

Documents are tokenised and cut into pieces once. Groups of pieces are then packed side by side:
longest first into the fullest sequence that has room, followed by a local search that exchanges
pieces between sequences with room left. It takes only steps that make full sequences fuller, so
the sum of squared fills rises until sequences run empty. What a group leaves badly filled is
pooled with the rest of the other groups and packed again, as long as that leaves fewer pieces or
sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from aerocast.llm.hashing import LOWER, mixed, power_series, text_bytes, whole_runs
from aerocast.llm.storage import stored, unused_name

CAPACITY = 4096
END = 1  #: id that closes each document
#: Pieces that one task packs together.
GROUP = 20_000
#: Sequences filled to less than this share are pooled and packed again.
WELL_FILLED = 0.98
#: Parts of words whose ids a task remembers, besides those of the texts at hand.
REMEMBERED = 300_000

_SPACE, _LETTER, _DIGIT, _SYMBOL, _ODD = range(5)


def _classes() -> np.ndarray:
    """Classes of single bytes. An odd byte makes its whole word odd."""
    kind = np.full(256, _ODD, np.uint8)
    for b in range(33, 127):
        kind[b] = _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _SYMBOL
    kind[[9, 10, 11, 12, 13, 32]] = _SPACE
    kind[[ord("'"), ord("<")]] = _ODD
    return kind


CLASSES = _classes()


class PartEncoder:
    """Encodes texts part by part and remembers the ids of parts.

    That is exact for a tokenizer that ignores the case of letters and joins nothing across white
    space, between letters, digits and symbols, or from digit to digit. Words are split there unless
    they hold an apostrophe, a less-than sign (special tokens begin with it) or a character that is
    neither ASCII nor an accented Latin letter; such words are one part.
    """

    def __init__(self, rules: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(rules)
        self.hashes, self.uses = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # of the known parts, by rising hash
        self.first, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self.powers = power_series(0)

    def _parts(self, data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last byte of each part, and the bytes with small letters but in odd words."""
        kind = CLASSES[data]
        accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
        kind[accented] = kind[accented + 1] = _LETTER
        word = kind != _SPACE
        edge = np.append(True, word[1:] != word[:-1])
        edge[text_starts] = True
        words = np.flatnonzero(edge)
        odd = np.repeat(np.logical_or.reduceat(kind == _ODD, words), np.diff(np.append(words, len(data))))
        edge[1:] |= ~odd[1:] & ((kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT))
        edges = np.append(np.flatnonzero(edge), len(data))
        part = word[edges[:-1]]
        return edges[:-1][part], edges[1:][part], np.where(odd, data, LOWER[data])

    def _forget(self) -> None:
        """Keeps the half of the parts that was used most."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: len(self.uses) // 2])
        self.ids = self.ids[_spread(self.first[kept], self.size[kept])]
        self.hashes, self.uses, self.size = self.hashes[kept], self.uses[kept] // 2, self.size[kept]
        self.first = np.cumsum(self.size) - self.size

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        size = np.array([len(x) for x in found], np.int64)
        at = np.searchsorted(self.hashes, hashes)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(size) - size)
        self.size, self.uses, self.hashes = np.insert(self.size, at, size), np.insert(self.uses, at, 0), np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and the number of ids of each text."""
        data, offsets = text_bytes(texts)
        ids, owners = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at, cut in whole_runs(data, offsets, CLASSES != _SPACE):
            inner = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, cut)] - at
            start, end, small = self._parts(data[at:cut], inner)
            if len(self.powers[0]) <= len(small):
                self.powers = power_series(len(small))
            sums = np.zeros(len(small) + 1, np.uint64)
            np.cumsum((small + np.uint64(1)) * self.powers[0][: len(small)], out=sums[1:])
            hashes = mixed((sums[end] - sums[start]) * self.powers[1][start])
            part, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.hashes) > REMEMBERED:
                self._forget()
            new = sample[~np.isin(part, self.hashes, assume_unique=True)]
            if len(new):
                whole = small.tobytes()
                self._learn(hashes[new], [whole[a:b].decode() for a, b in zip(start[new].tolist(), end[new].tolist())])
            place = np.searchsorted(self.hashes, part)
            self.uses[place] += np.bincount(which, minlength=len(part))
            place = place[which]
            ids.append(self.ids[_spread(self.first[place], self.size[place])])
            owners.append(np.repeat(np.searchsorted(offsets, start + at, "right") - 1, self.size[place]))
        found, owner = np.concatenate(ids), np.concatenate(owners)
        sizes = np.bincount(owner, minlength=len(texts)) + 1
        out = np.full(len(found) + len(texts), END, "<u4")
        out[np.arange(len(found)) + owner] = found
        return out, sizes


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of some stretches, given by their first place and size."""
    before = np.cumsum(size) - size
    return np.repeat(first - before, size) + np.arange(int(size.sum()))


def _cut(ids: np.ndarray, sizes: np.ndarray, capacity: int) -> pa.Array:
    """The ids of each text as a list of pieces of at most ``capacity``, in bytes."""
    pieces = -(-sizes // capacity)
    nth = _spread(np.zeros_like(pieces), pieces)
    ends = np.append(0, np.minimum(np.repeat(np.cumsum(sizes) - sizes, pieces) + (nth + 1) * capacity, np.repeat(np.cumsum(sizes), pieces)))
    values = pa.Array.from_buffers(pa.large_binary(), len(nth), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(pieces)), pa.int32()), values.cast(pa.binary()))


def tokenised(docs: DataFrame, tokenizer: str, text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: the columns of ``docs`` but the text, and ``piece``, ``start``, ``length``, ``ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers. A document is its tokens
    and the end id; null counts as empty. Only documents over ``capacity`` are cut.
    """
    with open(tokenizer, encoding="utf-8") as file:
        rules = file.read()

    @F.arrow_udf("array<binary>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = PartEncoder(rules)
        for texts in batches:
            yield pa.concat_arrays([_cut(*encode(texts.slice(at, 1024)), capacity) for at in range(0, len(texts), 1024)] or [pa.array([], pa.list_(pa.binary()))])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "piece", "start", "length", "ids")]
    # The outer form keeps Spark from tokenising once more to look for documents without pieces.
    cut = docs.select(*kept, pieces(F.col(text)).alias("ids")).select(*kept, F.posexplode_outer("ids").alias("piece", "ids"))
    return cut.select(*kept, "piece", (F.col("piece").cast("long") * capacity).alias("start"), (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest items first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[item])
        fit = rooms >> n
        if fit:
            room = n + (fit & -fit).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        by_room[room - n].append(at)
        rooms |= 1 << (room - n)
    return bins


class _Fuller:
    """Bins with room by the lengths of their items; of each length, the bin with most room."""

    def __init__(self, capacity: int) -> None:
        self.places = np.arange(capacity + 1)
        self.room = np.full(capacity + 1, -capacity - 1)  # length 0 stands for taking nothing back
        self.bin = np.full(capacity + 1, -1)

    def add(self, number: int, lengths: np.ndarray, room: int) -> None:
        at = np.append(lengths, 0)
        at = at[self.room[at] < room]
        self.room[at], self.bin[at] = room, number

    def remove(self, number: int) -> None:
        self.room[self.bin == number] = -len(self.room)

    def best(self, given: np.ndarray) -> tuple[int, int, int]:
        """The exchange that moves most tokens: gain, index in ``given``, length taken back.

        A bin with room r and an item of length t can take any g in exchange where t < g <= t + r.
        The gain is largest for the smallest such t.
        """
        reach = np.maximum.accumulate(self.places + self.room)
        taken = np.searchsorted(reach, given)
        k = int((given - taken).argmax())
        return int(given[k] - taken[k]), k, int(taken[k])


def _given(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sums of one or two items of a bin, and the lengths of the two (0 for none)."""
    one, n = np.unique(lengths, return_counts=True)
    a, b = np.triu_indices(len(one))
    two = (a != b) | (n[a] > 1)
    pairs = np.stack([np.append(one, one[a[two]]), np.append(np.zeros_like(one), one[b[two]])])
    return pairs.sum(axis=0), pairs


def local_search(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Moves and swaps items between bins with room until no step is left.

    A step gives one or two items to a bin at least as full and takes at most one back, so that the
    fuller bin gets fuller. The sum of squared fills rises with each step, so the search ends.
    """
    bins = [list(b) for b in bins]
    fill = np.array([lengths[b].sum() for b in bins], np.int64)
    given: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # by bin, until its items change
    improved = True
    while improved:
        improved, fuller = False, _Fuller(capacity)
        open_bins = np.flatnonzero((fill > 0) & (fill < capacity))
        for low in open_bins[np.argsort(-fill[open_bins], kind="stable")].tolist():
            while bins[low]:
                if low not in given:
                    given[low] = _given(lengths[bins[low]])
                sums, pairs = given[low]
                gain, k, taken = fuller.best(sums)
                if gain <= 0:
                    break
                high = int(fuller.bin[taken])
                for n in pairs[:, k][pairs[:, k] > 0].tolist():
                    bins[high].append(bins[low].pop(lengths[bins[low]].tolist().index(n)))
                if taken:
                    bins[low].append(bins[high].pop(lengths[bins[high]].tolist().index(taken)))
                del given[low]
                given.pop(high, None)
                fill[high] += gain
                fill[low] -= gain
                improved = True
                fuller.remove(high)
                if fill[high] < capacity:
                    fuller.add(high, lengths[bins[high]], int(capacity - fill[high]))
            if bins[low]:
                fuller.add(low, lengths[bins[low]], int(capacity - fill[low]))
    return [b for b in bins if b]


def _placed(pieces: DataFrame, groups: int, first: int, capacity: int) -> DataFrame:
    """Packs ``id`` and ``length`` in some groups: sequence, offset, and whether the sequence is well filled.

    Sequences are numbered from ``first``, 2**20 numbers to a group.
    """
    def pack(table: pa.Table) -> pa.Table:
        group, ids, lengths = table["group"][0].as_py(), table["id"].to_numpy(), table["length"].to_numpy()
        order = np.argsort(ids)
        ids, lengths = ids[order], lengths[order]
        bins = local_search(best_fit(lengths, capacity), lengths, capacity)
        items = np.concatenate([np.array(b) for b in bins])
        sizes = np.array([len(b) for b in bins])
        before = np.cumsum(lengths[items]) - lengths[items]
        starts = before[np.cumsum(sizes) - sizes]
        fill = np.diff(np.append(starts, lengths.sum()))
        return pa.table({
            "id": ids[items], "length": lengths[items], "offset": before - np.repeat(starts, sizes),
            "sequence_id": np.repeat(np.arange(len(bins)), sizes) + (group << 20) + first,
            "good": np.repeat(fill >= WELL_FILLED * capacity, sizes),
        })

    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("id", F.lit(first)), F.lit(groups)))
    return grouped.groupBy("group").applyInArrow(pack, "id long, length long, offset long, sequence_id long, good boolean")


def pack(docs: DataFrame, tokenizer: str, text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """The pieces of ``tokenised`` with ``checksum`` (CRC-32 of ids), ``sequence_id`` and ``offset``.

    The pieces of a sequence follow one another without gaps from offset 0. An empty document is
    one piece with the end id alone; an empty table gives no sequences. New columns replace those
    of the same names.
    """
    pieces = tokenised(docs.drop("sequence_id", "offset"), tokenizer, text, capacity).withColumn("checksum", F.crc32("ids"))
    number = unused_name(pieces, "piece_id")
    pieces = stored(pieces.withColumn(number, F.monotonically_increasing_id()), "pieces")
    full = F.col("length") == capacity
    done = pieces.where(full).select(F.col(number).alias("id"), F.lit(0).cast("long").alias("offset"), (-F.col(number) - 1).alias("sequence_id"))
    left, first = pieces.where(~full).select(F.col(number).alias("id"), "length"), 0
    before = (left.count(), float("inf"))  # pieces left and their sequences
    while True:
        groups = max(1, -(-before[0] // GROUP))
        placed = stored(_placed(left.select("id", "length"), groups, first, capacity), "placed")
        rest = placed.where("not good")
        now = before if groups == 1 else tuple(rest.agg(F.count("*"), F.count_if(F.col("offset") == 0)).first())
        if now >= before:
            # Packed in one group, or no better than in the round before, whose sequences then stay.
            done = done.union((placed if groups == 1 else left).select("id", "offset", "sequence_id"))
            return pieces.join(done.withColumnRenamed("id", number), number).drop(number)
        done = done.union(placed.where("good").select("id", "offset", "sequence_id"))
        left, before, first = rest, now, first + (groups << 20)
