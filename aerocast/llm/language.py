"""Language identification of whole and mixed-language texts.

Each word gets a score in each language from its letter triples. The script of a word, told by
ranges of its first letter, first narrows the languages that can have written it. A Viterbi pass
with a penalty for each change of language then labels the words, so that a text falls into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aerocast.llm.hashing import Tokens, tokens

UNDETERMINED = "und"
BUCKETS = 1 << 16
#: A model is fitted on about this many texts of each language at most.
PER_LANGUAGE = 4_000
#: Loss of log-likelihood that a change of language must make up for.
SWITCH = 12.0
#: Scripts by the first byte of a letter in UTF-8: Latin, Greek, Cyrillic, Armenian and Hebrew,
#: Arabic, scripts of South and South-East Asia, kana and other East Asian, Han, Hangul, the rest.
SCRIPT_STARTS = (0x41, 0xCD, 0xD0, 0xD4, 0xD8, 0xE0, 0xE3, 0xE4, 0xEA, 0xEE)
#: A script is one of a language's own if at least this share of the language's words is in it.
LEAST_SCRIPT_SHARE = 0.01


def _scripts(t: Tokens) -> np.ndarray:
    """The script of each token's first letter; -1 for digits and symbols."""
    first = t.data[t.start]
    mixed = np.flatnonzero(~t.symbol & (first < 0x41))  # They begin with a digit.
    if len(mixed):
        letters = np.append(np.flatnonzero(t.data >= 0x41), len(t.data))
        at = letters[np.searchsorted(letters, t.start[mixed])]
        there = at < t.end[mixed]
        first[mixed[there]] = t.data[at[there]]
    return np.where(t.symbol | (first < 0x41), -1, np.searchsorted(SCRIPT_STARTS, first, "right") - 1)


def _triples(t: Tokens) -> np.ndarray:
    """Bucket of the three bytes around each byte; a word's edges count as spaces."""
    d = t.data.astype(np.uint32)
    before, after = np.append(np.uint32(32), d[:-1]), np.append(d[1:], np.uint32(32))
    before[t.start] = 32
    after[t.end - 1] = 32
    code = (before << np.uint32(16) | d << np.uint32(8) | after) * np.uint32(2654435769)
    return code >> np.uint32(16)


@dataclass(frozen=True)
class Model:
    """What each language's words look like."""

    languages: list[str]
    triples: np.ndarray  #: log-probability by language and bucket
    scripts: np.ndarray  #: whether a script (row) is one of a language's own (column)

    def word_scores(self, t: Tokens) -> np.ndarray:
        """Log-likelihood by word and language; languages of other scripts are out of the question."""
        at, scores = _triples(t), np.empty((len(t.start), len(self.languages)), np.float32)
        sums = np.zeros(len(at) + 1)
        for k, table in enumerate(self.triples):
            np.cumsum(table[at], out=sums[1:])
            scores[:, k] = sums[t.end] - sums[t.start]
        script = _scripts(t)
        scores[script < 0] = 0
        own = self.scripts[script]
        scores[(script >= 0)[:, None] & ~own & own.any(axis=1, keepdims=True)] -= 1000
        return scores


def _best(before: np.ndarray, switch: float) -> tuple[np.ndarray, np.ndarray]:
    """For each language now (last axis), the best value before it and the language it came from."""
    best = before.argmax(axis=-1)[..., None]
    other = np.take_along_axis(before, best, axis=-1) - np.float32(switch)
    change = other > before
    return np.where(change, other, before), np.where(change, best, np.arange(before.shape[-1])).astype(np.int16)


def viterbi(scores: np.ndarray, first: np.ndarray, size: np.ndarray, switch: float = SWITCH, piece: int = 128) -> np.ndarray:
    """The best language of each word, for many texts at once.

    Text i has ``size[i]`` words from ``first[i]``; the texts follow one another without gaps.
    Texts are cut into pieces. All pieces are solved side by side for each language that may
    have come before them, and then joined, so that a long text needs few steps more than a
    short one; the labels are those of a single pass.
    """
    n_languages = scores.shape[1]
    pieces = -(-size // piece)
    text = np.repeat(np.arange(len(size)), pieces)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at, length = first[text] + nth * piece, np.minimum(piece, size[text] - nth * piece)

    order = np.argsort(-length, kind="stable")
    active = np.searchsorted(-length[order], -np.arange(piece), "left")
    value = np.full((len(text), n_languages, n_languages), -1e9, np.float32)
    value[:, np.arange(n_languages), np.arange(n_languages)] = 0
    came = np.empty((len(scores), n_languages, n_languages), np.int16)
    for k in range(piece):
        rows = order[: active[k]]
        value[rows], came[at[rows] + k] = _best(value[rows], switch)
        value[rows] += scores[at[rows] + k][:, None, :]

    ends = np.zeros((len(size), n_languages), np.float32)
    entry = np.empty((len(text), n_languages), np.int16)
    by_nth = np.argsort(nth, kind="stable")
    steps = np.split(by_nth, np.flatnonzero(np.diff(nth[by_nth])) + 1) if len(text) else []
    for rows in steps:
        joined = ends[text[rows]][:, :, None] + value[rows]
        entry[rows] = joined.argmax(axis=1)
        ends[text[rows]] = joined.max(axis=1)
    last, state = np.empty(len(text), np.int64), ends.argmax(axis=1)
    before = np.empty(len(text), np.int64)
    for rows in reversed(steps):
        last[rows] = state[text[rows]]
        before[rows] = state[text[rows]] = entry[rows, last[rows]]

    label = np.empty(len(scores), np.int16)
    for k in range(piece - 1, -1, -1):
        rows = order[: active[k]]
        word = at[rows] + k
        label[word] = last[rows]
        last[rows] = came[word, before[rows], last[rows]]
    return label


def fit(examples: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Counts letter triples and scripts in a bounded set of texts of known language."""
    languages = [r[0] for r in examples.select(lang).distinct().orderBy(lang).collect()]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for b in batches:
            of = np.array(b.column(1).to_pylist())
            for t in tokens(b.column(0)):
                triples, script, spoken = _triples(t), _scripts(t), of[t.text]
                inside = np.zeros(len(t.data) + 1, np.int32)
                inside[t.start] += 1
                inside[t.end] -= 1
                length = t.end - t.start
                for value in np.unique(spoken):
                    words = (spoken == value) & (script >= 0)
                    at = np.repeat(t.start[words] - np.append(0, np.cumsum(length[words]))[:-1], length[words]) + np.arange(length[words].sum())
                    both = np.append(np.bincount(triples[at], minlength=BUCKETS), np.bincount(script[words], minlength=len(SCRIPT_STARTS)))
                    total[value] = total.get(value, 0) + both
        for value, n in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([value]), pa.array([n.astype(np.int64).tobytes()])], ["lang", "n"])

    counts = np.zeros((len(languages), BUCKETS + len(SCRIPT_STARTS)))
    for value, n in examples.select(text, lang).mapInArrow(counted, "lang string, n binary").toLocalIterator():
        counts[languages.index(value)] += np.frombuffer(n, np.int64)
    triples, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    return Model(languages, np.log(triples / triples.sum(axis=1, keepdims=True)).astype(np.float32),
                 (scripts >= LEAST_SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=1, keepdims=True))).T)


def with_language(docs: DataFrame, model: Model, text: str = "text", out: str = "language") -> DataFrame:
    """``docs`` with a struct of the main language, its share of the letters, and the spans.

    A span is a run of words of one language, given by its language and its number of words
    (runs of digits or symbols count as words). Texts that are null or have no letter get
    ``und``, share 0 and no spans. A column named like ``out`` is replaced.
    """
    kind = "struct<main:string, share:double, spans:array<struct<lang:string, words:int>>>"

    @F.arrow_udf(kind)
    def labelled(texts: pa.Array) -> pa.Array:
        letters = np.zeros((len(texts), max(1, len(model.languages))))
        span_text, span_lang, span_words = ([np.zeros(0, np.int64)] for _ in range(3))
        for t in tokens(texts) if model.languages else ():
            if not len(t.text):
                continue
            rows, first, size = np.unique(t.text, return_index=True, return_counts=True)
            label = viterbi(model.word_scores(t), first, size)
            weight = np.where(_scripts(t) >= 0, t.end - t.start, 0)
            letters += np.bincount(t.text * letters.shape[1] + label, weight, letters.size).reshape(letters.shape)
            edge = np.flatnonzero(np.append(True, (label[1:] != label[:-1]) | (t.text[1:] != t.text[:-1])))
            span_text.append(t.text[edge])
            span_lang.append(label[edge].astype(np.int64))
            span_words.append(np.diff(np.append(edge, len(label))))
        known = letters.sum(axis=1) > 0
        names = np.array([*model.languages, UNDETERMINED], object)
        main = names[np.where(known, letters.argmax(axis=1), -1)]
        share = letters.max(axis=1) / np.maximum(1, letters.sum(axis=1))
        of, lang, words = map(np.concatenate, (span_text, span_lang, span_words))
        keep = known[of]
        ends = np.append(0, np.cumsum(np.bincount(of[keep], minlength=len(texts)))).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(names[lang[keep]], pa.string()), pa.array(words[keep].astype(np.int32))], ["lang", "words"])
        return pa.StructArray.from_arrays([pa.array(main, pa.string()), pa.array(share), pa.ListArray.from_arrays(pa.array(ends), spans)], ["main", "share", "spans"])

    return docs.withColumn(out, labelled(F.col(text)))
