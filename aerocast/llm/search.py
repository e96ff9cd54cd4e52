"""Ranked full-text search: the best documents for each query text.

Terms are runs of letters, digits and non-ASCII characters, with A-Z in small letters. A rare term
weighs more than a common one, and a repeated one counts less each time, the less the longer the
document is. All scores are whole numbers, so that equal texts tie exactly.

The terms of the queries are counted in every document once. Tasks then search their documents
side by side. Short posting lists are summed term by term into accumulators; these act as one more
bounded list in a document-by-document pass over the long lists, which skips all blocks of
documents that cannot reach the best ones known so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from aerocast.llm.hashing import KIND, LOWER, WORD, mixed, power_series, text_bytes, whole_runs
from aerocast.llm.storage import stored

#: Characters of query texts that are searched together. More queries take more passes.
QUERY_CHARACTERS = 1 << 20
#: Postings that a task holds in memory at once.
SEGMENT = 2_000_000
#: Documents whose scores are bounded together.
BLOCK = 64
#: Bytes of text read at once, unless a single word is longer.
CHUNK = 1 << 20


def terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The terms of all texts of a column, in order: row of the text and 64-bit hash of the term."""
    data, offsets = text_bytes(column)
    powers = None
    for at, cut in whole_runs(data, offsets, KIND == WORD, CHUNK):
        word, small = KIND[data[at:cut]] == WORD, LOWER[data[at:cut]]
        edge = np.append(True, word[1:] != word[:-1])
        edge[offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, cut)] - at] = True
        edges = np.append(np.flatnonzero(edge), len(word))
        start, end = edges[:-1][word[edges[:-1]]], edges[1:][word[edges[:-1]]]
        if powers is None or len(powers[0]) < len(small):
            powers = power_series(len(small))
        sums = np.zeros(len(small) + 1, np.uint64)
        np.cumsum((small + np.uint64(1)) * powers[0][: len(small)], out=sums[1:])
        yield np.searchsorted(offsets, start + at, "right") - 1, mixed((sums[end] - sums[start]) * powers[1][start])


def _counted(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text, and how often it holds which terms of the sorted vocabulary: text, term, times."""
    lengths, codes, times = np.zeros(len(column), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for text, term in terms(column):
        lengths += np.bincount(text, minlength=len(column))
        if len(vocabulary):
            place = np.minimum(np.searchsorted(vocabulary, term), len(vocabulary) - 1)
            seen = vocabulary[place] == term
            code, n = np.unique(text[seen] * len(vocabulary) + place[seen], return_counts=True)
            codes.append(code)
            times.append(n)
    # A text may be read in several chunks.
    code, place = np.unique(np.concatenate(codes), return_inverse=True)
    total = np.zeros(len(code), np.int64)
    np.add.at(total, place, np.concatenate(times))
    return lengths, code // max(1, len(vocabulary)), code % max(1, len(vocabulary)), total


def _postings(docs: DataFrame, key: str, text: str, vocabulary: np.ndarray) -> DataFrame:
    """``doc``, ``n`` (all its terms), ``terms`` and ``times`` of every document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, owner, term, times = _counted(batch.column(1), vocabulary)
            ends = pa.array(np.append(0, np.cumsum(np.bincount(owner, minlength=len(lengths)))), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(lengths),
                pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(times)),
            ], ["doc", "n", "terms", "times"])

    schema = f"doc {docs.schema[key].dataType.simpleString()}, n long, terms array<int>, times array<long>"
    return docs.select(key, F.col(text).cast("string")).mapInArrow(count, schema)


@dataclass
class Corpus:
    """What the scores need to know of all documents: those with terms, their terms, and term weights."""

    documents: int
    length: int
    weights: np.ndarray

    def norm(self, n: np.ndarray) -> np.ndarray:
        return 75 + 25 * n * self.documents // max(1, self.length)


def weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of ``documents`` documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Segment:
    """Posting lists of some documents, which are numbered by ascending key.

    A long list keeps a value for each document, so that it can jump to any of them, and its
    greatest value in each block of documents.
    """

    def __init__(self, batch: pa.RecordBatch, corpus: Corpus) -> None:
        order = pc.sort_indices(batch.column(0), null_placement="at_start")
        rank = np.empty(len(batch), np.int64)
        rank[order.to_numpy()] = np.arange(len(batch))
        self.keys = batch.column(0).take(order)
        lists = batch.column(2)
        doc = np.repeat(np.arange(len(batch)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        term, times = lists.flatten().to_numpy(), batch.column(3).flatten().to_numpy()
        norm = corpus.norm(batch.column(1).to_numpy())[doc]
        value = corpus.weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm))
        by_term = np.lexsort((rank[doc], term))
        self.docs, self.values = rank[doc][by_term], value[by_term]
        self.ends = np.searchsorted(term[by_term], np.arange(len(corpus.weights) + 1))
        self.blocks, self.long = -(-len(batch) // BLOCK), {}

    def is_long(self, term: int) -> bool:
        return 8 * (self.ends[term + 1] - self.ends[term]) > len(self.keys)

    def short_list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.ends[term], self.ends[term + 1])
        return self.docs[part], self.values[part]

    def long_list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The values of all documents and the greatest of each block."""
        if term not in self.long:
            docs, values = self.short_list(term)
            dense = np.zeros(self.blocks * BLOCK, np.int64)
            dense[docs] = values
            self.long[term] = dense, dense.reshape(-1, BLOCK).max(axis=1)
        return self.long[term]

    def search(self, query: dict[int, int], least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the best ``k`` that reach ``least``, best first.

        ``query`` says how often it holds which term.
        """
        sums = np.zeros(self.blocks * BLOCK, np.int64)
        for term, times in query.items():
            if not self.is_long(term):
                docs, values = self.short_list(term)
                sums[docs] += times * values
        lists = [(times, *self.long_list(term)) for term, times in query.items() if self.is_long(term)]
        lists.sort(key=lambda x: -x[0] * int(x[2].max()))
        bound = sums.reshape(-1, BLOCK).max(axis=1)
        for times, _, most in lists:
            bound = bound + times * most
        # Sums of the short lists alone are scores reached at least.
        least = max(least, 1, _kth(sums, k))
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        ahead, stride = np.flatnonzero(bound >= least), 8
        while len(ahead):
            here, ahead, stride = ahead[:stride], ahead[stride:], 2 * stride
            docs = (here[bound[here] >= least, None] * BLOCK + np.arange(BLOCK)).ravel()
            score, left = sums[docs], sum(times * int(most.max()) for times, _, most in lists)
            for times, values, most in lists:
                able = score + left >= least
                docs = docs[able]
                score = score[able] + times * values[docs]
                left -= times * int(most.max())
            able = score >= least
            found, scores = np.append(found, docs[able]), np.append(scores, score[able])
            least = max(least, _kth(scores, k))
        order = np.lexsort((found, -scores))[:k]
        return found[order], scores[order]


def _kth(scores: np.ndarray, k: int) -> int:
    """The k-th greatest score, 0 if there are fewer."""
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Record batches put together until they hold enough postings to search."""
    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += len(batch) + len(batch.column(2).flatten())
        if postings >= SEGMENT:
            yield pa.concat_batches(held)
            held, postings = [], 0
    if held:
        yield pa.concat_batches(held)


def _search(postings: DataFrame, queries: list[dict[int, int]], corpus: Corpus, k: int) -> DataFrame:
    """``query`` (its number), ``doc`` and ``score``: the best ``k`` of each task's documents at least."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * len(queries)
        for batch in _segments(batches):
            segment, found = Segment(batch, corpus), []
            for number, query in enumerate(queries):
                docs, scores = segment.search(query, _kth(best[number], k), k)
                best[number] = np.sort(np.append(best[number], scores))[-k:]
                found.append((np.full(len(docs), number), docs, scores))
            if found:
                number, docs, scores = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(number), segment.keys.take(pa.array(docs)), pa.array(scores)], ["query", "doc", "score"])

    schema = f"query long, doc {postings.schema['doc'].dataType.simpleString()}, score long"
    return postings.mapInArrow(search, schema)


def _best_rows(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their ``rank``; many tasks share the first cut."""
    order = [F.desc("score"), F.asc("doc")]
    part = F.pmod(F.xxhash64("doc", "score"), F.lit(64))
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("query", part).orderBy(*order))).where(F.col("rank") <= k)
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)


def rank(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """``query_key``, ``rank`` (from 1), ``key`` and ``score`` of the ``k`` best documents of each query.

    Only documents that share a term with the query are ranked; of equal scores the smaller key comes
    first, null before all others. Null texts have no terms. Each query row is ranked by itself, but
    equal rows count once; repeated documents are ranked one after the other. No other column of
    either table matters. ``query_key`` and ``key`` must differ.

    Queries are collected in blocks of about ``QUERY_CHARACTERS``, each of which reads the documents
    once; posting lists stay with the tasks.
    """
    spark = docs.sparkSession
    queries = queries.select(F.col(query_key).alias("key"), F.col(query_text).alias("text")).where("text IS NOT NULL").distinct()
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // QUERY_CHARACTERS
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block).collect()
        owner, term = (np.concatenate(x) for x in zip((np.zeros(0, np.int64), np.zeros(0, np.uint64)), *terms(pa.array([r.text for r in rows], pa.string()))))
        vocabulary = np.unique(term)
        postings = stored(_postings(docs, key, text, vocabulary), "postings")
        total = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[r.term] = r["count"]
        corpus = Corpus(total[0], total[1], np.array([weight(total[0], int(n)) for n in holding], np.int64))
        asked: list[dict[int, int]] = [{} for _ in rows]
        for query, place in zip(owner.tolist(), np.searchsorted(vocabulary, term).tolist()):
            asked[query][place] = asked[query].get(place, 0) + 1
        names = spark.createDataFrame([(number, r.key) for number, r in enumerate(rows)], f"query long, key {queries.schema['key'].dataType.simpleString()}")
        found.append(_best_rows(_search(postings, asked, corpus, k), k).join(names, "query"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out.select(F.col("key").alias(query_key), "rank", F.col("doc").alias(key), "score")
