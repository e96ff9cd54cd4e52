"""Ranked search, whitening and phrase fingerprints against plain versions of the same rules."""

import hashlib
import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from aerocast.llm import jobs, neighbours, phrases, search, whitening

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_ranks(docs, queries, k):
    lower = {c: c + 32 for c in range(65, 91)}
    counts = [(key, Counter(WORD.findall((text or "").translate(lower)))) for key, text in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    out = set()
    for item, text in queries:
        scores = []
        for key, c in counts:
            norm = 75 + 25 * sum(c.values()) * n // max(total, 1)
            score = 0
            for term in WORD.findall((text or "").translate(lower)):
                if c[term]:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in other for _, other in counts) + 1)))
                    score += w * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * norm))
            scores.append((-score, key))
        out |= {(item, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k]) if score < 0}
    return out


@pytest.mark.parametrize("segment", [40, search.SEGMENT])
def test_ranks_match_brute_force(spark, monkeypatch, segment):
    monkeypatch.setattr(search, "SEGMENT", segment)
    monkeypatch.setattr(search, "CHUNK", 100)
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice("aaaabbbccdefgh") + rng.choice("1112é") + rng.choice(["", "", "x"]) for _ in range(n))
    docs = [(k, text(rng.choice([0, 3, 20, 90]))) for k in range(400)] + [(400, None), (401, "?! .."), (402, "w" * 5000 + "-A1"), (403, "A1 " * 3000)]
    docs += [(500 + k, docs[7][1]) for k in range(30)]
    queries = [(k, text(8)) for k in range(12)] + [(50, docs[7][1]), (51, None), (52, ""), (53, "absent"), (54, "a1 A1 a1, b2"), (55, "w" * 5000)]
    rows = spark.createDataFrame([(*r, 1.0) for r in docs], "doc_id long, text string, score double").repartition(3)
    got = search.rank(rows, spark.createDataFrame(queries, "item_id long, text string"), k=7).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_ranks(docs, queries, 7)


def test_queries_in_blocks_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two"), (2, "two three"), (None, "two")], "doc_id long, text string")
    queries = spark.createDataFrame([(k, t) for k, t in enumerate(["one", "three two", "two", "two"])], "item_id long, text string")
    whole = sorted(map(str, search.rank(docs, queries).collect()))
    monkeypatch.setattr(search, "QUERY_CHARACTERS", 5)
    assert sorted(map(str, search.rank(docs, queries).collect())) == whole and len(whole) == 10
    assert search.rank(docs.limit(0), queries).count() == 0 and search.rank(docs, queries.limit(0)).count() == 0


def test_ranked_documents_match_their_sql(spark, small_dir):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small_dir}/{name}.parquet')")
    assert sorted(tuple(r) for r in jobs.rank_documents(spark, small_dir).collect()) == sorted(con.execute(jobs.RANKED_DOCUMENTS_SQL).fetchall())


def test_whitened_vectors_match_eigenvectors(spark):
    rng = np.random.default_rng(6)
    x = rng.integers(-300, 300, (500, 6)) @ rng.integers(-3, 4, (6, 6)) + 50
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, x[0].tolist()), (901, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<long>").repartition(4)
    model = whitening.fit(vectors.where("v is not null"), "v", components=3)
    different = np.unique(x, axis=0).astype(float)
    variances, directions = np.linalg.eigh(np.cov(different.T, bias=True))
    assert model.n == len(different) and model.sums.tolist() == different.sum(axis=0).tolist()
    assert np.allclose(model.variances, variances[::-1][:3], rtol=1e-10) and np.isclose(model.total_variance, variances.sum())
    assert model.identity_error < 1e-10
    got = {r.vec_id: r.whitened for r in whitening.with_whitened(vectors, "v", model).collect()}
    want = (x - different.mean(axis=0)) @ directions[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    assert np.allclose(np.abs([got[k] for k in range(len(x))]), np.abs(want), atol=1e-9)
    assert got[900] == got[0] and got[901] is None


def test_whitening_of_vectors_that_vary_in_few_directions(spark):
    def fit(rows):
        return whitening.fit(spark.createDataFrame([(r,) for r in rows], "v array<long>"), "v")

    line = fit([[k, 2 * k, 7, 0] for k in range(50)])
    assert len(line.variances) == 1 and np.isclose(line.variances[0], 5 * np.var(range(50))) and line.identity_error < 1e-6
    for rows in ([], [[1, 2]], [[1, 2], [1, 2]]):
        model = fit(rows)
        assert len(model.variances) == 0
        vectors = spark.createDataFrame([([1, 2],)], "v array<long>")
        assert not rows or whitening.with_whitened(vectors, "v", model).first().whitened == []


def test_phrases_and_likeness(spark):
    assert phrases.phrases("aababcab") == {"a", "ab", "abc"} and phrases.phrases("") == set()
    rng = random.Random(7)
    text = lambda n: " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) + str(rng.randint(0, 99)) for _ in range(n))
    long, short = text(3000), text(20)
    pairs = [(long, long), (long, long[: len(long) // 2] + text(1500)), (long, text(3000)), (short, short[:50] + "!"), ("", ""), ("", "a"), (None, ""), ("spam" * 50_000, "é"), (long, short)]
    rows = spark.createDataFrame(pairs, "a string, b string").withColumn("found", phrases.fingerprints("a", "b"))
    for r in rows.withColumn("likeness", phrases.likeness(F.col("found")[0], F.col("found")[1])).collect():
        a, b = phrases.phrases(r.a or ""), phrases.phrases(r.b or "")
        share = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(r.likeness - share) < (1e-9 if len(a | b) <= phrases.HASHES else 0.15)


def test_documents_meet_the_next_one_across_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET", 2000)
    rng = random.Random(8)
    docs = [(k * k, "é" * rng.randint(0, 40) + "x" * rng.randint(0, 40)) for k in range(1, 400)] + [(-5, None), (3, "odd" * 501)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.fingerprint_documents(spark, str(tmp_path)).collect()}
    order = sorted(((k, t or "") for k, t in docs), reverse=True)
    assert len(got) == len(docs)
    for (key, text), (after, start) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + start[:half]
        assert (got[key].n_chars, got[key].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert got[key].near_next == 1.0 or got[key].fingerprint != got[after].fingerprint
