"""Text classifiers: held-out accuracy on small made-up texts, and odd rows."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from aerocast.llm import examples, hashing, language, quality, toxicity

ODD = [None, "", " \n", "!!!", "é" * 3000, "word " * 30_000]


def sentences(words, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=rng.randint(8, 40))) for _ in range(n)]


def test_tokens_do_not_depend_on_stretches():
    texts = pa.array(["Ab cd,ef", None, "", "x" * 50, "É ab  CD", "a b " * 40])
    whole = [t.hashes().tolist() for t in hashing.tokens(texts)]
    cut = [t.hashes().tolist() for t in hashing.tokens(texts, 64)]
    assert list(itertools.chain(*whole)) == list(itertools.chain(*cut))
    first, = hashing.tokens(pa.array(["Ab cd", "CD ab"]))
    assert first.hashes()[0] == first.hashes()[3] != first.hashes()[1] == first.hashes()[2]


def test_quality_separates_held_out_texts(spark):
    words = [f"{a}{b}" for a in ("ba", "ne", "to", "ri") for b in ("la", "mo", "st", "n")]
    good, bad = sentences(words, 120, 1), [t.replace(" ", " ## ") for t in sentences(words, 120, 2)]
    rows = [(t, 1) for t in good[:80]] + [(t, 0) for t in bad[:80]]
    weights = quality.fit(spark.createDataFrame(rows, "text string, quality int"))
    tests = [(t,) for t in good[80:] + bad[80:] + ODD]
    scores = [r.score for r in quality.with_score(spark.createDataFrame([(*t, "old") for t in tests], "text string, score string"), weights).collect()]
    assert min(scores[:40]) > 0.5 > max(scores[40:80])
    assert all(0 <= s <= 1 for s in scores)
    assert not quality.fit(spark.createDataFrame([], "text string, quality int")).any()


def test_toxicity_finds_inflected_words_in_long_texts(spark):
    """``vilbo`` stands for a family of toxic words; it is made up for the test."""
    words = [f"{a}{b}{c}" for a in ("ba", "ne", "to") for b in ("la", "mo") for c in ("st", "n", "ve")]
    clean = sentences(words, 200, 3)
    toxic = [f"{t} vilbo{end} {t} vilbo" for t, end in zip(sentences(words, 100, 4), itertools.cycle(("r", "st", "ns")))]
    model = toxicity.fit(spark.createDataFrame([(t, 0) for t in clean[:150]] + [(t, 1) for t in toxic], "text string, toxic int"))
    tests = [*clean[150:], "vilboxx and vilbo", " ".join(clean) + " vilbos vilbo", *ODD]
    got = [r.severity for r in toxicity.with_severity(spark.createDataFrame([(t,) for t in tests], "text string"), model).collect()]
    assert max(got[:50]) < model.toxic_from <= min(got[50:52])
    assert max(got[52:]) < model.toxic_from and (np.diff(model.thresholds) >= 0).all()
    none = toxicity.fit(spark.createDataFrame([("a b", 0)], "text string, toxic int"))
    assert none.above(pa.array(["a b", None])).max() < 0.01


def brute_viterbi(scores, switch):
    paths = itertools.product(range(scores.shape[1]), repeat=len(scores))
    return max(sum(s[k] for s, k in zip(scores, p)) - switch * sum(a != b for a, b in zip(p, p[1:])) for p in paths)


@pytest.mark.parametrize("piece", [2, 3, 100])
def test_viterbi_finds_the_best_labels(piece):
    rng = np.random.default_rng(5)
    size = np.array([1, 7, 4, 6])
    scores, first = rng.normal(0, 3, (size.sum(), 3)).astype(np.float32), np.cumsum(size) - size
    label = language.viterbi(scores, first, size, 2.0, piece)
    for at, n in zip(first, size):
        own, s = label[at : at + n], scores[at : at + n]
        assert s[np.arange(n), own].sum() - 2.0 * (np.diff(own) != 0).sum() == pytest.approx(brute_viterbi(s, 2.0), abs=1e-4)


def test_language_spans_of_mixed_texts_and_scripts(spark):
    a, b = ["thing", "with", "that", "wheth"], ["ción", "para", "niño", "llave"]
    known = [(t, "en") for t in sentences(a, 40, 6)] + [(t, "es") for t in sentences(b, 40, 7)] + [("слово дело время", "ru")] * 5
    model = language.fit(spark.createDataFrame(known, "text string, lang string"))
    tests = ["that thing with " * 6 + "para ción llave " * 4, "время", *ODD]
    got = [r.language for r in language.with_language(spark.createDataFrame([(t,) for t in tests], "text string"), model).collect()]
    assert [(s.lang, s.words) for s in got[0].spans] == [("en", 18), ("es", 12)] and got[0].main == "en"
    assert got[1].main == "ru"
    assert [(g.main, g.share, g.spans) for g in got[2:6]] == [("und", 0.0, [])] * 4
    assert sum(s.words for s in got[-1].spans) == 30_000


def test_samples_are_bounded_and_leave_out_near_copies(spark):
    labels = spark.createDataFrame([(k, k % 10 == 0) for k in range(4000)] + [(None, None)], "doc_id long, good boolean")
    n = dict(examples.sampled(labels, "good", 400).groupBy("good").count().collect())
    assert n[True] == 400 and 300 < n[False] < 500
    docs = spark.createDataFrame([(2, "a b c d e"), (1, "a b c d e"), (3, "x y z"), (10, "a b c d e")], "doc_id long, text string")
    got = examples.with_texts(labels, docs, "doc_id", "text").collect()
    assert sorted((r.doc_id, r.text, r.good) for r in got) == [(1, "a b c d e", False), (3, "x y z", False), (10, "a b c d e", True)]


def test_samples_keep_texts_that_share_only_a_common_phrase(spark):
    rng = random.Random(8)
    docs = [(k, "at the same time " + " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(6))) for k in range(400)]
    labels = spark.createDataFrame([(k, 0) for k in range(400)], "doc_id long, toxic int")
    assert examples.with_texts(labels, spark.createDataFrame(docs, "doc_id long, text string"), "doc_id", "text").count() > 390


def test_words_that_begin_with_a_digit_have_a_language(spark):
    rows = [("the cat and the dog", "en"), ("el perro y la gata", "es")] * 3
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    texts = ["1st", "3D 2nd 4x4", "(1a)", "12 3.4", "1\u00e9", ""]
    got = language.with_language(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string"), model)
    assert [r.language.main == language.UNDETERMINED for r in got.orderBy("k").collect()] == [False, False, False, True, False, True]
