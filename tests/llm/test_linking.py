"""Near-duplicate operators and connected components against brute force."""

import numpy as np
import pytest
import xxhash

from aerocast.llm import components, embeddings, simhash


def brute_components(keys, links):
    root = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7), (5, 4)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == brute_components({n for link in links for n in link}, links)
    assert components.components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def brute_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_matches_brute_force_on_odd_texts(spark):
    base = " ".join(f"word{k % 37} Item{k * k % 91}" for k in range(400))
    texts = [base, base.replace("word5", "word6", 1), base.upper(), base, "", None, "one", "one two", "É é x\ty", "spam " * 5000, " \n "]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(None, "one", "x"), (3, base, "x")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    want = {k: brute_fingerprint(t) for k, t in enumerate(texts)}
    assert len(got) == len(rows)
    links = [(a, b) for a in want for b in want if (want[a] ^ want[b]).bit_count() <= 2]
    root = brute_components(want, links)
    for r in got:
        key = 6 if r.doc_id is None else r.doc_id  # the row without a key has the text of row 6
        assert (r.fingerprint % (1 << 64), r.component_id) == (want[key], root[key])


@pytest.mark.parametrize("large", [False, True])
def test_links_within_a_cell_join_all_that_are_close(large):
    rng = np.random.default_rng(1)
    value = np.unique(np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, 40, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 40, np.uint64)) for c in rng.integers(0, 1 << 63, 6).astype(np.uint64)]))
    a, b = simhash._shared_neighbours(value) if large else simhash._close_pairs(np.zeros(len(value), int), value, 2)
    near = np.bitwise_count(value[:, None] ^ value) <= 2
    want = brute_components(range(len(value)), list(zip(*np.nonzero(near))))
    assert components.roots(len(value), a, b).tolist() == list(want.values())


def test_fingerprints_two_bits_apart_share_a_cell(spark):
    rng = np.random.default_rng(2)
    first = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 300)).astype(np.uint64)
    pairs = spark.createDataFrame([(int(a), int(b)) for a, b in zip(first.view(np.int64), (first ^ flips[0] ^ flips[1]).view(np.int64))], "a long, b long")
    assert all(set(r[0]) & set(r[1]) for r in pairs.select(simhash._cells("a"), simhash._cells("b")).collect())


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = np.concatenate([c + 0.04 * rng.normal(size=(25, 16)) for c in centres]).astype(np.float32)
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)]
    rows += [(900, rows[0][1], 0), (901, rows[0][1], 0), (902, None, 0), (903, [0.0] * 16, 0), (904, [None] * 16, 0), (905, [float("nan")] * 16, 1), (906, rows[0][1], None), (907, [1.0, 2.0], 0)]
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, v array<float>, label int"), "vec_id", "v", "label").collect()}
    able = {k: (np.array(v, float) / np.linalg.norm(v), y) for k, v, y in rows if k < 902}
    links = [(a, b) for a in able for b in able if a != b and able[a][1] == able[b][1] and able[a][0] @ able[b][0] >= 0.98]
    root = brute_components([r[0] for r in rows], links)
    for k, _, _ in rows:
        assert (got[k].n_links, got[k].component_id, got[k].kept) == (sum(a == k for a, _ in links), root[k], root[k] == k)


def test_cells_reach_every_neighbour():
    rng = np.random.default_rng(4)
    unit = rng.normal(size=(600, 8))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    centroids = embeddings.fit_centroids(unit, 9)
    own, near = embeddings.cells_of(unit, centroids, 0.9)
    a, b = np.nonzero(unit @ unit.T >= 0.9)
    assert near[a, own[b]].all()
    assert not near.all()
