"""Near duplicates of documents and vectors against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np

from marketlake.llm import near_duplicates as N
from marketlake.llm.groups import connected_components
from marketlake.llm.near_duplicates import near_duplicates
from marketlake.llm.vector_duplicates import SignCodes, code_layout, near_duplicate_vectors


def components(ids, linked):
    """The smallest id reachable from each id, and its number of links."""
    group, links = {i: i for i in ids}, dict.fromkeys(ids, 0)
    pairs = [(a, b) for a in ids for b in ids if a < b and linked(a, b)]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in ids:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return group, links


def test_documents(spark, monkeypatch):
    # Made-up texts: families of edited copies, exact copies, short, empty and null texts.
    rnd = random.Random(5)
    texts = [None, "", "  ", "One two", "one\ttwo", "one two three four", "Ä b c d e"]
    for _ in range(12):
        words = [f"w{rnd.randint(0, 5000)}" for _ in range(rnd.randint(20, 120))]
        for _ in range(8):
            copy = list(words)
            for _ in range(rnd.randint(0, 5)):
                copy[rnd.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    def shingles(text, k=4):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()

    sets = [shingles(t) for t in texts]
    truth, _ = components(
        range(len(texts)), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    )
    rows = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    for blocks in (False, True):
        if blocks:  # force every group to be cut into blocks
            monkeypatch.setattr(N, "BUCKET_BLOCK", 1)
            monkeypatch.setattr(N, "FAMILY_BLOCK", 100)
        found = {r.doc_id: r for r in near_duplicates(spark, rows, words=4).collect()}
        assert {i: r.component_id for i, r in found.items()} == truth
        assert all(found[i].n_shingles == len(s) and found[i].kept == (truth[i] == i) for i, s in enumerate(sets))
    assert near_duplicates(spark, rows.limit(0)).count() == 0


def test_vectors(spark):
    random_numbers = np.random.default_rng(2)
    base = random_numbers.standard_normal((40, 16))
    noisy = np.concatenate([base + random_numbers.standard_normal(base.shape) * s for s in (0, 0.1, 0.2, 0.3)])
    vectors = [*noisy.tolist(), (noisy[0] * 2).tolist(), None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n_links string")
    unit = np.stack([v for v in vectors[:161]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    truth, links = components(range(len(vectors)), lambda a, b: b < 161 and close[a, b])
    found = {r.vec_id: (r.component_id, r.n_links) for r in near_duplicate_vectors(spark, rows).collect()}
    assert found == {i: (truth[i], links[i]) for i in truth}
    assert near_duplicate_vectors(spark, rows.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame([*zip(order, order[1:]), (900, 901), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(spark, edges).collect()}
    assert found == {**dict.fromkeys(order, 0), 900: 900, 901: 900}


def test_estimates_are_unbiased_and_bounds_hold():
    random_numbers = np.random.default_rng(4)
    base = random_numbers.standard_normal((150, 64))
    near = np.concatenate([base + random_numbers.standard_normal(base.shape) * s for s in (0, 0.2, 0.3, 0.33)])
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    codes = SignCodes(64, *code_layout(10**6))
    packed, factors = codes.encode(unit)
    first, second, noise = codes.estimators(packed, factors)
    error = first @ second.T - unit @ unit.T
    assert abs(error.mean()) < 0.002
    linked, possible = unit @ unit.T >= 0.95, codes.possible(first, second, noise, 0.95)
    assert possible[linked].all() and possible.mean() < 3 * linked.mean()
