"""Passages and discovered identifiers against plain searches over small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import Row

from marketlake.llm.contamination import benchmark_overlaps
from marketlake.llm.language import UNKNOWN, identify, train_languages
from marketlake.llm.personal_data import trusted_candidates


def longest_overlap(document: list[str], item: list[str]) -> int:
    """Words of the longest aligned stretch that begins and ends with equal words, 80 % equal."""
    best = 0
    for shift in range(-len(item), len(document)):
        equal = [i for i in range(len(item)) if 0 <= i + shift < len(document) and item[i] == document[i + shift]]
        for a, first in enumerate(equal):
            for b in range(a, len(equal)):
                size = equal[b] - first + 1
                if 100 * (b - a + 1) >= 80 * size:
                    best = max(best, size)
    return best


def test_passages_with_changed_words(spark):
    pick, words = random.Random(3), [f"w{i}" for i in range(400)]
    items = [pick.sample(words, size) for size in (5, 9, 11, 12, 13, 20, 45) for _ in range(3)]
    documents = []
    for item in items * 8:
        start = pick.randrange(len(item))
        part = item[start : start + pick.randrange(3, len(item) + 1)] if pick.random() < 0.5 else item
        changed = [pick.choice(words) if pick.random() < pick.choice((0, 0.1, 0.25)) else w for w in part]
        documents.append(pick.choices(words, k=20) + changed + pick.choices(words, k=20))
    found = benchmark_overlaps(
        spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(documents)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"),
    ).collect()
    want = set()
    for at, document in enumerate(documents):
        for number, item in enumerate(items):
            if len(item) >= 12:
                if longest_overlap(document, item) >= min(13, len(item)):
                    want.add((at, number))
            elif any(document[i : i + len(item)] == item for i in range(len(document))):
                want.add((at, number))
    assert {(r.doc_id, r.item_id) for r in found} == want and len(want) > 60


def test_very_short_items_and_unspaced_scripts(spark):
    passage = "今天天气很好我们一起去公园散步吧"
    documents = [(1, "Yes!"), (2, "Oh yes it is."), (3, f"他说{passage}然后走了"), (4, None), (5, "..."), (6, "今天我们去")]
    items = [(1, "yes"), (2, passage), (3, ""), (4, None), (5, "?!")]
    found = benchmark_overlaps(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (3, 2)}


def test_trust_spreads_until_it_settles(spark):
    """A chain of contexts, each of which is only trusted once the one before it is."""
    graph = {("phone", f"seed {i}", True, "c0") for i in range(4)}
    for link in range(6):
        graph |= {("phone", f"found {link} {i}", False, f"c{at}") for i in range(4 if link else 1) for at in (link, link + 1)}
    graph |= {("phone", f"noise {i}", False, "c3") for i in range(1)} | {("card", f"x{i}", False, "d") for i in range(5)}
    trusted = {(kind, value) for kind, value, seed, _ in graph if seed}
    while True:
        more = set(trusted)
        for context in {g[3] for g in graph}:
            strings = [g[:2] for g in graph if g[3] == context]
            for kind in ("phone", "card"):
                support = sum(s in trusted and s[0] == kind for s in strings)
                if support >= 3 and 2 * support >= len(strings):
                    more |= {s for s in strings if s[0] == kind}
        if more == trusted:
            break
        trusted = more
    rows = spark.createDataFrame(sorted(graph), "kind string, value string, seed boolean, context string")
    found = {tuple(r) for r in trusted_candidates(spark, rows).collect()}
    assert found == {t for t in trusted if not t[1].startswith("seed")} and found


def test_numbers_are_no_letters(spark):
    model = train_languages(spark.createDataFrame([Row(text="some words", lang="en"), Row(text="des mots", lang="fr")]))
    names, scores = identify(["12 ½", "Ⅷ ² 7", "été", "", None], model)
    assert [n == UNKNOWN for n in names] == [True, True, False, True, True] and scores[0] == 0
