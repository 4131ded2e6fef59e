"""Benchmark passages against comparing every window of every document."""

import random
from collections import Counter

from vitrine.llm.decontaminate import benchmark_matches


def shingles(words):
    if len(words) < 5:
        return Counter([tuple(words)])
    return Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_matches_equal_all_windows(spark):
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(300)]
    items = {k: rng.choices(vocabulary, k=rng.randrange(20, 60)) for k in range(25)}
    items[90] = ["one", "two", "three"]  # shorter than a shingle
    items[92] = ["a", "short", "item", "here"]
    items[93] = ["just", "one", "whole", "shingle", "long"]
    items[91] = ["la", "di", "da"] * 9
    docs = {}
    for k in range(120):
        words = rng.choices(vocabulary, k=rng.randrange(0, 120))
        if k % 3:
            passage = list(items[rng.choice([*range(25), *range(90, 94)])])
            for _ in range(rng.randrange(4)):
                place = rng.choice([0, -1, rng.randrange(len(passage))])
                passage[place] = rng.choice(vocabulary)
            cut = rng.randrange(len(words) + 1)
            words[cut:cut] = passage
        docs[k] = words
    docs[501] = ["so", *items[90], "and", *items[92], "then", *items[93], *items[90][:2]]
    docs[500] = items[3] * 2
    want = {}
    for d, words in docs.items():
        for i, item in items.items():
            best = max((similarity(words[s : s + len(item)], item) for s in range(len(words))), default=0)
            if best >= 0.8:
                want[d, i] = round(best, 6)
    rows = [(d, f"«{', '.join(words).upper()}!»", 1) for d, words in docs.items()]
    rows += [(900, None, 1), (901, "", 1), (500, rows[-1][1], 1), (None, " ".join(items[5]), 1)]
    doc_table = spark.createDataFrame(rows, "doc_id long, text string, length int")
    bench = [(i, " ".join(words)) for i, words in items.items()] + [(7, None), (None, ""), (3, " ".join(items[3]))]
    bench_table = spark.createDataFrame(bench, "item_id long, text string")
    found = benchmark_matches(doc_table, bench_table).collect()
    got = {(r.doc_id, r.item_id): round(r.similarity, 6) for r in found if r.doc_id is not None}
    assert len(found) == len({(r.doc_id, r.item_id) for r in found})
    assert set(got) <= set(want)
    missed = set(want) - set(got)
    assert len(missed) <= 0.02 * len(want), missed
    assert all(0.8 <= v <= want[k] for k, v in got.items())
    assert sum(want[k] == v for k, v in got.items()) >= 0.9 * len(got)
    assert (500, 3) in got and len(want) > 40
    assert {i for _, i in got} >= {90, 92, 93}
    assert benchmark_matches(doc_table, bench_table.limit(0)).collect() == []
    assert benchmark_matches(doc_table.limit(0), bench_table).collect() == []
