"""Near duplicates against comparing every pair of fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from vitrine.llm import simhash_dedup
from vitrine.operators.components import connected_components
from vitrine.llm.simhash_dedup import near_duplicates, search_tree, simhash


def components_of(nodes, linked):
    """Smallest member reachable from every node, by repeated relabelling."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def slow_simhash(text):
    words = [w for w in (text or "").encode().lower().split() if w]
    if not words:
        return 0
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_definition():
    for text in [None, "", " \t", "One", "a B", "a b c", "a\x0bb c d e " * 40, "É é x y z"]:
        assert simhash(text) == slow_simhash(text)


def test_fingerprint_equals_the_sql_hash(spark):
    digest = spark.sql("select xxhash64('a b c')").first()[0]
    assert simhash("A b C") == digest % (1 << 64)


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_tree_finds_every_pair(radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 1 << 63, 9, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (900, 3), dtype=np.uint64)).sum(1, dtype=np.uint64)
    prints = np.unique(centres[rng.integers(0, 9, 900)] ^ flips)
    every = np.arange(len(prints))
    found = {p for q, m in search_tree(prints, every, every, radius) for p in zip(q.tolist(), m.tolist())}
    apart = np.bitwise_count(prints[:, None] ^ prints)
    assert found == set(zip(*(x.tolist() for x in np.nonzero(apart <= radius))))


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 260)]
    links += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    rng.shuffle(links)
    odd = [(None, 3), (4, None), (5, 5), links[0], links[0][::-1]]
    table = spark.createDataFrame(links + odd, "a long, b long")
    got = {r.node: r.component for r in connected_components(table).collect()}
    linked = [(a, b) for a, b in links if a != b]
    assert got == components_of({n for link in linked for n in link}, linked)


@pytest.mark.parametrize("radius,shard_rows", [(2, 4096), (2, 3), (1, 3), (0, 3)])
def test_groups_equal_all_pairs(spark, monkeypatch, radius, shard_rows):
    rng = random.Random(radius)
    base = [f"w{k}" for k in range(400)]
    rows = [(k, t) for k, t in enumerate(["", None, "a", "A", "a b", " \n"], 1)]
    for k in range(10, 150):
        words = list(base)
        for _ in range(rng.randrange(3)):
            words[rng.randrange(400)] = f"x{rng.randrange(50)}"
        rows.append((k, " ".join(words)))
    rows += [(k, " ".join(rng.choices("abcdefgh", k=rng.randrange(1, 9)))) for k in range(200, 260)]
    docs = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, print int")
    got = {r.doc_id: r for r in near_duplicates(docs, radius=radius, shard_rows=shard_rows).collect()}
    prints = {i: slow_simhash(t) for i, t in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= radius]
    want = components_of(prints, linked)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", want[i]) for i in prints
    }


def test_null_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "one text"), (5, "one text"), (5, "one text"), (None, "another text here")]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [
        ("5", "5"), ("5", "5"), ("None", "5"), ("None", "None"),
    ]
