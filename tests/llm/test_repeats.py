"""Periodic runs against a search that tries every period."""

import random

import pytest

from vitrine.llm.repeats import MIN_PERIODS, MIN_WORDS, lyndon_lengths, periodic_runs, run_summary, runs_of_texts


def runs_by_period(words):
    """(start, length, period) of all long runs, from comparing words one period apart."""
    found = {}
    for period in range(1, len(words) // MIN_PERIODS + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(MIN_WORDS, MIN_PERIODS * period):
                found.setdefault((start, length), period)  # multiples of a period come later
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_texts(rng, count):
    for _ in range(count):
        words = []
        while len(words) < rng.randrange(140):
            period = rng.choices("ab" if rng.random() < 0.5 else "abcdefgh", k=rng.randrange(1, 12))
            words += (period * rng.randrange(1, 12))[: rng.randrange(1, 90)]
        yield words


def test_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(500):
        word = rng.choices(range(rng.choice([1, 2, 4])), k=rng.randrange(1, 14))
        for start, length in enumerate(lyndon_lengths(word)):
            fits = [
                n for n in range(1, len(word) - start + 1)
                if all(word[start : start + n] < word[start + k : start + n] for k in range(1, n))
            ]
            assert length == max(fits)


@pytest.mark.parametrize("together", [1, 7])
def test_runs_equal_search_by_period(together):
    texts = list(made_texts(random.Random(together), 420))
    for k in range(0, len(texts), together):
        part = [[w.encode() for w in t] for t in texts[k : k + together]]
        assert [[tuple(r) for r in x.tolist()] for x in runs_of_texts(part)] == [runs_by_period(t) for t in part]


def test_rows(spark):
    rows = [
        (1, None, "r"), (2, "", "r"), (3, " \n ", "r"),
        (4, "x " + "a b " * 12 + "end", "r"),
        (5, "a b " * 11 + "a", "r"),  # one word short of the least length
        (6, "one " * 200_000, "r"),
        (7, "no break spaces　hold " * 12, "r"),
        (4, "same id", "r"), (None, "no id", "r"), (None, "no id", "r"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()))
    assert got == [
        (0, [], "no id"), (0, [], "no id"), (1, [], ""), (2, [], ""), (3, [], ""),
        (4, [], "same id"), (4, [(1, 24, 2)], "x a b end"), (5, [], " ".join(["a b"] * 11 + ["a"])),
        (6, [(0, 200_000, 1)], "one"), (7, [(0, 24, 2)], "no break spaces　hold"),
    ]
    assert periodic_runs(docs.limit(0)).collect() == []


def test_most_repetitive_run_is_reported(spark):
    text = " ".join(["a b"] * 15 + ["x"] + ["c"] * 24 + ["y"] + ["d"] * 24)
    (row,) = run_summary(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row[1:6] == (3, 31, 24, 1, 24000)
