"""Pattern spans against plain regular expressions; the model on held-out examples.

All personal data here are made up for the test.
"""

import itertools
import random
import re

from vitrine.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        total += int(d) if k % 2 == 0 else (2 * int(d) - 9 if int(d) > 4 else 2 * int(d))
    return total % 10 == 0


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 13 <= len(digits) <= 19 and plain_luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if good[kind]:
                yield kind, m.start(), m.end()


def test_patterns_equal_plain_expressions():
    rng = random.Random(1)
    for _ in range(4000):
        text = "".join(rng.choices("0123456789..--  @@+()ab%é\n", k=rng.randrange(70)))
        assert list(pd.pattern_spans(text)) == list(plain_spans(text)), text
        text = pd.made_up_example(rng)[0]
        assert list(pd.pattern_spans(text)) == list(plain_spans(text)), text


def test_best_segments_equal_all_segmentations():
    rng = random.Random(2)
    for n in range(1, 6):
        scores = {(i, i + 1, "other"): 0.0 for i in range(n)}
        scores |= {(i, j, k): rng.uniform(-3, 3) for i in range(n) for j in range(i + 1, n + 1) for k in pd.KINDS}
        totals = []
        for cuts in itertools.product([0, 1], repeat=n - 1):
            ends = [0, *(k + 1 for k, c in enumerate(cuts) if c), n]
            totals.append(sum(max(s for (i, j, _), s in scores.items() if (i, j) == part) for part in zip(ends, ends[1:])))
        found = pd.best_segments([(i, k, s) for (i, j, k), s in scores.items() if j == end] for end in range(1, n + 1))
        assert abs(sum(scores[x] for x in found) - max(totals)) < 1e-9
        chances = pd.span_chances(n, scores)
        assert all(abs(sum(c for (i, j, _), c in chances.items() if i <= t < j) - 1) < 1e-9 for t in range(n))


def test_model_on_held_out_examples():
    rng = random.Random(99)
    weights = pd.trained_weights()
    right = found = true = 0
    for _ in range(1500):
        text, spans = pd.made_up_example(rng)
        got = set(pd.model_spans(f"Some words {text}, and more.", weights))
        want = {(k, s + 11, e + 11) for k, s, e in spans}
        right, found, true = right + len(got & want), found + len(got), true + len(want)
    assert right / found > 0.95 and right / true > 0.95, (right / found, right / true)


def test_spans_anywhere_in_a_long_line_of_numbers():
    weights = pd.trained_weights()
    for before in range(56, 70):
        text = "3.50 " * before + "(555) 123-4567" + " 3.50" * 70
        start = 5 * before
        assert list(pd.model_spans(text, weights)) == [("phone", start, start + 14)], before


def test_rows(spark):
    rows = [(1, None), (2, ""), (3, "mail a.b@c.org, call (555) 123-4567 or 4111 1111 1111 1112."), (3, "No. 12 of 2020"),
            (None, "10.0.0.1"), (5, "9" * 200_000), (6, "1.1." * 60_000), (7, "a@" * 60_000), (8, "+1" * 50_000)]
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, spans string")
    got = {(r.doc_id, r.spans) for r in pd.find_personal_data(docs).where("doc_id < 5 or doc_id is null").collect()}
    assert got == {(1, ""), (2, ""), (3, "email:5:14,card:39:58,phone:21:35"), (3, ""), (None, "ip:0:8")}
    assert pd.find_personal_data(docs).count() == len(rows)
    assert pd.find_personal_data(docs.limit(0)).collect() == []
