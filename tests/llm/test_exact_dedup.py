"""Exact duplicates against a dictionary of normalised texts."""

import hashlib
import random

import numpy as np
import pytest

from vitrine.llm import exact_dedup
from vitrine.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode

UPPER_TO_LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


@pytest.mark.parametrize("count", [1, 2, 77, 5000])
@pytest.mark.parametrize("top", [1, 1 << 20, 1 << 48])
def test_golomb_round_trip(count, top):
    rng = np.random.default_rng(count)
    values = np.unique(rng.integers(0, top, count, dtype=np.uint64))
    coded = golomb_encode(values)
    assert (golomb_decode(coded) == values).all()
    if count == 5000 and top == 1 << 48:
        assert len(coded) < 0.72 * values.nbytes


def check(docs, rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(UPPER_TO_LOWER), []).append(doc_id)
    got = exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    kept = {}
    for r in got:
        kept.setdefault(r.text_sha256, []).append(r.doc_id) if r.kept else None
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        own = [r for r in got if r.text_sha256 == digest]
        keep = max((i for i in ids if i is not None), default=None)
        assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in own)
        assert {(r.keep_id, r.group_size) for r in own} == {(keep, len(ids))}
        assert kept[digest] == [keep]


def test_groups_equal_dictionary(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FINGERPRINT_BITS", 12)  # many texts share a fingerprint
    rng = random.Random(5)
    texts = ["", None, "É", "é", "A b", "a B", "a b ", "x" * 300_000, "ß", "\x00 z"]
    rows = [(k, rng.choice(texts)) for k in range(60)]
    rows += [(k, f"Text {k % 900}") for k in range(100, 1200)]
    rows += [(k, "one text in a third of all rows") for k in range(2000, 2600)]
    rows += [(3000, "same row"), (3000, "same row"), (3000, "other text"), (None, "no id"), (None, "No id")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")
    check(docs.repartition(7), rows)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
