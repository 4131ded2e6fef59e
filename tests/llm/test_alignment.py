"""Token alignment against both libraries and a comparison of all token pairs."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from vitrine.llm import alignment
from vitrine.llm.alignment import align_tokens, shared_ends

FOLDER = os.environ["TOKENIZER_DIR"]
LETTERS = ["a", "b", " ", " ", "\n", "\t", "the", "　", "\xa0", "é", "日", ".", "'s", "7", "\r", "\x1c", "😀", "<s>"]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")


def spans(pieces):
    """(start, end) in bytes of every token."""
    ends = np.cumsum([0, *map(len, pieces)]).tolist()
    return list(zip(ends, ends[1:]))


def expected(texts, tokenizers):
    """The rows of :func:`align_tokens` without their ids, from all pairs of tokens."""
    a, b = tokenizers
    from vitrine.llm.bpe import byte_characters

    byte_of = {c: k for k, c in enumerate(byte_characters())}
    rows, links = [], []
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(k)) for k in ids_a]
        bytes_b = [
            bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
            for k in ids_b
        ]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            ids_a = ids_b = bytes_a = bytes_b = []
        in_a, in_b = spans(bytes_a), spans(bytes_b)
        groups, start = [], 0
        for cut in sorted({e for _, e in in_a} & {e for _, e in in_b}):
            sides = [[str(k) for k, (_, e) in zip(i, s) if start < e <= cut] for i, s in ((ids_a, in_a), (ids_b, in_b))]
            groups.append("|".join(map(",".join, sides)))
            start = cut
        links.append([
            (i, j) for i, (s, e) in zip(ids_a, in_a) for j, (t, f) in zip(ids_b, in_b) if max(s, t) < min(e, f)
        ])
        rows.append((len(ids_a), len(ids_b), len(groups), len(links[-1]), ";".join(groups)))
    counts = Counter(pair for own in links for pair in own)
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(n, most.get(j, 0))
    return [
        (*r[:4], sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own), r[4])
        for r, own in zip(rows, links)
    ]


def test_shared_ends():
    rng = np.random.default_rng(0)
    for size in (1, 5, 60, 60, 60) * 60:
        a, b = (np.unique(rng.integers(0, 80, rng.integers(1, size + 1))) for _ in range(2))
        assert (shared_ends(a, b) == np.isin(a, b)).all()
    assert not shared_ends(np.arange(1, 99_999, 2), np.arange(0, 99_999, 2)).any()


@pytest.mark.parametrize("most", [alignment.BROADCAST_PAIRS, 40])
def test_rows_equal_all_pairs(spark, tokenizers, monkeypatch, most):
    monkeypatch.setattr(alignment.rate_links, "__defaults__", (most,))  # 40: most pairs are joined by a shuffle
    rng = random.Random(3)
    texts = ["".join(rng.choices(LETTERS, k=rng.randrange(25))) for _ in range(400)]
    texts += [None, "", " ", "a▁b", "x  y ", "<|endoftext|>", "unbroken" * 400, "the same", "the same", "the same"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, row string")
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs.repartition(5)).collect()}
    assert [got[k] for k in range(len(texts))] == expected(texts, tokenizers)


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "one"), (1, "one"), (None, "two")], "doc_id long, text string")
    rows = align_tokens(docs, digests=True).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "1", "None"]
    assert all(len(r.groups_sha256) == 64 and r.n_a for r in rows)
    assert align_tokens(docs.limit(0)).collect() == []
