"""Token counts against trying every way to cut a word."""

import itertools
import random

from vitrine.llm import token_counts
from vitrine.llm.token_counts import UNKNOWN_BYTE, WORD_START, WordCounts, count_tokens


def best_cut(word, pieces):
    """The highest score of all cuts, with the token counts that reach it."""
    spelled = WORD_START + word
    found = []
    for cuts in itertools.product([0, 1], repeat=len(spelled) - 1):
        ends = [0, *(k + 1 for k, c in enumerate(cuts) if c), len(spelled)]
        score = count = 0
        for a, b in zip(ends, ends[1:]):
            part = spelled[a:b]
            options = [(pieces[part], 1)] if part in pieces else []
            if b - a == 1:
                size = len(part.encode())
                options.append((size * UNKNOWN_BYTE, size))
            if not options:
                break
            best = max(options)
            score, count = score + best[0], count + best[1]
        else:
            found.append((score, count))
    top = max(found)[0]
    return {c for s, c in found if s > top - 1e-9}


def test_counts_equal_all_cuts():
    rng = random.Random(7)
    parts = {"".join(rng.choices(WORD_START + "abc", k=rng.randrange(1, 5))) for _ in range(40)}
    pieces = {p: -rng.uniform(1, 12) for p in sorted(parts)}
    counts = WordCounts(pieces)
    for _ in range(400):
        word = "".join(rng.choices("abcé漢", weights=[5, 5, 5, 1, 1], k=rng.randrange(1, 9)))
        assert counts[word] in best_cut(word, pieces), word


def test_rows_do_not_depend_on_what_is_kept(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(k, " ".join("".join(rng.choices("aeinorst", k=6)) for _ in range(30)), 1) for k in range(50)]
    rows += [(90, None, 1), (91, " \n", 1), (92, "x" * 200_000, 1), (92, "the the", 1), (None, "the", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = {(r.doc_id, r.n_words): r.n_tokens for r in count_tokens(docs).collect()}
    assert got[90, 0] == got[91, 0] == 0 and got[92, 2] == 2 and got[None, 1] == 1
    path = token_counts.os.path.join(token_counts.os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    monkeypatch.setattr(token_counts, "NODES_KEPT", 10)
    counts = WordCounts(token_counts.read_pieces(path))
    assert all(got[k, 30] == counts.total(t)[1] for k, t, _ in rows[:50])
    assert count_tokens(docs.limit(0)).collect() == []
