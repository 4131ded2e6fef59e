"""Number of tokens of texts under a unigram vocabulary.

A word is cut into the pieces with the highest product of probabilities.  Words
are put into a trie, and every node holds the best score and token count of its
prefix, so words that begin alike share that work.  The counts of whole words
are stored where they end, and a text's count is the sum over its words.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import map_columns

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
NODES_KEPT = 1_000_000  # about 200 MB in a worker
UNKNOWN_BYTE = -15.0  # score of a byte of a character that no piece has


def read_pieces(path: str) -> dict[str, float]:
    """Log probability of every piece of a vocabulary file.

    The files rank pieces by frequency.  By Zipf's law, a piece's probability is
    taken as inverse to its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    known = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked = sorted(known, key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / k for k in range(2, len(ranked) + 2)))
    return {model.id_to_piece(i): -math.log(k) - total for k, i in enumerate(ranked, 2)}


class WordCounts(dict):
    """Word -> number of tokens.

    The trie is one table of (node, character) -> node, with the best score and
    token count of every node's prefix in two lists; node 0 is the empty prefix.
    """

    def __init__(self, pieces: dict[str, float]):
        #: Scores of all pieces, and minus infinity for what only ends a piece.
        self.endings = {p[k:]: -math.inf for p in pieces for k in range(1, len(p))} | pieces
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.children: dict[int, int] = {}
        self.scores, self.counts = [0.0], [0]

    def __missing__(self, word: str) -> int:
        """Walks down the trie and scores only prefixes that are new."""
        spelled = WORD_START + word
        node, path = 0, [0]
        for end, character in enumerate(spelled, 1):
            key = node << 21 | ord(character)
            node = self.children.get(key)
            if node is None:
                node = self.children[key] = self.extend(path, spelled, end)
            path.append(node)
        self[word] = self.counts[node]
        return self.counts[node]

    def extend(self, path: list[int], spelled: str, end: int) -> int:
        """A node for the prefix up to ``end``: its best last piece after the nodes before."""
        width = len(spelled[end - 1].encode())
        best, last = self.scores[path[-1]] + width * UNKNOWN_BYTE, path[-1]
        for length in range(1, end + 1):
            score = self.endings.get(spelled[end - length : end])
            if score is None:
                break
            if self.scores[path[-length]] + score > best:
                best, last, width = self.scores[path[-length]] + score, path[-length], 1
        self.scores.append(best)
        self.counts.append(self.counts[last] + width)
        return len(self.scores) - 1

    def total(self, text: str) -> tuple[int, int]:
        """Number of words and of tokens of a text."""
        words = text.split()
        tokens = sum(map(self.__getitem__, words))
        if len(self.scores) > NODES_KEPT:
            self.forget()
        return len(words), tokens


@lru_cache(maxsize=2)
def _counts(path: str) -> WordCounts:
    """One trie per worker process."""
    return WordCounts(read_pieces(path))


def count_tokens(
    docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: the id, ``n_words`` and ``n_tokens`` of its whole text.

    ``vocabulary`` is a sentencepiece file, by default ``piece_bpe_32k.model`` in the
    folder that ``TOKENIZER_DIR`` names; every executor must be able to read it.
    Words are separated by white space.  A character that no piece has counts as its
    bytes.  A null text counts as empty and has no tokens.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def run(columns: dict[str, list]) -> dict[str, list]:
        totals = [_counts(path).total(t or "") for t in columns["text"]]
        return {"id": columns["id"], "n_words": [w for w, _ in totals], "n_tokens": [t for _, t in totals]}

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return map_columns(texts, run, f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", id_col)
