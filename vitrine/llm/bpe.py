"""Encode texts with a byte-pair vocabulary and decode them again.

Reads tokenizer files of word-end BPE: lower-cased words, spelled in bytes that
are written as printable characters, whose last character carries a suffix.
A word is held as part boundaries with the rank of every adjacent pair beside
them.  The smallest rank is found by a scan, its boundary is deleted and the
ranks around it are looked up anew.  Words repeat, so each task keeps the
encodings of those it has met, up to a bound.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import map_columns

SHORT_WORD = 64  # longer words are merged with a heap
WORDS_KEPT = 150_000  # about 50 MB, which a worker keeps between jobs
NO_MERGE = 1 << 60


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself if it is printable."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordEncoder(dict):
    """Word -> (number of tokens, ids and tokens, each joined by spaces)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.ranks = {(a, b): k for k, (a, b) in enumerate(spec["model"]["merges"])}
        self.suffix: str = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.characters = dict(enumerate(byte_characters()))
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(split.replace(r"\s", r"\p{White_Space}")).findall
        names = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, names)) + ")")

    def __missing__(self, word: str) -> tuple[int, str, str]:
        spelled = word.encode().decode("latin-1").translate(self.characters)
        tokens = self.merge(spelled) if len(spelled) <= SHORT_WORD else self.merge_long(spelled)
        found = len(tokens), " ".join(str(self.ids[t]) for t in tokens), " ".join(tokens)
        self[word] = found
        return found

    def merge(self, word: str) -> list[str]:
        """The tokens of a short word."""
        parts = [*word[:-1], word[-1] + self.suffix]
        rank = self.ranks.get
        ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NO_MERGE:
            at = ranks.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), NO_MERGE)
        return parts

    def merge_long(self, word: str) -> list[str]:
        """The same tokens for a word of any length, in n log n steps."""
        parts: list[str | None] = [*word[:-1], word[-1] + self.suffix]
        before, after = [*range(-1, len(parts) - 1)], [*range(1, len(parts) + 1)]
        queue: list[tuple[int, int, str, str]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(parts):
                pair = parts[at], parts[after[at]]
                if (found := self.ranks.get(pair)) is not None:
                    heapq.heappush(queue, (found, at, *pair))

        for k in range(len(parts) - 1):
            offer(k)
        while queue:
            _, at, left, right = heapq.heappop(queue)
            gone = after[at]
            if parts[at] != left or gone >= len(parts) or parts[gone] != right:
                continue  # one of the two has been merged since
            parts[at], parts[gone] = left + right, None
            after[at] = after[gone]
            if after[at] < len(parts):
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [p for p in parts if p is not None]

    def words(self, text: str) -> Iterator[str]:
        if not text.isascii():
            # A capital sigma gives the same small letter wherever it stands.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.pieces(text.lower())

    def encode(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, their ids and their texts, each joined by spaces."""
        found = []
        for k, part in enumerate(self.specials.split(text) if "<" in text else [text]):
            if k % 2:
                found.append((1, str(self.special[part]), part))
            else:
                found += map(self.__getitem__, self.words(part))
        if len(self) > WORDS_KEPT:
            self.clear()
        counts, ids, tokens = zip(*found) if found else ((), (), ())
        return sum(counts), " ".join(ids), " ".join(tokens)


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process."""
    return WordEncoder(path)


def encode_decode(
    docs: DataFrame,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    digests: bool = False,
) -> DataFrame:
    """Per row: the id, ``n_tokens``, the ``ids`` as text and the ``decoded`` text.

    With ``digests``, SHA-256 digests of both texts stand in their place.
    ``tokenizer`` is the vocabulary file, by default ``word_bpe_49k.json`` in the
    folder that ``TOKENIZER_DIR`` names; every executor must be able to read it.
    The marks of special tokens in a text become those tokens.  A null text counts
    as empty and has no tokens.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(columns: dict[str, list]) -> dict[str, list]:
        rows = [_encoder(path).encode(t or "") for t in columns["text"]]
        counts, *texts = ([r[k] for r in rows] for k in range(3))
        if digests:
            texts = [[hashlib.sha256(t.encode()).hexdigest() for t in x] for x in texts]
        return dict(zip(names, [columns["id"], counts, *texts]))

    names = ["id", "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, {names[2]} string, {names[3]} string"
    return map_columns(texts, run, schema).withColumnRenamed("id", id_col)
