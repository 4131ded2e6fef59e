"""Align the tokens that two tokenizers give one text, and count which ids meet.

Both tokenizers spell the same bytes, so their tokens can be compared by the
byte offsets at which they end.  Offsets where both end are cuts.  They are
found by divide and conquer: in each stretch the shared end nearest its middle
is located by bisection, and both halves are treated alike.  A stretch without
a shared end is one group of tokens that only match as a whole.

Within a group, tokens whose bytes overlap are linked.  How often two ids are
linked in the whole corpus tells which ids correspond, and each text is rated
by how usual its links are.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.batches import by_length, map_columns
from vitrine.llm.bpe import byte_characters
from vitrine.session import new_run_dir

BROADCAST_PAIRS = 1_000_000  # id pairs, about 60 MB in memory
WORDS_KEPT = 500_000  # of each vocabulary, about 100 MB in a worker
SPACE = "▁"
NO_TOKENS = np.zeros(0, np.int32)

#: How byte-level vocabularies of this family split a text before merging.
SPLIT = (
    r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
)

_LINKS = pa.struct({"a": pa.int32(), "b": pa.int32(), "links": pa.int32()})


class Vocabulary(dict):
    """Word -> its token ids as int32 bytes, and what the alignment needs of each id.

    A text is put together from its words, since tokens never reach over the
    space before a word.  ``ODD`` marks words where that can't be relied on.
    """

    ODD = np.array([-1], np.int32).tobytes()

    def __init__(self, spelled: list[bytes]):
        self.spelled = spelled
        self.sizes = np.array([len(s) for s in spelled])
        # The decimal id with each mark that may follow it.
        self.written = np.array([f"{k}{mark}" for k in range(len(spelled)) for mark in ",|;"], "S")

    def ids_of(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of a space and each text."""
        raise NotImplementedError

    def learn(self, words: set[str]) -> None:
        """Encode the words not met before, all at once."""
        new = list(words.difference(self))
        if len(self) + len(new) > WORDS_KEPT:
            self.clear()
            new = list(words)
        for word, ids in zip(new, self.ids_of(new)):
            alone = word and not word[0].isspace() and self.spells(ids, word)
            self[word] = ids.tobytes() if alone else self.ODD

    def spells(self, ids: np.ndarray, text: str) -> bool:
        """Whether the tokens' bytes are those of a space and ``text``."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist())) == (" " + text).encode()

    def encode(self, text: str, words: list[str]) -> np.ndarray | None:
        """Token ids of a space and a text split into ``words``; None if they don't spell it."""
        ids = np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)
        if ids.min() >= 0:
            return ids
        ids = self.ids_of([text])[0]
        return ids if self.spells(ids, text) else None


class ByteLevelVocabulary(Vocabulary):
    """A vocabulary file (JSON) of byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, special = spec["model"]["vocab"], {t["content"] for t in spec["added_tokens"]}
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"the ids of {path} do not follow its merges")
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(map(byte_of.__getitem__, t)): k for t, k in vocab.items() if t not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        token_of = {k: t for t, k in ranks.items()}
        super().__init__([token_of.get(k, b"") for k in range(max(token_of) + 1)])

    def ids_of(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.encoding.encode_ordinary(" " + t), np.int32) for t in texts]


class PieceVocabulary(Vocabulary):
    """A sentence-piece model file, which adds the space before a text itself."""

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(k) for k in range(model.vocab_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError(f"pieces of {path} reach over words")
        super().__init__([
            bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace(SPACE, " ").encode()
            for k, p in enumerate(pieces)
        ])

    def ids_of(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]


@lru_cache(maxsize=2)
def _vocabularies(a: str, b: str) -> tuple[Vocabulary, Vocabulary]:
    return ByteLevelVocabulary(a), PieceVocabulary(b)


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ascending offsets ``a``, whether ``b`` holds each of them too.

    Looks in every open stretch of ``a`` around its middle, with bisection in
    ``b``, and doubles the reach until an offset of ``b`` is met or the stretch
    is known to hold none.  The offset nearest the middle splits the stretch.
    Stretches of one depth are looked at together.
    """
    found = np.zeros(len(a), bool)
    if not len(a) or not len(b):
        return found
    low, high, reach = np.array([0]), np.array([len(a)]), np.array([0])
    none = 2 * len(a) + 2
    while len(low):
        middle = (low + high) // 2
        left, right = np.maximum(low, middle - reach), np.minimum(high, middle + reach + 1)
        size = right - left
        first = np.cumsum(size) - size
        at = np.arange(size.sum()) + np.repeat(left - first, size)
        place = np.minimum(np.searchsorted(b, a[at]), len(b) - 1)
        away = at - np.repeat(middle, size)
        rank = np.where(b[place] == a[at], 2 * np.abs(away) + (away > 0), none)
        nearest = np.minimum.reduceat(rank, first)
        hit = nearest < none
        cut = np.where(hit, middle + np.where(nearest % 2 == 1, 1, -1) * (nearest // 2), high)
        found[cut[hit]] = True
        # A hit leaves two stretches, a miss the same one with a longer reach.
        lows, highs = np.stack([low, cut + 1], 1).ravel(), np.stack([cut, high], 1).ravel()
        reaches = np.repeat(np.where(hit, 0, 2 * reach + 1), 2)
        searched = np.repeat(~hit & (left == low) & (right == high), 2)
        still = (lows < highs) & ~searched
        low, high, reach = lows[still], highs[still], reaches[still]
    return found


def _by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over consecutive runs of ``counts`` values."""
    total = np.concatenate([[0], np.cumsum(values)])
    end = np.cumsum(counts)
    return total[end] - total[end - counts]


def align_texts(texts: list[str], a: Vocabulary, b: Vocabulary) -> dict[str, list | pa.Array]:
    """Token counts, groups and links of texts, as columns.

    The texts are aligned as one sequence, since both tokenizers end with every text.
    """
    split = [t.split(" ") for t in texts]
    ids: list[list[np.ndarray]] = [[], []]
    met = set(chain.from_iterable(split))
    for vocabulary in (a, b):
        vocabulary.learn(met)
    for text, words in zip(texts, split):
        both = [v.encode(text, words) if text else None for v in (a, b)]
        for side, found in zip(ids, both):
            side.append(NO_TOKENS if any(x is None for x in both) else found)
    (count_a, count_b) = (np.array([len(x) for x in side], np.int64) for side in ids)
    id_a, id_b = (np.concatenate([NO_TOKENS, *side]).astype(np.int64) for side in ids)
    end_a, end_b = np.cumsum(a.sizes[id_a]), np.cumsum(b.sizes[id_b])
    cut_a = shared_ends(end_a, end_b)
    cut_b = np.zeros(len(end_b), bool)
    cut_b[np.searchsorted(end_b, end_a[cut_a])] = True
    groups = _by_text(cut_a, count_a)

    # Every stretch between neighbouring ends of either side lies in one token of each.
    ends = np.sort(np.concatenate([end_a, end_b[~cut_b]]), kind="stable")
    in_a, in_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
    links = count_a + count_b - groups
    text_of = np.repeat(np.arange(len(texts)), links)
    pair, times = np.unique((text_of << 40) | (id_a[in_a] << 20) | id_b[in_b], return_counts=True)
    offsets = np.searchsorted(pair, np.arange(len(texts) + 1) << 40)
    fields = [((pair >> 20) & 0xFFFFF), pair & 0xFFFFF, times]
    linked = pa.StructArray.from_arrays([pa.array(f.astype(np.int32)) for f in fields], fields=list(_LINKS))

    # Written out, the tokens of a group on side a come before those on side b.
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    ends_a, ends_b = np.flatnonzero(cut_a) + 1, np.flatnonzero(cut_b) + 1
    written = np.zeros(len(id_a) + len(id_b), a.written.dtype if len(a.written) > len(b.written) else b.written.dtype)
    written[np.arange(len(id_a)) + np.concatenate([[0], ends_b])[group_a]] = a.written[id_a * 3 + cut_a]
    written[np.arange(len(id_b)) + np.append(ends_a, 0)[group_b]] = b.written[id_b * 3 + 2 * cut_b]
    until = np.cumsum(count_a + count_b)
    spelled = [
        written[start:end].tobytes().replace(b"\0", b"")[:-1]
        for start, end in zip(until - count_a - count_b, until)
    ]
    return {
        "n_a": count_a.tolist(),
        "n_b": count_b.tolist(),
        "n_groups": groups.tolist(),
        "n_links": links.tolist(),
        "groups": spelled,
        "linked": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), linked),
    }


def link_counts(linked: DataFrame) -> DataFrame:
    """``a, b, count, best`` of every linked id pair.

    ``best`` tells whether no other id is linked to ``b`` more often.  A window over
    one ``b`` holds at most the vocabulary of the other side.
    """
    counts = linked.groupBy("a", "b").agg(F.sum("links").alias("count"))
    most = F.max("count").over(Window.partitionBy("b"))
    return counts.withColumn("best", F.col("count") == most)


def rate_links(linked: DataFrame, counts: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``row, n_best, count_sum`` from the links of every row.

    The pairs are broadcast up to ``broadcast_pairs``.  Of more, only those are
    that hold at least that fraction of all links, which can't be more.  The
    others are rare, so joining them by a shuffle meets no hot key.
    """
    size, total = counts.agg(F.count("*"), F.sum("count")).first()
    least = 0 if size <= broadcast_pairs else total / broadcast_pairs
    common = counts.where(F.col("count") >= least).hint("broadcast")
    rated = linked.join(common, ["a", "b"])
    if least:
        rare = linked.join(common, ["a", "b"], "left_anti").join(counts.where(F.col("count") < least), ["a", "b"])
        rated = rated.unionByName(rare)
    return rated.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("count")).alias("count_sum"),
    )


def align_tokens(
    docs: DataFrame,
    byte_level: str | None = None,
    pieces: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    digests: bool = False,
) -> DataFrame:
    """Per row: tokens of both sides, groups, links and how usual the links are.

    Returns the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
    to the id most often linked to theirs), ``count_sum`` (how often the ids of
    each link are linked in all rows) and ``groups``, such as ``a1,a2|b1;a3|b2,b3``
    in ids.  With ``digests``, ``groups_sha256`` stands in place of ``groups``.

    ``byte_level`` and ``pieces`` are vocabulary files that every executor can
    read, by default those in the folder that ``TOKENIZER_DIR`` names.  Null and
    empty texts, and texts that a tokenizer does not spell back (with U+2581 in
    them), have no tokens: zeros and an empty ``groups``.  Repeated rows and ids
    count each on their own.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = byte_level or f"{folder}/byte_bpe_50k.json", pieces or f"{folder}/piece_bpe_32k.model"

    def run(columns: dict[str, list]) -> dict[str, list | pa.Array]:
        texts = [t or "" for t in columns["text"]]
        parts = [align_texts(texts[s], *_vocabularies(*files)) for s in by_length(texts)]
        joined = {n: [x for p in parts for x in p[n]] for n in parts[0] if n != "linked"}
        written = joined.pop("groups")
        joined[name] = [hashlib.sha256(w).hexdigest() if digests and w else w.decode() for w in written]
        return {"row": columns["row"], "id": columns["id"]} | joined | {
            "linked": pa.concat_arrays([p["linked"] for p in parts])
        }

    name = "groups_sha256" if digests else "groups"
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    )
    numbers = "n_a long, n_b long, n_groups long, n_links long"
    schema = (
        f"row long, id {texts.schema['id'].dataType.simpleString()}, {numbers}, {name} string, "
        "linked array<struct<a:int,b:int,links:int>>"
    )
    path = new_run_dir(spark, "alignment")
    map_columns(texts, run, schema).write.parquet(f"{path}/texts")
    aligned = spark.read.parquet(f"{path}/texts")
    linked = aligned.select("row", F.inline("linked"))
    link_counts(linked).write.parquet(f"{path}/counts")
    rated = rate_links(linked, spark.read.parquet(f"{path}/counts"))
    return aligned.drop("linked").join(rated, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        name,
    )
