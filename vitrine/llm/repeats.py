"""Find periodic runs of words, and drop what they repeat.

A run is a stretch of words that repeats itself with some period and can't be
made longer.  Every run holds a Lyndon word (one smaller than all its proper
suffixes) of the length of its period, for the usual or the reversed order of
the words.  The longest Lyndon word at every position comes from the first phase
of Baier's suffix sorting, which groups suffixes by just that word.  Each is then
extended to both sides by the longest common extension of its two ends.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import by_length, map_columns

MIN_WORDS = 24
MIN_PERIODS = 3
#: Every stretch of so many words of a run occurs in it again, one period before or after.
WINDOW = MIN_WORDS // MIN_PERIODS

_RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})


def lyndon_lengths(codes: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position.

    Positions are grouped by letter and the groups are taken from the greatest
    down.  Each member of a group hands its word to the nearest position before
    it that waits in a lower group.  Positions that got the word equally often
    leave their group for a new one right above it, with the longer word.
    """
    letters = {c: k for k, c in enumerate(sorted(set(codes)))}
    group = [-1, *(letters[c] for c in codes)]  # from 1 on; 0 ends every search
    members: list[list[int]] = [[] for _ in letters]
    for i, c in enumerate(codes, 1):
        members[letters[c]].append(i)
    word = [1] * len(letters)
    below, above = [*range(-1, len(letters) - 1)], [*range(1, len(letters) + 1)]
    nearest = [*range(len(group))]  # itself while it waits, then a position before it
    lengths = [0] * len(group)
    now = len(letters) - 1
    while now >= 0:
        done = [i for i in members[now] if group[i] == now]
        for i in done:
            nearest[i] = i - 1
            lengths[i] = word[now]
        got: dict[int, int] = {}
        for i in done:
            while nearest[i] != i:
                nearest[i] = nearest[nearest[i]]
                i = nearest[i]
            if i:
                got[i] = got.get(i, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in got.items():
            moved.setdefault((-times, group[i]), []).append(i)
        # Those that got it most often go first, so that the others come to stand below them.
        for times, old in sorted(moved):
            new, over = len(word), above[old]
            members.append(moved[times, old])
            for i in moved[times, old]:
                group[i] = new
            word.append(word[old] - times * word[now])
            below.append(old)
            above.append(over)
            above[old] = below[over] = new
        now = below[now]
    return lengths[1:]


class Extensions:
    """Longest common extensions of two positions, from names for all stretches of 2**k words."""

    def __init__(self, codes: np.ndarray):
        self.names = [np.unique(codes, return_inverse=True)[1].astype(np.int64)]
        while len(last := self.names[-1]) > (width := 1 << (len(self.names) - 1)) and last.max() + 1 < len(last):
            pairs = last[:-width] * len(last) + last[width:]
            self.names.append(np.unique(pairs, return_inverse=True)[1])

    def after(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words are equal from ``i`` and from the later ``j`` on."""
        return self._equal(i, j, 1)

    def before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words are equal up to ``i`` and ``j``, themselves left out."""
        return self._equal(i, j, -1)

    def _equal(self, i: np.ndarray, j: np.ndarray, way: int) -> np.ndarray:
        total = np.zeros(len(i), np.int64)
        for k in reversed(range(len(self.names))):
            names, back = self.names[k], (1 << k if way < 0 else 0)
            a, b = i + way * total - back, j + way * total - back
            inside = (a >= 0) & (b < len(names))
            total += (inside & (names[a * inside] == names[b * inside])).astype(np.int64) << k
        return total


def find_runs(codes: np.ndarray) -> np.ndarray:
    """Rows of (start, length, period) of all long runs, by start, then period."""
    if not len(codes):
        return np.zeros((0, 3), np.int64)
    equal = Extensions(codes)
    found = []
    for letters in (codes, -codes):
        period = np.array(lyndon_lengths(letters.tolist()), np.int64)
        at = np.flatnonzero(np.arange(len(codes)) + period < len(codes))
        period = period[at]
        before, after = equal.before(at, at + period), equal.after(at, at + period)
        rows = np.stack([at - before, before + period + after, period], axis=1)
        found.append(rows[rows[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * period)])
    rows = np.unique(np.concatenate(found), axis=0)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def may_repeat(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks every word that a long run may hold; ``text`` numbers the text of each.

    In a run, each ``WINDOW`` words occur again one period away.  Words outside such
    windows need no search.  Windows are compared by hash, which can only mark too many.
    """
    marked = np.zeros(len(codes), bool)
    if len(codes) < MIN_WORDS:
        return marked
    factor = np.uint64(0x9E3779B97F4A7C15)
    hashed = (codes.astype(np.uint64) + np.uint64(1)) * factor
    width = 1
    while width < WINDOW:
        hashed = (hashed ^ (hashed >> np.uint64(29))) * factor
        hashed, width = hashed[:-width] * np.uint64(3) + hashed[width:], 2 * width
    hashed += text[: len(hashed)].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    ordered = np.sort(hashed)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(repeated):
        place = np.minimum(np.searchsorted(repeated, hashed), len(repeated) - 1)
        starts = (repeated[place] == hashed) & (text[: len(hashed)] == text[WINDOW - 1 :])
        for k in range(WINDOW):
            marked[k : k + len(hashed)] |= starts
    return marked


def runs_of_texts(words: list[list[bytes]]) -> list[np.ndarray]:
    """:func:`find_runs` for the words of each text, searched together."""
    number = defaultdict(count().__next__)
    sizes = np.array([len(w) for w in words], np.int64)
    codes = np.fromiter((number[w] for text in words for w in text), np.int64, sizes.sum())
    text = np.repeat(np.arange(len(words)), sizes)
    at = np.flatnonzero(may_repeat(codes, text))
    # A word of its own wherever words were left out or a text ends keeps runs apart.
    breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(text[at]) > 0)) + 1
    joined = np.insert(codes[at], breaks, len(number) + np.arange(len(breaks)))
    origin = np.insert(at, breaks, -1)
    rows = find_runs(joined)
    rows[:, 0] = origin[rows[:, 0]]
    owner = text[rows[:, 0]]
    rows[:, 0] -= (np.cumsum(sizes) - sizes)[owner]
    cuts = np.searchsorted(owner, np.arange(len(words) + 1))
    return [rows[a:b] for a, b in zip(cuts, cuts[1:])]


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words, of every run only those of its first period, unless another run drops them."""
    if not len(runs):
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [w for w, k in zip(words, kept) if k]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, the ``runs`` of words in its text and the ``collapsed`` text.

    Words are what stands between ASCII white space.  A run has at least
    ``MIN_WORDS`` words and ``MIN_PERIODS`` periods; ``runs`` holds the ``start``,
    ``length`` and ``period`` of each in words, by start, then period.
    ``collapsed`` joins by one space the words that no run repeats.  Null, empty
    and blank texts have no runs and an empty ``collapsed``.  Repeated rows and
    null ids each give a row; an empty table gives none.
    """

    def run(columns: dict[str, list]) -> dict[str, list | pa.Array]:
        texts = [t or "" for t in columns["text"]]
        runs: list[np.ndarray] = []
        collapsed: list[str] = []
        for part in by_length(texts):
            words = [t.encode().split() for t in texts[part]]  # bytes split at ASCII white space only
            found = runs_of_texts(words)
            runs += found
            collapsed += [b" ".join(without_repeats(w, r)).decode() for w, r in zip(words, found)]
        offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
        rows = np.concatenate(runs)
        fields = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], fields=list(_RUN))
        return {
            "id": columns["id"],
            "runs": pa.ListArray.from_arrays(pa.array(offsets), fields),
            "collapsed": collapsed,
        }

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return map_columns(texts, run, schema).withColumnRenamed("id", id_col)


def most_repetitive(runs: Column) -> Column:
    """The run with the most periods, the first of several."""
    first = F.element_at(runs, 1)
    return F.when(F.size(runs) > 0, F.reduce(
        runs, first, lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best)
    ))


def run_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: number of runs, the most repetitive one, and digests of all runs and of the collapsed text."""
    best = F.col("best")
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs, id_col, text_col).withColumn("best", most_repetitive(F.col("runs"))).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.floor(F.lit(1000) * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
