"""Score texts by how well good and bad example texts help to compress them.

One zstandard dictionary is trained on passages of texts labelled good, one on
passages of those labelled bad.  A text is compressed passage by passage with
each.  The difference of both sizes, as a share of the larger, tells which
examples the text is more like.  Logistic regression on labelled texts that the
dictionaries have not seen turns it into a probability.  The ratio to the
text's own length goes in beside it, since a text that repeats itself
compresses well with either dictionary.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import map_columns

PASSAGE_BYTES = 2048  # longer inputs would learn from themselves more than from a dictionary
DICTIONARY_BYTES = 64_000
LEVEL = 3
ROWS_PER_LABEL = 5000  # labelled texts read for fitting, half of them for the dictionaries
PASSAGES_PER_LABEL = 3000  # passages brought to the driver for a dictionary, 6 MB at most


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the weights that turn sizes into a probability."""

    good: bytes
    bad: bytes
    centre: tuple[float, ...]
    spread: tuple[float, ...]
    weights: tuple[float, ...]

    def scores(self, sizes: np.ndarray) -> np.ndarray:
        """Probabilities of being good for rows of (length, size with good, size with bad)."""
        return _probability(_design((features(sizes) - self.centre) / self.spread), np.array(self.weights))


def passages(text: str | None) -> list[bytes]:
    """The whole text in UTF-8, cut into passages."""
    data = (text or "").encode()
    return [data[k : k + PASSAGE_BYTES] for k in range(0, len(data), PASSAGE_BYTES)]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=known, write_checksum=False, write_content_size=False, write_dict_id=False
    )


def compressed_sizes(text: str | None, good: bytes, bad: bytes) -> tuple[int, int, int]:
    """Bytes of the text, and of its passages compressed with each dictionary."""
    parts = passages(text)
    with_good, with_bad = (sum(len(_compressor(d).compress(p)) for p in parts) for d in (good, bad))
    return sum(map(len, parts)), with_good, with_bad


def features(sizes: np.ndarray) -> np.ndarray:
    """The normalised difference of both sizes, and the logarithm of the better ratio."""
    length, good, bad = np.asarray(sizes, float).reshape(-1, 3).T + 1
    return np.stack([(bad - good) / np.maximum(good, bad), np.log(np.minimum(good, bad) / length)], axis=1)


def _design(x: np.ndarray) -> np.ndarray:
    d, r = x.T
    return np.stack([np.ones(len(x)), d, r, d * d, d * r, r * r], axis=1)


def _probability(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))


def fit_logistic(design: np.ndarray, label: np.ndarray, importance: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton steps halved until they help."""

    def loss(w: np.ndarray) -> float:
        z = design @ w
        return float(importance @ (np.logaddexp(0, z) - label * z) + ridge * w @ w / 2)

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = _probability(design, weights)
        slope = design.T @ (importance * (label - p)) - ridge * weights
        curve = (design.T * (importance * p * (1 - p))) @ design + ridge * np.eye(len(weights))
        step, now = np.linalg.solve(curve, slope), loss(weights)
        while loss(weights + step) > now and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train_dictionary(samples: list[bytes], shared: set[bytes]) -> bytes:
    """A dictionary of the passages without their ``shared`` lines.

    Too few or too uniform passages can't be trained on; their own bytes then serve as dictionary.
    """
    kept = [b"\n".join(line for line in s.split(b"\n") if line not in shared) for s in samples]
    kept = [s for s in kept if s]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, kept).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(kept)[-DICTIONARY_BYTES:]


def _sample(labels: DataFrame, id_col: str, label_col: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids of each label, spread by hash: ``id, label, turn``."""
    known = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .withColumn("turn", F.xxhash64("id"))
    )
    parts = [known.where(F.col("label") == k).orderBy("turn", "id").limit(rows) for k in (0, 1)]
    return reduce(DataFrame.unionByName, parts)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    rows_per_label: int = ROWS_PER_LABEL,
) -> QualityModel:
    """Fit on labelled texts; ``labels`` holds 1 for good and 0 for bad.

    At most ``rows_per_label`` texts of each label are read.  Half of them give
    the passages for the dictionaries, without lines that several passages
    share, as such lines are boilerplate that says nothing about a text.  The
    others fit the probability, each weighted by how many labelled rows it
    stands for.  Other labels, null ids and labels without a text are ignored.
    Without any labelled text every score is 0.5.
    """
    sample = _sample(labels, id_col, label_col, rows_per_label)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    for_passages = F.getbit("turn", F.lit(0)) == 1

    def cut(columns: dict[str, list]) -> dict[str, list]:
        rows = [(k, p) for k, t in zip(columns["label"], columns["text"]) for p in passages(t)]
        return {"label": [r[0] for r in rows], "passage": [r[1] for r in rows]}

    cuts = map_columns(texts.where(for_passages).select("label", "text"), cut, "label int, passage binary").distinct()
    found = [
        [bytes(r[0]) for r in cuts.where(F.col("label") == k).select("passage")
         .orderBy(F.xxhash64("passage"), "passage").limit(PASSAGES_PER_LABEL).collect()]
        for k in (0, 1)
    ]
    uses = Counter(line for part in found for p in part for line in set(p.split(b"\n")))
    shared = {line for line, n in uses.items() if n > 1}
    bad, good = (train_dictionary(part, shared) for part in found)

    def measure(columns: dict[str, list]) -> dict[str, list]:
        rows = [compressed_sizes(t, good, bad) for t in columns["text"]]
        return {"label": columns["label"], "sizes": [list(r) for r in rows]}

    measured = map_columns(
        texts.where(~for_passages).select("label", "text"), measure, "label int, sizes array<long>"
    ).collect()
    if not measured:
        return QualityModel(good, bad, (0.0, 0.0), (1.0, 1.0), (0.0,) * 6)
    label = np.array([r["label"] for r in measured], float)
    x = features(np.array([r["sizes"] for r in measured]))
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    totals = dict(labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(label_col).cast("int")).count().collect())
    share = np.array([totals.get(k, 0) / max(1, (label == k).sum()) for k in (0, 1)])[label.astype(int)]
    weights = fit_logistic(_design((x - centre) / spread), label, share / share.mean())
    return QualityModel(good, bad, tuple(centre), tuple(spread), tuple(weights))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` of every row, from 0 for bad to 1 for good.

    Whole texts are read.  A null text counts as empty and gets the score of an
    empty text.  Repeated rows and null ids each give a row; an empty table
    gives none.
    """

    def score(columns: dict[str, list]) -> dict[str, list]:
        sizes = [compressed_sizes(t, model.good, model.bad) for t in columns["text"]]
        return {"id": columns["id"], "score": model.scores(np.array(sizes)).tolist()}

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return map_columns(texts, score, f"id {kind}, score double").withColumnRenamed("id", id_col)
