"""Language of a text from its letters, its declaration, its address and its host.

The evidence is fused by Bayes' rule.  Letter triples give a likelihood for each
language, fitted on a bounded sample of the rows of every label.  The language that the
markup declares and the country suffix of the address count as witnesses of
limited trust.  The prior of a host is estimated from all its rows, smoothed
towards the prior of its domain, and that towards the prior of all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import map_columns
from vitrine.llm.sizes import hint_by_size
from vitrine.session import shared_dir

SAMPLE_ROWS = 5_000  # about so many rows of each label are fitted on; a rarer label gives all it has
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
HASH_RANGE = 1 << 30
CHUNK = 1 << 20  # bytes of a long text scored at once
TRUST = {"declared": 0.9, "suffix": 0.7}  # chance that a witness names the true language
PRIOR_ROWS = 20.0  # rows that the wider prior counts for
SUFFIX_LANGUAGES = {
    "at": "de", "de": "de", "ar": "es", "es": "es", "mx": "es", "fr": "fr",
    "au": "en", "uk": "en", "us": "en", "it": "it", "nl": "nl", "pl": "pl", "pt": "pt",
}

#: ASCII letters in lower case, bytes of other scripts as they are, all else a space.
LETTERS = bytes(b | 32 if chr(b & 127).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))

HAS_LETTERS = r"[A-Za-z\x{80}-\x{10FFFF}]"


def triples(text: str | None) -> np.ndarray:
    """The bucket of every three bytes around a letter."""
    code = np.frombuffer(f" {text or ''} ".encode().translate(LETTERS), np.uint8).astype(np.uint32)
    three = (code[:-2] << 16 | code[1:-1] << 8 | code[2:])[code[1:-1] != 32]
    return (three * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds the log probability of every bucket in every language."""

    languages: list[str]
    table: np.ndarray

    def score(self, text: str | None) -> tuple[int, np.ndarray]:
        """Number of triples, and the log likelihood of each language over an even spread."""
        count, total = 0, np.zeros(len(self.languages))
        for start in range(0, len(text or "") or 1, CHUNK):
            found = triples((text or "")[start : start + CHUNK])
            count += len(found)
            total += self.table[found].sum(axis=0, dtype=np.float64)
        return count, total


def fit_languages(
    labelled: DataFrame, id_col: str, text_col: str, label_col: str, sample_rows: int = SAMPLE_ROWS
) -> LanguageModel:
    """Fit letter triples on about ``sample_rows`` rows of every label, chosen by their hashes.

    Every label with a text that has letters becomes a language, however rare it is.
    """
    rows = labelled.select(
        F.col(text_col).alias("text"),
        _main_tag(F.col(label_col)).alias("label"),
        F.pmod(F.xxhash64(id_col, text_col), F.lit(HASH_RANGE)).alias("hash"),
    ).where(F.col("label").isNotNull() & F.col("text").rlike(HAS_LETTERS))
    labels = rows.groupBy("label").agg(F.count("*").alias("n"), F.min("hash").alias("lowest")).checkpoint()
    bound = F.greatest(F.col("lowest"), F.lit(float(HASH_RANGE) * sample_rows) / F.col("n"))
    chosen = labels.select("label", bound.alias("bound"))

    def count(columns: dict[str, list]) -> dict[str, list]:
        found: dict[str, np.ndarray] = {}
        for text, label in zip(columns["text"], columns["label"]):
            sums = found.setdefault(label, np.zeros(BUCKETS, np.int64))
            sums += np.bincount(triples(text), minlength=BUCKETS)
        used = [np.flatnonzero(x) for x in found.values()]
        return {"label": list(found), "bucket": used, "n": [x[u] for x, u in zip(found.values(), used)]}

    sample = rows.join(F.broadcast(chosen), "label").where("hash <= bound").select("text", "label")
    counts = map_columns(sample, count, "label string, bucket array<long>, n array<long>")
    totals = (
        counts.select("label", F.inline(F.arrays_zip("bucket", "n")))
        .groupBy("label", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(totals["label"].unique().to_pylist())
    table = np.full((BUCKETS, len(languages)), 0.1)
    if languages:
        column = pc.index_in(totals["label"], value_set=pa.array(languages, totals["label"].type)).to_numpy()
        table[totals["bucket"].to_numpy(), column] += totals["n"].to_numpy()
        table = np.log(table / table.sum(axis=0)) + np.log(BUCKETS)
    return LanguageModel(languages, table.astype(np.float32))


def _main_tag(tag: Column) -> Column:
    """``en`` for ``en-GB``; null for a blank tag."""
    return F.nullif(F.lower(F.substring_index(F.trim(F.translate(tag, "_", "-")), "-", 1)), F.lit(""))


def _prior(counts: np.ndarray, wider: np.ndarray) -> np.ndarray:
    """Share of each language in ``counts``, smoothed by ``PRIOR_ROWS`` rows of ``wider``."""
    return (counts + PRIOR_ROWS * wider) / (counts.sum(axis=-1, keepdims=True) + PRIOR_ROWS)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str,
    text_col: str,
    declared: Column | None = None,
    host: Column | None = None,
) -> DataFrame:
    """One row per input row: the id, ``language``, ``confidence`` and ``accepted``.

    ``declared`` is the language that the markup names and ``host`` the name of the
    site; either may be missing or null and then says nothing.  A text is rejected,
    with the language ``und``, if it has no letters, null and empty ones included,
    or if letters spread evenly explain it better than any language.  A model without
    languages cannot tell: then texts that have letters or a declared language are
    accepted as ``und``.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    languages = model.languages
    shared = spark.sparkContext.broadcast(model)
    nothing = F.lit(None).cast("string")
    host = nothing if host is None else F.lower(host)
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        _main_tag(nothing if declared is None else declared).alias("declared"),
        F.nullif(host, F.lit("")).alias("host"),
    )

    def score(columns: dict[str, list]) -> dict[str, list]:
        found = [shared.value.score(t) for t in columns.pop("text")]
        scores = [s for _, s in found]
        known = [n > 0 and len(s) > 0 and s.max() > 0 for n, s in found]
        guess = [int(s.argmax()) if k else None for k, s in zip(known, scores)]
        letters = [n > 0 for n, _ in found]
        return columns | {"letters": letters, "guess": guess, "scores": [s.tolist() for s in scores]}

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, declared string, host string, letters boolean, guess int, scores array<double>"
    scored = map_columns(rows, score, schema).checkpoint()

    per_language = [F.count(F.when(F.col("guess") == k, 1)) for k in range(len(languages))]
    hosts = scored.where("host is not null").groupBy("host").agg(F.array(*per_language).alias("on_host"))
    domain = F.substring_index("host", ".", -2)
    sums = [F.sum(F.col("on_host")[k]) for k in range(len(languages))]
    domains = hosts.groupBy(domain.alias("domain")).agg(F.array(*sums).alias("on_domain"))
    hosts = hosts.withColumn("domain", domain).join(domains, "domain").drop("domain")
    everywhere = np.array(scored.agg(F.array(*per_language)).first()[0], float)
    all_rows = _prior(everywhere, np.full(len(languages), 1 / max(1, len(languages))))

    def witness(named: list[str | None], trust: float) -> np.ndarray:
        """Log chance of each language's texts to be so named; even for unknown names."""
        others = (1 - trust) / max(1, len(languages) - 1)
        chances = [[trust if x == n else others for x in languages] if n in languages
                   else [1.0] * len(languages) for n in named]
        return np.log(np.array(chances).reshape(len(named), len(languages)))

    def fuse(columns: dict[str, list]) -> dict[str, list]:
        n, none = len(columns["id"]), [0] * len(languages)
        on_host, on_domain = (np.array([x or none for x in columns[c]], float) for c in ("on_host", "on_domain"))
        own = [k for k, (g, h) in enumerate(zip(columns["guess"], columns["host"])) if g is not None and h]
        for counts in (on_host, on_domain):  # a text is no evidence for its own prior
            counts[own, [columns["guess"][k] for k in own]] -= 1
        suffixes = [SUFFIX_LANGUAGES.get((h or "").rpartition(".")[2]) for h in columns["host"]]
        total = np.array(columns["scores"], float).reshape(n, len(languages))
        total += witness(columns["declared"], TRUST["declared"]) + witness(suffixes, TRUST["suffix"])
        total += np.log(_prior(on_host, _prior(on_domain, all_rows)))
        accepted = [g is not None for g in columns["guess"]]
        if not languages:
            accepted = [x or d is not None for x, d in zip(columns["letters"], columns["declared"])]
            return {"id": columns["id"], "language": ["und"] * n, "confidence": [0.0] * n, "accepted": accepted}
        chance = np.exp(total - total.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        return {
            "id": columns["id"],
            "language": [languages[k] if a else "und" for k, a in zip(best, accepted)],
            "confidence": [float(c) if a else 0.0 for c, a in zip(chance.max(axis=1), accepted)],
            "accepted": accepted,
        }

    schema = f"id {kind}, language string, confidence double, accepted boolean"
    return map_columns(scored.join(hint_by_size(hosts), "host", "left"), fuse, schema).withColumnRenamed("id", id_col)
