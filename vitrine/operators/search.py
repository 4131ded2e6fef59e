"""Find listings by their words, ranked by BM25.

A listing's words are those of its title and colours.  A word counts more the
fewer listings hold it, and in a listing the more often it stands there and the
shorter the listing is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import fold_case

WORD = r"[\p{L}\p{Nd}]+"


def words_of(text: Column) -> Column:
    """Unbroken runs of letters and digits, lower-cased, repeats kept."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), fold_case)


def latest_names(raw: DataFrame) -> DataFrame:
    """``id, name``: the name that arrived last, of several the first in code-point order."""
    newest = F.min(F.struct((-F.unix_micros("ingestedAt")).alias("age"), "name"))
    return raw.where(F.col("name").isNotNull()).groupBy("id").agg(newest.alias("best")).select("id", "best.name")


def named_listings(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """The clean catalogue with each listing's ``name``, empty where no row has one."""
    return clean.join(latest_names(raw), "id", "left").withColumn("name", F.coalesce("name", F.lit("")))


def listing_words(named: DataFrame) -> DataFrame:
    """``id, words`` of every listing, from its name and colours."""
    return named.select("id", words_of(F.concat_ws(" ", "name", "colors")).alias("words"))


def search_listings(asked: DataFrame, listings: DataFrame, text: str = "color", k: int = 10) -> DataFrame:
    """``text, pos, id, score``: the ``k`` best of ``listings`` for every text of ``asked``.

    ``listings`` (``id, words``) is read several times, so give a stored table.
    Listings share at least one word with the text; equal scores go by id.  A
    text without a known word gets no rows.

    The most common word of a text is not looked up in full.  A listing that
    holds no other word of the text can only be among the best if it is among
    the best for that word alone, so those few are enough.
    """
    counted, mean = listings.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    queries = asked.select(text, F.array_sort(F.array_distinct(words_of(F.col(text)))).alias("query"))
    parts = queries.select("query").distinct().withColumn("word", F.explode("query"))
    held = (
        listings.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
        .join(parts.select("word").distinct(), "word", "left_semi")
        .groupBy("word", "id", "length")
        .agg(F.count(F.lit(1)).alias("f"))
    )
    known = held.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(counted) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = rarity * (2.2 * F.col("f")) / (F.col("f") + 0.3 + 0.9 * F.col("length") / F.lit(mean))
    weights = held.join(known, "word").select("word", "id", weight.alias("weight"))

    parts = parts.join(known, "word")
    common = parts.groupBy("query").agg(F.max(F.struct("n", "word"))["word"].alias("common"))
    others = parts.join(common, "query").where(F.col("word") != F.col("common")).select("query", "word")
    best_first = Window.partitionBy("word").orderBy(F.round("weight", 6).desc(), "id")
    best_alone = weights.withColumn("pos", F.row_number().over(best_first)).where(F.col("pos") <= k)
    found = (
        others.join(weights, "word").select("query", "id")
        .unionByName(common.join(best_alone, F.col("common") == F.col("word")).select("query", "id"))
        .distinct()
    )
    scored = (
        found.withColumn("word", F.explode("query"))
        .join(weights, ["word", "id"])
        .groupBy("query", "id")
        .agg(F.round(F.sum("weight"), 6).alias("score"))
    )
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    top = scored.withColumn("pos", F.row_number().over(ranked)).where(F.col("pos") <= k)
    return queries.join(top, "query").select(text, "pos", "id", "score")
