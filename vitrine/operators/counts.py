"""Brand counts per day and their encodings.

``daily_brand_counts`` is a two-stage hash aggregate (partial counts per map
task, then final), so a brand holding a tenth of all rows never gathers in
one task.  Every per-day encoding (ordered list, JSON, packed text, map) is
built from those counts, i.e. from at most one row per brand of the day, and
the order inside each list is ``cnt`` descending then ``brand`` ascending in
code-point order.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions import brand_pairs_json, decode_brand_pairs
from vitrine.operators.latest import with_day

PAIR_TYPE = T.ArrayType(
    T.StructType([T.StructField("brand", T.StringType()), T.StructField("cnt", T.LongType())])
)


def daily_brand_counts(clean: DataFrame) -> DataFrame:
    """``day, brand, cnt``: clean rows per UTC day and exact brand text."""
    return with_day(clean).groupBy("day", "brand").agg(F.count(F.lit(1)).alias("cnt"))


def daily_brand_lists(counts: DataFrame) -> DataFrame:
    """``day, brands``: each day's counts as ``array<struct<brand, cnt>>``,
    largest first, ties by brand.

    The array is sorted inside the aggregate with the natural order of
    ``struct(-cnt, brand)``, so no global sort or range shuffle runs before
    the regrouping and no comparator is interpreted per comparison.
    """
    collected = counts.groupBy("day").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("cnt")).alias("neg"), F.col("brand")))).alias("pairs")
    )
    ordered = F.transform("pairs", lambda p: F.struct(p["brand"].alias("brand"), (-p["neg"]).alias("cnt")))
    return collected.select("day", ordered.cast(PAIR_TYPE).alias("brands"))


def brand_list_json(lists: DataFrame) -> DataFrame:
    """``day, brand_counts``: the list rendered as ``[["brand", cnt], ...]``."""
    return lists.select("day", brand_pairs_json("brands").alias("brand_counts"))


def brand_rows_from_json(lists: DataFrame) -> DataFrame:
    """``day, pos, brand, cnt``: the pairs of each day's JSON list, ``pos`` from 1."""
    pairs = lists.select("day", F.posexplode(decode_brand_pairs("brand_counts")).alias("at", "pair"))
    return pairs.select("day", (F.col("at") + 1).cast("int").alias("pos"), "pair.brand", "pair.cnt")


def packed_brand_counts(lists: DataFrame, pair_sep: str = ":", item_sep: str = "|") -> DataFrame:
    """``day, packed``: ``brand:cnt|brand:cnt`` in list order.

    Brands are not escaped, so a brand holding a separator makes the text
    ambiguous; ``unpack_brand_counts`` documents the loss.
    """
    pieces = F.transform(
        "brands", lambda p: F.concat(p["brand"], F.lit(pair_sep), p["cnt"].cast("string"))
    )
    return lists.select("day", F.array_join(pieces, item_sep).alias("packed"))


def unpack_brand_counts(packed: DataFrame, pair_sep: str = ":", item_sep: str = "|") -> DataFrame:
    """``day, brand, cnt`` from packed texts.

    Each text is split at every ``item_sep``; each piece at its first
    ``pair_sep``.  ``cnt`` is the count text as a whole number, or null when
    it is not one or the piece has no separator.
    """
    pieces = packed.select(
        "day", F.explode(F.split("packed", _regex_literal(item_sep), -1)).alias("piece")
    )
    at = F.instr("piece", pair_sep)
    brand = F.substring_index("piece", pair_sep, 1)
    count_text = F.when(at > 0, F.substr(F.col("piece"), at + F.lit(len(pair_sep))))
    cnt = F.when(count_text.rlike(r"^[0-9]+\z"), count_text.try_cast("bigint"))
    return pieces.select("day", brand.alias("brand"), cnt.alias("cnt"))


def brand_count_map(lists: DataFrame) -> DataFrame:
    """``day, brand_map``: brand to count; brands of a day are distinct."""
    return lists.select("day", F.map_from_entries("brands").alias("brand_map"))


def ranked_brand_rows(counts: DataFrame) -> DataFrame:
    """``pos, brand, cnt`` for a single day's counts, ``pos`` from 1.

    Meant for the counts of one day (bounded by the brands of that day).
    """
    w = Window.orderBy(F.desc("cnt"), "brand")
    return counts.select(F.row_number().over(w).cast("int").alias("pos"), "brand", "cnt")


def brand_list_summary() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The default per-day summary: the day's ``[[brand, cnt], ...]`` JSON list.

    Returned as a closure, which Spark ships to its Python workers by value,
    so the workers need pandas but not this package.  The function receives
    one day's counts (one row per brand), so its input is bounded by the
    brands of a day, never by the rows of the catalogue.
    """

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        import json

        # Python compares str by code point, the order the list promises.
        ordered = pdf.sort_values(["cnt", "brand"], ascending=[False, True], kind="mergesort")
        pairs = [[b, int(c)] for b, c in zip(ordered["brand"], ordered["cnt"])]
        return pd.DataFrame(
            {"day": [pdf["day"].iloc[0]], "brand_counts": [json.dumps(pairs, ensure_ascii=False)]}
        )

    return summarize


def summarize_days(
    counts: DataFrame,
    summary: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
    schema: str = "day date, brand_counts string",
) -> DataFrame:
    """Apply a per-day summary function to each day's counts (a grouped-map hook).

    The function sees a whole day's counts as one pandas frame, so its result
    cannot depend on partitioning.  It runs after the count aggregate, which
    bounds each group by the number of brands that day.  Without ``summary``
    the day's JSON brand list is produced.
    """
    fn = summary if summary is not None else brand_list_summary()
    return counts.groupBy("day").applyInPandas(fn, schema=schema)


def _regex_literal(text: str) -> str:
    import re

    return re.escape(text)


def reconcile_days(clean: DataFrame, counts: DataFrame, latest: DataFrame) -> DataFrame:
    """One check row per day of the clean catalogue.

    ``clean_rows`` counts the day's clean rows, ``counted_rows`` and
    ``n_brands`` summarize its brand counts, ``latest_brand_counted`` tells
    whether the day winner's brand is among them; ``ok`` holds when both
    checks pass.  All inputs are per-day or per-(day, brand) aggregates.
    """
    per_day = with_day(clean).groupBy("day").agg(F.count(F.lit(1)).alias("clean_rows"))
    summed = counts.groupBy("day").agg(
        F.sum("cnt").cast("bigint").alias("counted_rows"), F.count(F.lit(1)).alias("n_brands")
    )
    winner = latest.select("day", F.col("brand").alias("w_brand"))
    has_brand = (
        winner.join(counts, (winner["day"] == counts["day"]) & (winner["w_brand"] == counts["brand"]), "left_semi")
        .select("day")
        .withColumn("latest_brand_counted", F.lit(True))
    )
    out = per_day.join(summed, "day", "left").join(has_brand, "day", "left")
    counted = F.coalesce("latest_brand_counted", F.lit(False))
    return out.select(
        "day",
        "clean_rows",
        F.coalesce("counted_rows", F.lit(0)).cast("bigint").alias("counted_rows"),
        F.coalesce("n_brands", F.lit(0)).cast("bigint").alias("n_brands"),
        counted.alias("latest_brand_counted"),
        ((F.col("clean_rows") == F.coalesce("counted_rows", F.lit(0))) & counted).alias("ok"),
    )
