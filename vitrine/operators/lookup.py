"""Answering questions from per-key answer tables, one key or many at once.

A lookup never fails: a malformed or unknown key is an explicit miss.  Bulk
lookups join the request log with the answer table on the key; the answer
table holds one row per key (bounded by the calendar for days, by the tag
vocabulary for colours), so Spark broadcasts it when it is small and falls
back to a shuffled join, split by adaptive execution when some keys are asked
far more often than others.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import ITEM_JSON_OPTIONS, parse_day_text, split_tags

# Route names as the request log records them.
ROUTE_RECENT = "getRecentItem"
ROUTE_BRANDS = "getBrandsCount"
ROUTE_COLOR = "getItemsbyColor"
ROUTE_HEALTH = "health"

EMPTY_ITEMS = "array<struct<id:string,brand:string,colors:array<string>,dateAdded:timestamp>>"


def recent_item(latest: DataFrame, day_text: str | None) -> DataFrame:
    """``id, brand, colors[]`` of the day's winner; zero rows on a miss."""
    day = parse_day_text(F.lit(day_text).cast("string"))
    return latest.where(F.col("day") == day).select("id", "brand", split_tags("colors").alias("colors"))


def day_texts_frame(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """A one-column frame ``arg`` of day texts to look up together."""
    return spark.createDataFrame([(t,) for t in texts], "arg string")


def recent_items_for(latest: DataFrame, texts: DataFrame) -> DataFrame:
    """``day, id, brand, colors`` for every distinct valid day text with a winner."""
    days = texts.select(parse_day_text("arg").alias("day")).where(F.col("day").isNotNull()).distinct()
    return latest.join(days, "day", "left_semi").select("day", "id", "brand", "colors")


def requests_for(requests: DataFrame, route: str) -> DataFrame:
    return requests.where(F.col("route") == route)


def recent_item_answers(latest: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per day-route request: ``request_id, day, found, id, brand, colors[]``."""
    asked = requests_for(requests, ROUTE_RECENT).select("request_id", parse_day_text("arg").alias("day"))
    won = latest.select("day", "id", "brand", "colors")
    joined = asked.join(won, "day", "left")
    return joined.select(
        "request_id",
        "day",
        F.col("id").isNotNull().alias("found"),
        "id",
        "brand",
        split_tags("colors").alias("colors"),
    )


def brand_rows_for_day(counts: DataFrame, day_text: str | None) -> DataFrame:
    """``pos, brand, cnt`` for one day text, largest first; zero rows on a miss."""
    from vitrine.operators.counts import ranked_brand_rows

    day = parse_day_text(F.lit(day_text).cast("string"))
    return ranked_brand_rows(counts.where(F.col("day") == day))


def brand_rows_from_list(lists: DataFrame, day_text: str | None) -> DataFrame:
    """``pos, brand, cnt`` from a stored per-day list for one day text.

    The stored list is already ordered, so ``pos`` is the array position;
    zero rows on a miss.
    """
    day = parse_day_text(F.lit(day_text).cast("string"))
    one = lists.where(F.col("day") == day)
    return one.select(F.posexplode("brands").alias("p", "b")).select(
        (F.col("p") + 1).cast("int").alias("pos"), F.col("b.brand").alias("brand"), F.col("b.cnt").alias("cnt")
    )


def brand_count_answers(lists_json: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per counts-route request: ``request_id, day, found, brand_counts``."""
    asked = requests_for(requests, ROUTE_BRANDS).select("request_id", parse_day_text("arg").alias("day"))
    joined = asked.join(lists_json.select("day", "brand_counts"), "day", "left")
    return joined.select(
        "request_id", "day", F.col("brand_counts").isNotNull().alias("found"), "brand_counts"
    )


def color_item_answers(answers: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per colour-route request: ``request_id, color, n_items, items``.

    ``answers`` holds ``color, n_items, items`` per stored colour.  The
    colour is the argument exactly as logged; null, empty or unknown colours
    get an empty array and 0.
    """
    asked = requests_for(requests, ROUTE_COLOR).select("request_id", F.col("arg").alias("color"))
    stored = answers.select(F.col("color").alias("_color"), "n_items", "items")
    joined = asked.join(stored, asked["color"] == stored["_color"], "left")
    return joined.select(
        "request_id",
        "color",
        F.coalesce("n_items", F.lit(0)).cast("int").alias("n_items"),
        F.coalesce("items", F.array().cast(EMPTY_ITEMS)).alias("items"),
    )


def color_request_misses(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``color, requests, reason`` for requested colours that return nothing.

    These are the ones that no item carries, so requests are counted per text
    and compared with the distinct colours of ``vocabulary``.  ``reason`` is
    ``empty`` for a null or empty colour, else ``no_match``; null colours form
    one row.
    """
    asked = requests_for(requests, ROUTE_COLOR).groupBy(F.col("arg").alias("color")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    reason = F.when(F.col("color").isNull() | (F.col("color") == ""), "empty").otherwise("no_match")
    return asked.join(vocabulary, "color", "left_anti").select("color", "requests", reason.alias("reason"))


def items_json(items_col: str = "items"):
    """Render an items array as the colour route's JSON array."""
    return F.to_json(F.col(items_col), ITEM_JSON_OPTIONS)
