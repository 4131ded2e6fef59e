"""Colour jobs: tokens, filters, the newest items per colour (one colour or
every colour at once), bulk answers to logged colour requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import lookup as Q
from vitrine.operators import tags as G
from vitrine.plans.catalog import CLEAN_CATALOG_CTES, clean_of
from vitrine.plans.days import requests_of

# The colour asked by the single-colour jobs.
FILTER_COLOR = "Blue"
FOLDED_COLOR = "blue"
TOP_K = 10

TOKENS_CTES = CLEAN_CATALOG_CTES + """,
tokens AS (
  SELECT clean.*, CAST(t.pos - 1 AS INTEGER) AS pos, t.color
  FROM clean, LATERAL (SELECT * FROM unnest(string_split(colors, ','))
                       WITH ORDINALITY AS u(color, pos)) t),
top_all AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY color ORDER BY dateAdded DESC, id) AS INTEGER) AS rank_pos
  FROM tokens WHERE color <> ''
  QUALIFY rank_pos <= 10)
"""

COLOR_TOKENS_SQL = TOKENS_CTES + "SELECT id, pos, color FROM tokens"
COLOR_KEYS_SQL = TOKENS_CTES + "SELECT DISTINCT color, 'color:' || lower(color) AS color_key FROM tokens WHERE color <> ''"
DISTINCT_COLORS_SQL = TOKENS_CTES + "SELECT DISTINCT color FROM tokens"
COLOR_FILTER_EXACT_SQL = TOKENS_CTES + "SELECT id, colors FROM tokens WHERE color = 'Blue'"
COLOR_FILTER_EXACT_DISTINCT_SQL = TOKENS_CTES + "SELECT id, colors FROM clean WHERE list_contains(string_split(colors, ','), 'Blue')"
COLOR_FILTER_CONTAINS_SQL = TOKENS_CTES + "SELECT id, colors FROM clean WHERE contains(colors, 'Blue')"
COLOR_FILTER_REGEX_SQL = TOKENS_CTES + "SELECT id, colors FROM clean WHERE regexp_matches(colors, 'Blue([^ ]|$)')"
ITEMS_BY_COLOR_SQL = TOKENS_CTES + """
SELECT rank_pos AS pos, id, brand, string_split(colors, ',') AS colors, dateAdded FROM top_all WHERE color = 'Blue'
"""
TOP_ITEMS_ALL_COLORS_SQL = TOKENS_CTES + "SELECT color, rank_pos AS pos, id, dateAdded FROM top_all"
TOP_ITEMS_ALL_COLORS_DISTINCT_TAGS_SQL = TOKENS_CTES + """
SELECT color, CAST(row_number() OVER (PARTITION BY color ORDER BY dateAdded DESC, id) AS INTEGER) AS pos, id, dateAdded
FROM (SELECT DISTINCT color, id, dateAdded FROM tokens WHERE color <> '')
QUALIFY pos <= 10
"""
TOP_ITEMS_ALL_COLORS_IGNORE_CASE_SQL = TOKENS_CTES + """
SELECT color, CAST(row_number() OVER (PARTITION BY color ORDER BY dateAdded DESC, id) AS INTEGER) AS pos, id, dateAdded
FROM (SELECT lower(color) AS color, id, dateAdded FROM tokens WHERE color <> '')
QUALIFY pos <= 10
"""
TOP_ITEMS_ALL_COLORS_TRIMMED_SQL = TOKENS_CTES + """
SELECT color, CAST(row_number() OVER (PARTITION BY color ORDER BY dateAdded DESC, id) AS INTEGER) AS pos, id, dateAdded
FROM (SELECT trim(color, ' ') AS color, id, dateAdded FROM tokens WHERE trim(color, ' ') <> '')
QUALIFY pos <= 10
"""
TOP_ITEMS_ALL_COLORS_CONTAINS_SQL = TOKENS_CTES + """
SELECT color, CAST(row_number() OVER (PARTITION BY color ORDER BY dateAdded DESC, id) AS INTEGER) AS pos, id
FROM clean JOIN (SELECT DISTINCT color FROM tokens WHERE color <> '') v ON contains(clean.colors, v.color)
QUALIFY pos <= 10
"""
ITEMS_BY_COLOR_IGNORE_CASE_SQL = TOKENS_CTES + """
SELECT CAST(row_number() OVER (ORDER BY dateAdded DESC, id) AS INTEGER) AS pos, id, brand,
  string_split(colors, ',') AS colors, dateAdded
FROM tokens WHERE lower(color) = 'blue'
ORDER BY dateAdded DESC, id LIMIT 10
"""
DISTINCT_COLOR_LISTS_SQL = TOKENS_CTES + "SELECT DISTINCT string_split(colors, ',') AS colors FROM clean"
COLOR_ANSWERS_CTES = TOKENS_CTES + """,
answers AS (
  SELECT color, count(*) AS n,
    list({'id': id, 'brand': brand, 'colors': string_split(colors, ','), 'dateAdded': dateAdded}
         ORDER BY rank_pos) AS items
  FROM top_all GROUP BY color)
"""
ITEMS_BY_COLOR_BATCH_LOOKUP_SQL = COLOR_ANSWERS_CTES + """
SELECT request_id, arg AS color, CAST(coalesce(n, 0) AS INTEGER) AS n_items,
  CASE WHEN items IS NULL THEN [] ELSE items END AS items
FROM api_requests LEFT JOIN answers ON api_requests.arg = answers.color
WHERE route = 'getItemsbyColor'
"""
COLOR_REQUEST_MISSES_SQL = TOKENS_CTES + """
SELECT arg AS color, count(*) AS requests,
  CASE WHEN arg IS NULL OR arg = '' THEN 'empty' ELSE 'no_match' END AS reason
FROM api_requests
WHERE route = 'getItemsbyColor' AND (arg IS NULL OR arg NOT IN (SELECT color FROM top_all))
GROUP BY arg
"""


def color_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, pos, color``: one row per token occurrence of each clean row."""
    return G.color_tokens(clean_of(spark, data_dir))


def color_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """``color, color_key``: the stored key of each non-empty token."""
    return G.color_keys(clean_of(spark, data_dir))


def distinct_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct colour token, the empty token included."""
    return G.distinct_colors(clean_of(spark, data_dir))


def distinct_color_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct colour token list, order significant."""
    return G.distinct_color_lists(clean_of(spark, data_dir))


def color_filter_exact(spark: SparkSession, data_dir: str, color: str = FILTER_COLOR) -> DataFrame:
    """Items with ``color`` as an exact token, once per occurrence."""
    return G.filter_exact(clean_of(spark, data_dir), color)


def color_filter_exact_distinct(spark: SparkSession, data_dir: str, color: str = FILTER_COLOR) -> DataFrame:
    """Items with ``color`` as an exact token, each item once."""
    return G.filter_exact_distinct(clean_of(spark, data_dir), color)


def color_filter_contains(spark: SparkSession, data_dir: str, color: str = FILTER_COLOR) -> DataFrame:
    """Items whose colour text contains ``color`` as a substring."""
    return G.filter_contains(clean_of(spark, data_dir), color)


def color_filter_regex(spark: SparkSession, data_dir: str, color: str = FILTER_COLOR) -> DataFrame:
    """Items whose colour text has ``color`` not directly followed by a space."""
    return G.filter_not_before_space(clean_of(spark, data_dir), color)


def items_by_color(spark: SparkSession, data_dir: str, color: str = FILTER_COLOR) -> DataFrame:
    """The colour route: the ten newest items having ``color`` as a token."""
    return G.items_for_tag(clean_of(spark, data_dir), color, TOP_K)


def items_by_color_ignore_case(spark: SparkSession, data_dir: str, color: str = FOLDED_COLOR) -> DataFrame:
    """The ten newest items for ``color`` matched regardless of case."""
    return G.items_for_tag(clean_of(spark, data_dir), color, TOP_K, ignore_case=True)


def _top(df: DataFrame, with_ts: bool = True) -> DataFrame:
    cols = ["color", "pos", "id"] + (["dateAdded"] if with_ts else [])
    return df.select(*cols)


def top_items_all_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest items for every colour token, in one job."""
    return _top(G.top_items_all_tags(clean_of(spark, data_dir), TOP_K))


def top_items_all_colors_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten newest per colour with case folded; ``color`` is the folded token."""
    return _top(G.top_items_all_tags(clean_of(spark, data_dir), TOP_K, normalize=G.fold_tag))


def top_items_all_colors_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten newest per colour after trimming spaces around tokens."""
    return _top(G.top_items_all_tags(clean_of(spark, data_dir), TOP_K, normalize=G.trim_tag))


def top_items_all_colors_distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten newest per colour, each item at most once per colour."""
    return _top(G.top_items_all_tags(clean_of(spark, data_dir), TOP_K, distinct_per_row=True))


def top_items_all_colors_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten newest per colour token, matched by substring of the colour text."""
    return _top(G.top_items_all_tags_by_occurrence(clean_of(spark, data_dir), TOP_K), with_ts=False)


def top_items_all_colors_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten newest per colour token occurring not directly followed by a space."""
    top = G.top_items_all_tags_by_occurrence(clean_of(spark, data_dir), TOP_K, not_before_space=True)
    return _top(top, with_ts=False)


def color_answers(clean: DataFrame) -> DataFrame:
    """``color, n_items, items``: the colour route's answer for every token."""
    return G.items_array(G.top_items_all_tags(clean, TOP_K))


def items_by_color_batch_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged colour request answered from the all-colours answer."""
    answers = color_answers(clean_of(spark, data_dir))
    return Q.color_item_answers(answers, requests_of(spark, data_dir))


def items_by_color_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """``color, items``: every colour's answer as the route's JSON array."""
    answers = color_answers(clean_of(spark, data_dir))
    return answers.select("color", Q.items_json("items").alias("items"))


def color_request_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested colours that return nothing, how often asked, and why."""
    return Q.color_request_misses(requests_of(spark, data_dir), G.tag_vocabulary(clean_of(spark, data_dir)))


def color_item_counts_approx(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """``color, n_items``: estimated distinct items carrying each token.

    An HLL sketch per token merges map-side, so even the most common token
    is never gathered in one task; small sets stay exact inside the sketch
    and large ones carry about 0.8% relative error at ``lg_k=14``.
    """
    entries = G.tag_entries(clean_of(spark, data_dir))
    sketch = F.hll_sketch_agg("id", lg_k)
    return entries.groupBy("color").agg(F.hll_sketch_estimate(sketch).alias("n_items"))


