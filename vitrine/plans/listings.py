"""Listing jobs: search by words, one product under several ids, and offers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import offers, recovery, search
from vitrine.operators.clean import clean_catalog
from vitrine.operators.products import same_products
from vitrine.plans.catalog import catalog
from vitrine.plans.colors import TOKENS_CTES, color_request_misses
from vitrine.sources.store import ResultStore

NAMED_CTES = TOKENS_CTES + """,
names AS (
  SELECT id, name FROM catalog_rows WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestedAt DESC, name) = 1),
named AS (SELECT clean.*, coalesce(name, '') AS name FROM clean LEFT JOIN names USING (id))
"""
TITLE_SEARCH_SQL = NAMED_CTES + r""",
asked AS (
  SELECT DISTINCT arg AS color FROM api_requests
  WHERE route = 'getItemsbyColor' AND arg <> '' AND arg NOT IN (SELECT color FROM top_all)),
asked_words AS (
  SELECT DISTINCT color, lower(unnest(regexp_extract_all(color, '[\p{L}\p{Nd}]+'))) AS word FROM asked),
lists AS (SELECT id, regexp_extract_all(name || ' ' || colors, '[\p{L}\p{Nd}]+') AS words FROM named),
totals AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM lists),
held AS (
  SELECT id, word, length, count(*) AS f
  FROM (SELECT id, len(words) AS length, lower(unnest(words)) AS word FROM lists) GROUP BY ALL),
weighted AS (
  SELECT id, word, f, length, count(*) OVER (PARTITION BY word) AS n FROM held),
scored AS (
  SELECT color, id, round(sum(ln(1 + (total - n + 0.5::DOUBLE) / (n + 0.5::DOUBLE)) * 2.2::DOUBLE * f
    / (f + 0.3::DOUBLE + 0.9::DOUBLE * length / mean)), 6) AS score
  FROM asked_words JOIN weighted USING (word), totals GROUP BY color, id)
SELECT color, CAST(row_number() OVER (PARTITION BY color ORDER BY score DESC, id) AS INTEGER) AS pos, id, score
FROM scored QUALIFY pos <= 10
"""
SAME_PRODUCT_LISTINGS_SQL = NAMED_CTES.replace("WITH", "WITH RECURSIVE", 1) + r""",
words AS (
  SELECT id, brand, word, count(*) AS f
  FROM (SELECT id, lower(trim(brand, ' ')) AS brand, lower(unnest(regexp_extract_all(name, '[\p{L}\p{Nd}]+'))) AS word
        FROM named) GROUP BY ALL),
sizes AS (SELECT id, sum(f) AS size FROM words GROUP BY id),
shared AS (
  SELECT a.id AS a, b.id AS b, sum(least(a.f, b.f)) AS alike
  FROM words a JOIN words b ON a.brand = b.brand AND a.word = b.word AND a.id <> b.id GROUP BY ALL),
links AS (
  SELECT a, b FROM shared JOIN sizes x ON x.id = a JOIN sizes y ON y.id = b
  WHERE 10 * alike >= 9 * (x.size + y.size - alike)),
reached AS (
  SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a)
SELECT a AS id, least(a, min(b)) AS product_id, count(DISTINCT b) FILTER (b <> a) + 1 AS listings FROM reached GROUP BY a
"""
SIGHTINGS_CTES = r"""
WITH parts AS (
  SELECT *, trim(unnest(string_split(dateSeen, ',')), ' ') AS part
  FROM (SELECT row_number() OVER () AS offer, * FROM catalog_rows)),
sightings AS (
  SELECT * EXCLUDE part, timezone('UTC', try_strptime(part, '%Y-%m-%dT%H:%M:%SZ')) AS seen FROM parts
  WHERE regexp_full_match(part, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
    AND try_strptime(part, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)
"""
LISTING_AVAILABILITY_SQL = SIGHTINGS_CTES + """,
seen AS (SELECT DISTINCT id, seen FROM sightings),
opens AS (
  SELECT *, coalesce(epoch(seen) - epoch(lag(seen) OVER (PARTITION BY id ORDER BY seen)) > 2592000, true) AS is_new FROM seen),
spans AS (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY id ORDER BY seen) AS span FROM opens)
SELECT id, min(seen) AS seen_from, max(seen) AS seen_to, count(*) AS sightings FROM spans GROUP BY id, span
"""
MERCHANT_PRICE_CONFLICTS_SQL = SIGHTINGS_CTES + """,
offers AS (
  SELECT id, currency, merchant, priceMin, priceMax, min(seen) AS since, max(seen) AS until FROM sightings
  WHERE merchant IS NOT NULL AND currency IS NOT NULL AND priceMin <= priceMax AND NOT isnan(priceMin) AND NOT isnan(priceMax)
  GROUP BY offer, id, currency, merchant, priceMin, priceMax)
SELECT DISTINCT a.id, a.currency, a.merchant AS low_merchant, a.priceMax AS low_price,
  b.merchant AS high_merchant, b.priceMin AS high_price,
  greatest(a.since, b.since) AS overlap_from, least(a.until, b.until) AS overlap_to
FROM offers a JOIN offers b ON a.id = b.id AND a.currency = b.currency AND a.priceMax < b.priceMin
  AND a.since <= b.until AND b.since <= a.until
"""
RECOVERED_LISTINGS_SQL = NAMED_CTES + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id
    ORDER BY dateAdded DESC NULLS LAST, brand ASC NULLS LAST, colors ASC NULLS LAST) AS n FROM projected),
merged AS (
  SELECT id, first(brand ORDER BY n) FILTER (brand IS NOT NULL) AS brand, first(brand ORDER BY n) AS chosen,
    first(colors ORDER BY n) FILTER (colors IS NOT NULL) AS colors, max(dateAdded) AS dateAdded
  FROM numbered WHERE id NOT IN (SELECT id FROM clean) GROUP BY id),
titled AS (
  SELECT m.*, (
    SELECT max_by(c.brand, length(c.brand)) FROM (SELECT DISTINCT brand FROM clean WHERE brand <> '') c
    WHERE starts_with(names.name || ' ', c.brand || ' ')) AS title
  FROM merged m LEFT JOIN names USING (id))
SELECT id, coalesce(brand, title) AS brand, colors, dateAdded,
  CASE WHEN chosen IS NOT NULL THEN 'survivor' WHEN brand IS NOT NULL THEN 'offer' ELSE 'title' END AS brand_source
FROM titled WHERE coalesce(brand, title) IS NOT NULL AND colors IS NOT NULL AND dateAdded IS NOT NULL
"""


def named_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalogue of a data folder with the latest name of every listing."""
    raw = catalog(spark, data_dir)
    return search.named_listings(clean_catalog(raw), raw)


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best listings, by their words, for every requested colour that found nothing."""
    store = ResultStore.create(spark, "search")
    store.publish("words", search.listing_words(named_of(spark, data_dir)))
    misses = color_request_misses(spark, data_dir).where(F.col("reason") == "no_match")
    return search.search_listings(misses, store.read("words"))


def same_product_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings that describe one product under several ids, with that product's smallest id."""
    return same_products(named_of(spark, data_dir))


def listing_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spans of time in which each listing was on offer."""
    return offers.listing_availability(catalog(spark, data_dir))


def merchant_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that were on offer at two prices at the same time."""
    return offers.price_conflicts(catalog(spark, data_dir))


def recovered_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that cleaning drops, completed from their other offers and their title."""
    return recovery.recovered_listings(catalog(spark, data_dir))
