"""Day jobs: the latest item per day and brand counts per day, their
encodings, lookups and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import split_tags
from vitrine.operators import counts as C
from vitrine.operators import latest as L
from vitrine.operators import lookup as Q
from vitrine.plans.catalog import CLEAN_CATALOG_CTES, clean_of
from vitrine.sources.store import ResultStore
from vitrine.sources.tables import read_table

# Day texts answered together by ``recent_items_batch_lookup``.
BATCH_DAY_TEXTS = ("2015-03-02", "2016-05-31", "2017-12-24", "1999-01-01", "2016-5-31", "", " 2016-05-31")
LOOKUP_DAY = "2016-05-31"

DAY_LATEST_CTES = CLEAN_CATALOG_CTES + """,
latest AS (SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY day ORDER BY dateAdded DESC, id) = 1),
counts AS (SELECT day, brand, count(*) AS cnt FROM dated GROUP BY day, brand)
"""

DAILY_LATEST_TIES_SQL = DAY_LATEST_CTES + """
SELECT day, id, dateAdded FROM dated
QUALIFY rank() OVER (PARTITION BY day ORDER BY dateAdded DESC) = 1
"""
DAILY_LATEST_ITEM_SQL = DAY_LATEST_CTES + """
SELECT CAST(row_number() OVER (ORDER BY dateAdded DESC) AS INTEGER) AS pos, day, id, brand, colors FROM latest
"""
RECENT_ITEM_LOOKUP_SQL = DAY_LATEST_CTES + """
SELECT id, brand, string_split(colors, ',') AS colors FROM latest WHERE day = DATE '2016-05-31'
"""
RECENT_ITEMS_BATCH_LOOKUP_SQL = DAY_LATEST_CTES + """
SELECT day, id, brand, colors FROM latest
WHERE day IN (DATE '2015-03-02', DATE '2016-05-31', DATE '2017-12-24', DATE '1999-01-01')
"""
DAILY_BRAND_COUNTS_SQL = DAY_LATEST_CTES + "SELECT day, brand, cnt FROM counts"
DAILY_BRAND_LIST_PARSED_SQL = DAY_LATEST_CTES + """
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY cnt DESC, brand) AS INTEGER) AS pos, brand, cnt
FROM counts
"""
BRAND_COUNTS_LOOKUP_SQL = DAY_LATEST_CTES + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, brand) AS INTEGER) AS pos, brand, cnt
FROM counts WHERE day = DATE '2016-05-31'
"""
DAILY_BRAND_PACKED_SQL = DAY_LATEST_CTES + """
SELECT day, string_agg(brand || ':' || cnt, '|' ORDER BY cnt DESC, brand) AS packed FROM counts GROUP BY day
"""
DAILY_COUNT_RECONCILIATION_SQL = DAY_LATEST_CTES + """
SELECT d.day, d.clean_rows, c.counted_rows, c.n_brands,
  EXISTS (SELECT 1 FROM counts x JOIN latest l ON x.day = l.day AND x.brand = l.brand WHERE l.day = d.day)
    AS latest_brand_counted,
  d.clean_rows = c.counted_rows AND
  EXISTS (SELECT 1 FROM counts x JOIN latest l ON x.day = l.day AND x.brand = l.brand WHERE l.day = d.day) AS ok
FROM (SELECT day, count(*) AS clean_rows FROM dated GROUP BY day) d
JOIN (SELECT day, sum(cnt)::BIGINT AS counted_rows, count(*) AS n_brands FROM counts GROUP BY day) c USING (day)
"""
RECENT_ITEM_REQUESTS_SQL = DAY_LATEST_CTES + """,
asked AS (
  SELECT request_id,
    CASE WHEN regexp_full_match(arg, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND strftime(try_strptime(arg, '%Y-%m-%d'), '%Y-%m-%d') = arg
         THEN CAST(try_strptime(arg, '%Y-%m-%d') AS DATE) END AS day
  FROM api_requests WHERE route = 'getRecentItem')
SELECT request_id, asked.day, latest.id IS NOT NULL AS found, latest.id, latest.brand,
  string_split(latest.colors, ',') AS colors
FROM asked LEFT JOIN latest ON asked.day = latest.day
"""


def latest_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.latest_per_day(clean_of(spark, data_dir))


def counts_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.daily_brand_counts(clean_of(spark, data_dir))


def requests_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests")


def daily_latest_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean item added at the latest instant of its day, ties kept."""
    return L.latest_ties(clean_of(spark, data_dir))


def daily_latest_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """One winner per day, smallest id among ties, ``pos`` 1 = newest day."""
    numbered = L.number_days_newest_first(latest_of(spark, data_dir))
    return numbered.select("pos", "day", "id", "brand", "colors")


def recent_item_lookup(spark: SparkSession, data_dir: str, day_text: str = LOOKUP_DAY) -> DataFrame:
    """The day route for one day text: ``id, brand, colors[]`` or no row.

    The per-day table is published keyed by day and the question is a keyed
    read of it, as the route answers from its stored table.
    """
    store = ResultStore.create(spark, "recent_lookup")
    store.publish("recent", latest_of(spark, data_dir).select("day", "id", "brand", "colors"), key="day")
    return Q.recent_item(store.read("recent"), day_text)


def recent_items_batch_lookup(
    spark: SparkSession, data_dir: str, day_texts=BATCH_DAY_TEXTS
) -> DataFrame:
    """Winners for many day texts at once, read from the published per-day
    table; invalid or unknown days give no row."""
    store = ResultStore.create(spark, "recent_lookup")
    store.publish("recent", latest_of(spark, data_dir).select("day", "id", "brand", "colors"), key="day")
    return Q.recent_items_for(store.read("recent"), Q.day_texts_frame(spark, day_texts))


def recent_item_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged day-route request answered in one job, misses marked."""
    return Q.recent_item_answers(latest_of(spark, data_dir), requests_of(spark, data_dir))


def recent_items_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, item``: each day's winner as the day route's JSON object."""
    latest = latest_of(spark, data_dir)
    item = F.to_json(F.struct("id", "brand", split_tags("colors").alias("colors")))
    return latest.select("day", item.alias("item"))


def daily_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, brand, cnt`` over the clean catalogue."""
    return counts_of(spark, data_dir)


def daily_brand_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, brand_counts``: ``[["brand", cnt], ...]`` largest first."""
    return C.brand_list_json(C.daily_brand_lists(counts_of(spark, data_dir)))


def daily_brand_list_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, pos, brand, cnt`` decoded from each day's JSON brand list."""
    return C.brand_rows_from_json(daily_brand_list(spark, data_dir))


def daily_brand_list_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same lists produced by a per-day pandas summary function."""
    return C.summarize_days(counts_of(spark, data_dir))


def brand_counts_lookup(spark: SparkSession, data_dir: str, day_text: str = LOOKUP_DAY) -> DataFrame:
    """The counts route for one day text as ordered rows; none on a miss.

    The per-day lists are published keyed by day; the question reads one
    day's list and unfolds it into ranked rows.
    """
    store = ResultStore.create(spark, "counts_lookup")
    store.publish("counts", C.daily_brand_lists(counts_of(spark, data_dir)), key="day")
    return Q.brand_rows_from_list(store.read("counts"), day_text)


def daily_brand_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, packed``: ``brand:cnt|brand:cnt`` largest first."""
    return C.packed_brand_counts(C.daily_brand_lists(counts_of(spark, data_dir)))


def daily_brand_unpacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed texts split back into ``day, brand, cnt`` rows."""
    return C.unpack_brand_counts(daily_brand_packed(spark, data_dir))


def daily_brand_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, brand_map``: brand to count per day."""
    return C.brand_count_map(C.daily_brand_lists(counts_of(spark, data_dir)))


def brand_counts_batch_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged counts-route request answered, with an explicit miss."""
    lists = C.brand_list_json(C.daily_brand_lists(counts_of(spark, data_dir)))
    return Q.brand_count_answers(lists, requests_of(spark, data_dir))


def daily_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One check row per day: counts sum to clean rows, the winner's brand is counted."""
    clean = clean_of(spark, data_dir)
    return C.reconcile_days(clean, C.daily_brand_counts(clean), L.latest_per_day(clean))


def daily_distinct_brands_approx(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """``day, n_brands``: estimated distinct brands per day.

    An HLL sketch per day (``hll_sketch_agg``) merges map-side, so no day's
    brands are ever gathered in one place.  Small sets are kept as exact
    hash lists inside the sketch; large ones have a relative standard error
    of about 0.8% at ``lg_k=14``, well inside 5%.
    """
    dated = L.with_day(clean_of(spark, data_dir))
    sketch = F.hll_sketch_agg("brand", lg_k)
    return dated.groupBy("day").agg(F.hll_sketch_estimate(sketch).alias("n_brands"))
