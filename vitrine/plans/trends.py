"""Jobs on how the catalogue and its use develop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import summaries
from vitrine.operators.clean import clean_catalog
from vitrine.operators.lookup import ROUTE_HEALTH
from vitrine.operators.spans import event_spans
from vitrine.plans.catalog import catalog, clean_of
from vitrine.plans.colors import TOKENS_CTES
from vitrine.plans.days import DAY_LATEST_CTES, counts_of, requests_of
from vitrine.sources.store import ResultStore

BURST_GAP = 600_000_000 - 1  # microseconds; ten minutes apart is no burst

CATALOGUE_SUMMARY_SQL = DAY_LATEST_CTES + """,
items AS (
  SELECT id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, brand,
    id IN (SELECT id FROM catalog_rows WHERE isSale) AS sale FROM dated),
offered AS (SELECT DISTINCT i.*, merchant FROM items i LEFT JOIN catalog_rows r ON r.id = i.id)
SELECT year, month, brand, count(DISTINCT id) AS items, count(DISTINCT id) FILTER (sale) AS on_sale,
  count(DISTINCT merchant) AS merchants
FROM offered
GROUP BY GROUPING SETS ((year, month, brand), (year, month), (year, brand), (year), (brand), ())
HAVING count(*) > 0
"""
UNUSUAL_BRAND_DAYS_SQL = DAY_LATEST_CTES + """,
summed AS (
  SELECT day, brand, cnt, coalesce(sum(cnt) OVER (
    PARTITION BY brand ORDER BY day RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS cnt_before
  FROM counts)
SELECT * FROM summed WHERE cnt >= 5 AND 9 * cnt >= cnt_before
"""
REQUEST_BURSTS_SQL = """
WITH opens AS (
  SELECT *, row_number() OVER asked AS n,
    coalesce(epoch_us(requested_at) - epoch_us(lag(requested_at) OVER asked) >= 600000000, true) AS is_new
  FROM api_requests WHERE route <> 'health'
  WINDOW asked AS (PARTITION BY route, arg ORDER BY requested_at, request_id)),
runs AS (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY route, arg ORDER BY n) AS run FROM opens)
SELECT route, arg, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS requests
FROM runs GROUP BY route, arg, run HAVING count(*) > 1
"""
COLOUR_COMPANIONS_SQL = TOKENS_CTES + """,
carried AS (SELECT DISTINCT id, color FROM tokens WHERE color <> ''),
alone AS (SELECT color, count(*) AS items FROM carried GROUP BY color),
pairs AS (
  SELECT a.color AS color_a, b.color AS color_b, count(*) AS together
  FROM carried a JOIN carried b ON a.id = b.id AND a.color < b.color GROUP BY ALL)
SELECT color_a, color_b, x.items AS items_a, y.items AS items_b, together,
  CAST(together * (SELECT count(*) FROM clean) AS DOUBLE) / (x.items * y.items) AS lift
FROM pairs JOIN alone x ON x.color = color_a JOIN alone y ON y.color = color_b
WHERE together * (SELECT count(*) FROM clean) > x.items * y.items
"""


def catalogue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, items on sale and merchants by year, month and brand, with all subtotals."""
    raw = catalog(spark, data_dir)
    return summaries.catalogue_summary(clean_catalog(raw), raw)


def unusual_brand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a brand added far more items than in the 90 days before."""
    return summaries.unusual_days(counts_of(spark, data_dir))


def request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of two or more requests for one answer, each within ten minutes of the one before."""
    asked = requests_of(spark, data_dir).where(F.col("route") != ROUTE_HEALTH)
    return event_spans(asked, ["route", "arg"], "requested_at", BURST_GAP).where("events > 1").toDF(
        "route", "arg", "first_at", "last_at", "requests"
    )


def colour_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colours that items carry together more often than chance would have it."""
    return summaries.colour_companions(clean_of(spark, data_dir))


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quartiles by brand and month; those of years come from the stored monthly summaries."""
    raw = catalog(spark, data_dir)
    store = ResultStore.create(spark, "prices")
    store.publish("monthly", summaries.monthly_prices(clean_catalog(raw), raw))
    return summaries.price_quartiles(store.read("monthly"))
