"""Reports on the use of the service and on brands over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import fold_case, parse_day_text, utc_day
from vitrine.operators import lookup as Q
from vitrine.operators import tags as G
from vitrine.plans.catalog import clean_of
from vitrine.plans.colors import TOKENS_CTES, color_request_misses
from vitrine.plans.days import DAY_LATEST_CTES, requests_of

# Asked colours are compared with the known ones in this many independent blocks.
ASKED_BLOCKS = 64

BRAND_MONTHLY_TREND_SQL = DAY_LATEST_CTES + """,
monthly AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, brand, count(*) AS n FROM dated GROUP BY ALL),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM monthly),
filled AS (
  SELECT m.month, b.brand, coalesce(n, 0) AS cnt
  FROM (SELECT brand, min(month) AS first FROM monthly GROUP BY brand) b
  JOIN months m ON m.month >= b.first
  LEFT JOIN monthly x ON x.month = m.month AND x.brand = b.brand)
SELECT month, brand, cnt, cnt - lag(cnt) OVER (PARTITION BY brand ORDER BY month) AS change,
  CAST(rank() OVER (PARTITION BY month ORDER BY cnt DESC) AS INTEGER) AS brand_rank
FROM filled
"""
DAILY_SERVICE_REPORT_SQL = TOKENS_CTES + """,
judged AS (
  SELECT *, CAST(timezone('UTC', requested_at) AS DATE) AS day,
    CASE WHEN route = 'health' THEN true
         WHEN route = 'getItemsbyColor' THEN coalesce(arg IN (SELECT color FROM tokens WHERE color <> ''), false)
         ELSE coalesce(arg IN (SELECT strftime(day, '%Y-%m-%d') FROM dated), false) END AS found,
    route = 'getItemsbyColor' AND arg <> ''
      AND row_number() OVER (PARTITION BY route, arg ORDER BY requested_at, request_id) = 1 AS first_ask
  FROM api_requests)
SELECT day, route, count(*) AS requests, count(*) FILTER (found) AS answered, count(*) FILTER (NOT found) AS missed,
  count(DISTINCT arg) AS distinct_args, count(*) FILTER (first_ask) AS computed
FROM judged GROUP BY day, route
"""


def brand_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items added per brand and month, the change against the month before, and the brand's rank."""
    return monthly_trend(clean_of(spark, data_dir))


def monthly_trend(clean: DataFrame) -> DataFrame:
    """``month, brand, cnt, change, brand_rank`` from each brand's first month on.

    Months without items of the brand count 0.  Ranks come from the number of
    brands per count, so a month with very many brands is never sorted in one
    task.
    """
    counted = clean.groupBy(F.trunc(utc_day("dateAdded"), "month").alias("month"), "brand").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    last = counted.agg(F.max("month")).scalar()
    months = counted.groupBy("brand").agg(F.min("month").alias("first")).select(
        "brand", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month")
    )
    filled = months.join(counted, ["brand", "month"], "left").select(
        "month", "brand", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt")
    )
    greater = Window.partitionBy("month").orderBy(F.desc("cnt")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = filled.groupBy("month", "cnt").agg(F.count(F.lit(1)).alias("brands")).select(
        "month", "cnt", (F.coalesce(F.sum("brands").over(greater), F.lit(0)) + 1).cast("int").alias("brand_rank")
    )
    before = F.lag("cnt").over(Window.partitionBy("brand").orderBy("month"))
    changes = filled.withColumn("change", F.col("cnt") - before)
    return changes.join(ranks, ["month", "cnt"]).select("month", "brand", "cnt", "change", "brand_rank")


def daily_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day and route, answered or missed, and colour answers that had to be computed."""
    return service_report(clean_of(spark, data_dir), requests_of(spark, data_dir))


def service_report(clean: DataFrame, requests: DataFrame) -> DataFrame:
    """``day, route, requests, answered, missed, distinct_args, computed``.

    A request is answered when its day or colour occurs in the catalogue, so no
    answer is built.  ``computed`` counts the first request ever made for each
    colour; later ones are served from the store.
    """
    is_color = (F.col("route") == Q.ROUTE_COLOR) & (F.col("arg") != "")
    by_day = F.col("route").isin(Q.ROUTE_RECENT, Q.ROUTE_BRANDS)
    answerable = (
        clean.select(F.lit("day").alias("kind"), utc_day("dateAdded").cast("string").alias("key"))
        .unionByName(G.tag_entries(clean).select(F.lit("color").alias("kind"), F.col("color").alias("key")))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    asked = requests.select(
        utc_day("requested_at").alias("day"), "route", "arg",
        F.when(by_day, "day").when(is_color, "color").alias("kind"),
        F.when(by_day, parse_day_text("arg").cast("string")).when(is_color, F.col("arg")).alias("key"),
    )
    found = F.coalesce("known", F.col("route") == Q.ROUTE_HEALTH)
    per_route = asked.join(answerable, ["kind", "key"], "left").groupBy("day", "route").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(found).alias("answered"),
        F.count_if(~found).alias("missed"),
        F.count_distinct("arg").alias("distinct_args"),
    )
    firsts = requests.where(is_color).groupBy("arg").agg(F.min("requested_at").alias("first"))
    computed = firsts.groupBy(utc_day("first").alias("day"), F.lit(Q.ROUTE_COLOR).alias("route")).agg(
        F.count(F.lit(1)).alias("computed")
    )
    return per_route.join(computed, ["day", "route"], "left").select(
        "day", "route", "requests", "answered", "missed", "distinct_args",
        F.coalesce("computed", F.lit(0)).cast("bigint").alias("computed"),
    )


def color_request_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest known colour for every requested colour that returns nothing."""
    misses = color_request_misses(spark, data_dir).where(F.col("reason") == "no_match")
    return suggest_colors(misses.select("color", "requests"), clean_of(spark, data_dir))


def suggest_colors(misses: DataFrame, clean: DataFrame, blocks: int = ASKED_BLOCKS) -> DataFrame:
    """``misses`` with ``suggestion`` and its edit ``distance``, whatever that is.

    Texts are compared without outer spaces and case.  Ties go to the colour on
    most items, then to the first in code-point order.  Spellings of a colour
    that compare equal are reduced to the preferred one beforehand.  Each asked
    colour has to be measured against the whole vocabulary; both are cut into
    blocks by a join key, and only the nearest so far leaves a task.
    """
    plain = fold_case(G.trim_tag(F.col("color")))
    asked = misses.select(plain.alias("asked")).distinct()
    known = (
        G.tag_entries(clean, distinct_per_row=True)
        .where(plain != "")
        .groupBy("color")
        .agg(F.count(F.lit(1)).alias("items"))
        .groupBy(plain.alias("known"))
        .agg(F.min(F.struct((-F.col("items")).alias("fewest"), F.col("color"))).alias("preferred"))
    )
    per_block = known.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    nearest = (
        asked.withColumn("block", F.pmod(F.xxhash64("asked"), F.lit(blocks)).cast("int"))
        .join(per_block, "block")
        .groupBy("asked")
        .agg(F.min(F.struct(F.levenshtein("asked", "known").alias("distance"), "preferred")).alias("best"))
    )
    return misses.withColumn("asked", plain).join(nearest, "asked", "left").select(
        "color", "requests", F.col("best.preferred.color").alias("suggestion"), F.col("best.distance").alias("distance")
    )
