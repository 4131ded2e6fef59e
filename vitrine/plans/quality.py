"""Data-quality jobs over the clean catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import survivor_order_key
from vitrine.operators.tags import tag_entries
from vitrine.plans.catalog import CLEAN_CATALOG_CTES, catalog, clean_of

BRAND_SPELLING_VARIANTS_SQL = CLEAN_CATALOG_CTES + """,
spellings AS (SELECT lower(trim(brand, ' ')) AS brand_key, brand, count(*) AS items FROM clean GROUP BY ALL)
SELECT brand_key, count(*) AS n_spellings, list(brand ORDER BY brand) AS spellings, sum(items)::BIGINT AS items
FROM spellings GROUP BY brand_key HAVING count(*) > 1
"""


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands written several ways that differ only in case or surrounding spaces.

    Brand counts treat brands as exact text, so ``Nine West`` and
    ``NINE WEST `` are counted apart; this lists every such group with its
    spellings (code-point order) and the clean items they hold together.
    Two aggregates, both combining map-side: per exact spelling, then per
    folded key over the (few) spellings.
    """
    clean = clean_of(spark, data_dir)
    key = F.lower(F.btrim("brand", F.lit(" ")))
    per_spelling = clean.groupBy(key.alias("brand_key"), "brand").agg(F.count(F.lit(1)).alias("items"))
    grouped = per_spelling.groupBy("brand_key").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.sort_array(F.collect_list("brand")).alias("spellings"),
        F.sum("items").cast("bigint").alias("items"),
    )
    return grouped.where(F.col("n_spellings") > 1)


# A row is late when it arrives more than this many seconds after it was added.
LATE_AFTER_SECONDS = 86400

LATE_ROWS_BY_DELIVERY_SQL = """
WITH survivors AS (
  SELECT feedFile, row_number() OVER (PARTITION BY id ORDER BY dateAdded DESC NULLS LAST,
    brand ASC NULLS LAST, colors ASC NULLS LAST, feedFile) AS rn
  FROM catalog_rows),
kept AS (SELECT feedFile, count(*) AS n FROM survivors WHERE rn = 1 GROUP BY feedFile)
SELECT c.feedFile AS delivery, count(*) AS rows,
  count(*) FILTER (WHERE epoch(ingestedAt) - epoch(dateAdded) > 86400) AS late_rows,
  CAST(floor(max(epoch(ingestedAt) - epoch(dateAdded)) / 86400) AS BIGINT) AS max_delay_days,
  coalesce(max(k.n), 0) AS surviving_rows
FROM catalog_rows c LEFT JOIN kept k USING (feedFile) GROUP BY c.feedFile
"""


def late_rows_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: rows, rows that arrived more than a day after they
    were added, the longest delay in whole days, and surviving rows.

    Late rows are kept by every job (a newer late row still wins its id);
    this report shows where they come from.  Every id has one surviving row;
    of equal copies in several deliveries, the first delivery by name counts.
    """
    return deliveries_report(catalog(spark, data_dir))


def deliveries_report(raw: DataFrame) -> DataFrame:
    """The report of :func:`late_rows_by_delivery` over catalogue rows."""
    delay = F.unix_seconds("ingestedAt") - F.unix_seconds("dateAdded")
    order = survivor_order_key("dateAdded", "brand", "colors")
    kept = (
        raw.groupBy("id")
        .agg(F.min(F.struct(order.alias("order"), F.col("feedFile").alias("delivery"))).alias("best"))
        .groupBy("best.delivery")
        .agg(F.count(F.lit(1)).alias("surviving_rows"))
    )
    totals = raw.groupBy(F.col("feedFile").alias("delivery")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > LATE_AFTER_SECONDS, 1)).alias("late_rows"),
        F.floor(F.max(delay) / F.lit(LATE_AFTER_SECONDS)).cast("bigint").alias("max_delay_days"),
    )
    return totals.join(kept, "delivery", "left").na.fill(0, ["surviving_rows"])


TOP_BRANDS_PER_COLOUR_SQL = CLEAN_CATALOG_CTES + """,
pairs AS (SELECT DISTINCT c.id, c.brand, t.color
  FROM clean c, unnest(string_split(c.colors, ',')) AS t(color) WHERE t.color <> ''),
counted AS (SELECT color, brand, count(*) AS items FROM pairs GROUP BY color, brand)
SELECT color, CAST(row_number() OVER (PARTITION BY color ORDER BY items DESC, brand) AS INTEGER) AS pos,
  brand, items
FROM counted QUALIFY pos <= 5
"""


def top_brands_per_colour(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every colour token, the ``k`` brands with the most clean items
    carrying it: ``color, pos, brand, items``, ties by brand.

    Each item counts once per colour.  The (colour, brand) counts combine
    map-side, and the per-colour ranking keeps its partial limit before the
    shuffle, so a colour carried by a third of all items stays cheap.
    """
    entries = tag_entries(clean_of(spark, data_dir), distinct_per_row=True)
    counted = entries.groupBy("color", "brand").agg(F.count(F.lit(1)).alias("items"))
    w = Window.partitionBy("color").orderBy(F.desc("items"), F.asc("brand"))
    ranked = counted.withColumn("pos", F.row_number().over(w).cast("int")).where(F.col("pos") <= k)
    return ranked.select("color", "pos", "brand", "items")
