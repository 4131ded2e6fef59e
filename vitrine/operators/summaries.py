"""Summaries of the catalogue: subtotals, unusual days, price quartiles and colour pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import split_tags, utc_day

BEFORE_DAYS = 90
LEAST_ITEMS = 5
TIMES_THE_AVERAGE = 10
SKETCH_K = 800  # rank error of a price sketch about 0.5%


def catalogue_summary(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """``year, month, brand, items, on_sale, merchants`` with all subtotals.

    A row that doesn't group by a column has null there; the clean catalogue has
    no null brands or dates.  An item is on sale if any of its offers is, and
    the merchants are those of all its offers.  Offers are reduced to distinct
    merchants per month and brand before the subtotals are formed.
    """
    grouping = [["year", "month", "brand"], ["year", "month"], ["year", "brand"], ["year"], ["brand"], []]
    keys = [F.col(c) for c in grouping[0]]
    sets = [[F.col(c) for c in s] for s in grouping]
    day = utc_day("dateAdded")
    items = clean.select("id", F.year(day).alias("year"), F.month(day).alias("month"), "brand")
    sales = raw.where("isSale").select("id").distinct().withColumn("sale", F.lit(1))
    months = items.join(sales, "id", "left").groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count("sale").alias("s"))
    counted = months.groupingSets(sets, *keys).agg(F.sum("n").alias("items"), F.sum("s").alias("on_sale"))
    offered = raw.where(F.col("merchant").isNotNull()).select("id", "merchant").distinct()
    sellers = items.join(offered, "id").select(*keys, "merchant").distinct()
    merchants = sellers.groupingSets(sets, *keys).agg(F.count_distinct("merchant").alias("merchants"))
    same = [counted[c].eqNullSafe(merchants[c]) for c in grouping[0]]
    return (
        counted.join(merchants, same, "left")
        .where(counted["items"] > 0)
        .select(*(counted[c] for c in counted.columns), F.coalesce("merchants", F.lit(0)).alias("merchants"))
    )


def unusual_days(counts: DataFrame) -> DataFrame:
    """``day, brand, cnt, cnt_before``: days on which a brand added unusually many items.

    From ``counts`` (``day, brand, cnt``).  Such a day has at least
    ``LEAST_ITEMS`` items and ``TIMES_THE_AVERAGE`` times the daily average of
    the ``BEFORE_DAYS`` before it, in which days without items count 0.
    """
    before = Window.partitionBy("brand").orderBy(F.unix_date("day")).rangeBetween(-BEFORE_DAYS, -1)
    return counts.withColumn("cnt_before", F.coalesce(F.sum("cnt").over(before), F.lit(0))).where(
        (F.col("cnt") >= LEAST_ITEMS) & (F.col("cnt") * BEFORE_DAYS >= F.col("cnt_before") * TIMES_THE_AVERAGE)
    )


def colour_companions(clean: DataFrame) -> DataFrame:
    """Pairs of colours that items carry together more often than if they were independent.

    Returns ``color_a, color_b, items_a, items_b, together`` and ``lift``, how
    many times as often.  Each item counts once per colour, and a pair appears
    once, in code-point order.
    """
    total = clean.count()
    lists = clean.select(F.array_sort(F.array_distinct(F.filter(split_tags("colors"), lambda t: t != ""))).alias("colors"))
    alone = lists.select(F.explode("colors").alias("color")).groupBy("color").agg(F.count(F.lit(1)).alias("items"))
    pairs = (
        lists.groupBy("colors").agg(F.count(F.lit(1)).alias("n"))  # each list of colours is paired once
        .select("n", "colors", F.posexplode("colors").alias("at", "color_a"))
        .select("n", "color_a", F.explode(F.expr("slice(colors, at + 2, size(colors))")).alias("color_b"))
        .groupBy("color_a", "color_b")
        .agg(F.sum("n").alias("together"))
    )
    first, second = (alone.select(F.col("color").alias(f"color_{s}"), F.col("items").alias(f"items_{s}")) for s in "ab")
    seen, chance = F.col("together") * F.lit(total), F.col("items_a") * F.col("items_b")
    return (
        pairs.join(first, "color_a")
        .join(second, "color_b")
        .where(seen > chance)
        .select("color_a", "color_b", "items_a", "items_b", "together", (seen / chance).alias("lift"))
    )


def monthly_prices(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """``brand, currency, month, offers, prices``: a mergeable sketch of the lowest prices of all offers.

    Offers are the distinct rows of clean listings that have a currency and a
    lowest price; brand and month are those of the listing.
    """
    month = F.trunc(utc_day("dateAdded"), "month")
    listed = clean.select("id", F.col("brand").alias("_brand"), month.alias("_month"))
    offers = raw.where(F.col("currency").isNotNull() & F.col("priceMin").isNotNull() & ~F.isnan("priceMin")).distinct()
    return (
        offers.join(listed, "id")
        .groupBy(F.col("_brand").alias("brand"), "currency", F.col("_month").alias("month"))
        .agg(F.count(F.lit(1)).alias("offers"), F.kll_sketch_agg_double("priceMin", SKETCH_K).alias("prices"))
    )


def price_quartiles(monthly: DataFrame) -> DataFrame:
    """Quartiles by month, and by year from the merged monthly sketches.

    Returns ``brand, currency, period, start, offers, q1, median, q3``.  The
    number of offers is exact, the quartiles are estimates.
    """
    keys = ["brand", "currency"]
    yearly = monthly.groupBy(*keys, F.trunc("month", "year").alias("start")).agg(
        F.sum("offers").alias("offers"), F.kll_merge_agg_double("prices", SKETCH_K).alias("prices")
    )
    months = monthly.select(*keys, F.lit("month").alias("period"), F.col("month").alias("start"), "offers", "prices")
    both = months.unionByName(yearly.withColumn("period", F.lit("year")))
    shares = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles = [F.kll_sketch_get_quantile_double("prices", F.lit(p)).alias(name) for name, p in shares.items()]
    return both.select(*keys, "period", "start", "offers", *quartiles)
