"""Complete listings that cleaning drops, from their other offers and their title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import survivor_order_key
from vitrine.operators.clean import clean_catalog
from vitrine.operators.search import latest_names


def _first_of(column: str) -> Column:
    """The first non-null value of ``column`` in the order in which survivors are chosen."""
    order = survivor_order_key("dateAdded", "brand", "colors")
    return F.min(F.when(F.col(column).isNotNull(), F.struct(order.alias("order"), F.col(column).alias("value"))))["value"]


def title_brands(names: DataFrame, brands: DataFrame) -> DataFrame:
    """``id, brand``: the longest of ``brands`` that a name begins with, up to a space or its end."""
    known = brands.where(F.col("brand") != "").select("brand").distinct()
    longest = known.agg(F.coalesce(F.max(F.length("brand")), F.lit(0))).first()[0]
    # One character more than any brand has, so that a name cut short can't pass for one.
    parts = F.split(F.substring("name", 1, longest + 1), " ")
    beginnings = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), " "))
    return (
        names.select("id", F.explode(beginnings).alias("brand"))
        .join(known, "brand")
        .groupBy("id")
        .agg(F.max_by("brand", F.length("brand")).alias("brand"))
    )


def recovered_listings(raw: DataFrame) -> DataFrame:
    """``id, brand, colors, dateAdded, brand_source`` of listings that cleaning drops but that can be completed.

    Each value is the first non-null one of the id's rows, in the order in which
    cleaning chooses among them.  Where all lack a brand, the title may name one
    of the clean catalogue's.  ``brand_source`` is ``survivor`` if the row that
    cleaning chose has the brand, ``offer`` if another row has it, else ``title``.
    """
    chosen = F.min(survivor_order_key("dateAdded", "brand", "colors"))
    values = [_first_of(c).alias(c) for c in ("brand", "colors")]
    merged = raw.groupBy("id").agg(chosen.alias("chosen"), F.max("dateAdded").alias("dateAdded"), *values)
    chosen_brand, chosen_colors = F.col("chosen.k_val0"), F.col("chosen.k_val1")
    dropped = merged.where(
        (chosen_brand.isNull() | chosen_colors.isNull()) & F.col("colors").isNotNull() & F.col("dateAdded").isNotNull()
    )
    nameless = latest_names(raw).join(dropped.where(F.col("brand").isNull()), "id", "left_semi")
    titled = title_brands(nameless, clean_catalog(raw)).withColumnRenamed("brand", "title_brand")
    source = F.when(chosen_brand.isNotNull(), "survivor").when(F.col("brand").isNotNull(), "offer").otherwise("title")
    return (
        dropped.join(titled, "id", "left")
        .select("id", F.coalesce("brand", "title_brand").alias("brand"), "colors", "dateAdded", source.alias("brand_source"))
        .where(F.col("brand").isNotNull())
    )
