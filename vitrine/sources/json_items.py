"""JSON rendering and parsing of catalogue items, all JVM-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import ITEM_JSON_OPTIONS, item_struct
from vitrine.schema import ITEM_SCHEMA


def items_to_json(clean: DataFrame) -> DataFrame:
    """``item``: each row as ``{"id", "brand", "colors": [...], "dateAdded"}``.

    ``dateAdded`` is UTC text ``yyyy-MM-ddTHH:mm:ss.SSSZ`` whatever the
    session time zone; non-ASCII text stays as characters.
    """
    return clean.select(F.to_json(item_struct(), ITEM_JSON_OPTIONS).alias("item"))


def items_from_json(items: DataFrame, column: str = "item") -> DataFrame:
    """Parse item texts back to ``id, brand, colors`` (joined text), ``dateAdded``."""
    parsed = F.from_json(F.col(column), ITEM_SCHEMA, ITEM_JSON_OPTIONS).alias("p")
    return items.select(parsed).select(
        F.col("p.id").alias("id"),
        F.col("p.brand").alias("brand"),
        F.array_join("p.colors", ",").alias("colors"),
        F.col("p.dateAdded").alias("dateAdded"),
    )
