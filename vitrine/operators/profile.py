"""Profiles of text columns: how full they are and which type all their values fit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import parse_feed_timestamp

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def column_profile(rows: DataFrame) -> DataFrame:
    """One row per column of ``rows`` (all text), in column order from 1.

    ``filled`` and ``missing`` count values and nulls; ``whole_numbers``,
    ``numbers`` and ``timestamps`` count values that read as such, and
    ``inferred_type`` is the first of bigint, double and timestamp that every
    value fits, else string.  Equal values are counted together first, so each
    distinct value is examined once and a very common one is merged map-side.
    """
    names = rows.columns
    cells = rows.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("position"), F.col(f"`{c}`").alias("value"))
                            for i, c in enumerate(names, 1)])).alias("cell")
    ).select("cell.*")
    values = cells.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")

    def rows_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    counts = values.groupBy("position").agg(
        rows_where(value.isNotNull()).alias("filled"),
        rows_where(value.isNull()).alias("missing"),
        F.count("value").alias("distinct_values"),
        rows_where(value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull()).alias("whole_numbers"),
        rows_where(value.rlike(NUMBER)).alias("numbers"),
        rows_where(parse_feed_timestamp("value").isNotNull()).alias("timestamps"),
    )
    columns = rows.sparkSession.createDataFrame(list(enumerate(names, 1)), "position int, column_name string")
    profile = columns.join(counts, "position", "left").na.fill(0)
    fits = F.lit("string")
    for kind, column in (("timestamp", "timestamps"), ("double", "numbers"), ("bigint", "whole_numbers")):
        fits = F.when((F.col("filled") > 0) & (F.col(column) == F.col("filled")), kind).otherwise(fits)
    return profile.select(
        "position", "column_name", "filled", "missing", "distinct_values", "whole_numbers", "numbers", "timestamps",
        fits.alias("inferred_type"),
    )
