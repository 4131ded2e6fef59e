"""The latest item added on each calendar day.

A day's winner is its clean row with the greatest ``dateAdded``; among rows
tied on that instant the smallest ``id`` (code-point order) wins, so the
answer is deterministic.  Days are UTC calendar dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import utc_day


def with_day(clean: DataFrame, ts: str = "dateAdded", name: str = "day") -> DataFrame:
    """Add the UTC calendar day of ``ts``."""
    return clean.withColumn(name, utc_day(ts))


def latest_per_day(clean: DataFrame) -> DataFrame:
    """One row per day: ``day, id, brand, colors, dateAdded`` of its winner.

    Planned as a partial and final aggregate on ``day`` over a struct whose
    ascending order is newest-first then smallest id, so a bulk day holding
    a large share of all rows is reduced map-side before the shuffle.
    """
    order = F.struct(
        (-F.unix_micros("dateAdded")).alias("k_ts"),
        F.col("id").alias("k_id"),
        F.col("brand"),
        F.col("colors"),
        F.col("dateAdded"),
    )
    return (
        with_day(clean)
        .groupBy("day")
        .agg(F.min(order).alias("w"))
        .select("day", F.col("w.k_id").alias("id"), "w.brand", "w.colors", "w.dateAdded")
    )


def latest_ties(clean: DataFrame) -> DataFrame:
    """Every clean row added at the latest instant of its day: ``day, id, dateAdded``.

    The per-day maximum is a map-side combining aggregate (one row per day);
    rows are then kept by a semi join on the instant, which Spark broadcasts
    when the day table is small and otherwise splits by skew.
    """
    dated = with_day(clean)
    newest = dated.groupBy("day").agg(F.max("dateAdded").alias("dateAdded"))
    return dated.join(newest, on=["day", "dateAdded"], how="left_semi").select("day", "id", "dateAdded")


def number_days_newest_first(latest: DataFrame) -> DataFrame:
    """Add ``pos``: days numbered from 1 by winner ``dateAdded`` descending.

    The window has no partition, which is sound here: its input holds one row
    per calendar day, bounded by the catalogue's date span, not by its size.
    """
    w = Window.orderBy(F.desc("dateAdded"), "day")
    return latest.withColumn("pos", F.row_number().over(w).cast("int"))
