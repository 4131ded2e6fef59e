"""Offers of listings over time: when they were seen, and at which prices.

Every catalogue row is an offer and lists the instants at which it was seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import parse_feed_timestamp
from vitrine.operators.spans import event_spans

DAY_MICROS = 86_400_000_000
AVAILABLE_GAP = 30 * DAY_MICROS  # longest time between two sightings of one span
BLOCK_SECONDS = 30 * 86_400  # offers are compared within such blocks of time


def sighting_times(text: str = "dateSeen") -> Column:
    """The instants in a comma-separated text; parts not written ``yyyy-MM-ddTHH:mm:ssZ`` are left out."""
    def instant(part: Column) -> Column:
        return F.when(F.substring(part, 11, 1) == "T", parse_feed_timestamp(part))

    return F.array_compact(F.transform(F.split(text, ","), lambda part: instant(F.trim(part))))


def listing_availability(raw: DataFrame, gap_micros: int = AVAILABLE_GAP) -> DataFrame:
    """``id, seen_from, seen_to, sightings`` for every span in which a listing was on offer.

    Sightings of all rows of an id count, each instant once.
    """
    seen = raw.select("id", F.explode(sighting_times()).alias("seen")).distinct()
    return event_spans(seen, ["id"], "seen", gap_micros).select(
        "id", F.col("first").alias("seen_from"), F.col("last").alias("seen_to"), F.col("events").alias("sightings")
    )


def price_conflicts(raw: DataFrame) -> DataFrame:
    """Pairs of offers of one listing that held at the same time at different prices.

    An offer holds from its first to its last sighting.  The dearer one's lowest
    price must exceed the cheaper one's highest.  Returns ``id, currency``,
    merchant and price of both and the time they overlap, each such row once.

    Offers meet in the blocks of time they reach into, and a pair counts in the
    block where its overlap begins, so a listing with very many offers is
    compared piece by piece.
    """
    seen = sighting_times()
    priced = F.col("priceMin") <= F.col("priceMax")  # false for nulls; NaN is greatest, so it is ruled out below
    offers = (
        raw.where(priced & ~F.isnan("priceMax") & F.col("merchant").isNotNull() & F.col("currency").isNotNull())
        .select("id", "currency", "merchant", "priceMin", "priceMax", seen.alias("seen"))
        .where(F.size("seen") > 0)
        .withColumns({"since": F.array_min("seen"), "until": F.array_max("seen")})
        .drop("seen")
    )

    def block(instant: Column) -> Column:
        return F.floor(F.unix_seconds(instant) / F.lit(BLOCK_SECONDS))

    def side(name: str, price: str) -> DataFrame:
        columns = [F.col("merchant").alias(f"{name}_merchant"), F.col(price).alias(f"{name}_price")]
        times = [F.col("since").alias(f"{name}_since"), F.col("until").alias(f"{name}_until")]
        return (
            offers.select("id", "currency", *columns, *times)
            .distinct()
            .withColumn("block", F.explode(F.sequence(block(F.col(f"{name}_since")), block(F.col(f"{name}_until")))))
        )

    since, until = F.greatest("low_since", "high_since"), F.least("low_until", "high_until")
    return (
        side("low", "priceMax")
        .join(side("high", "priceMin"), ["id", "currency", "block"])
        .where((F.col("low_price") < F.col("high_price")) & (since <= until) & (block(since) == F.col("block")))
        .select(
            "id", "currency", "low_merchant", "low_price", "high_merchant", "high_price",
            since.alias("overlap_from"), until.alias("overlap_to"),
        )
        .distinct()
    )
