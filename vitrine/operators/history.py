"""The catalogue through time: versions of each listing and answers at past instants.

A catalogue row counts from the instant it was ingested.  The survivor of an id
is the minimum of its rows under a fixed order, so its history is a running
minimum over arrival time.  That minimum is taken in two steps, within each
arrival day and over the days, so an id with very many rows is divided over its
days and no task ever sorts all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import split_tags, survivor_order_key, survivor_order_values, utc_day
from vitrine.operators.clean import drop_incomplete
from vitrine.operators.tags import items_array, top_k_per_tag

HISTORY_SCHEMA = (
    "id string, brand string, colors string, dateAdded timestamp, valid_from timestamp, valid_to timestamp"
)


def catalog_history(raw: DataFrame, arrived: str = "ingestedAt") -> DataFrame:
    """``id, brand, colors, dateAdded, valid_from, valid_to`` of every clean row.

    The row was the id's clean row from ``valid_from`` up to, not including,
    ``valid_to`` (null while it still is).  Spans in which the id's survivor
    lacks a value are absent, as the id was not in the catalogue then.  Rows
    without an id or an arrival time never count.
    """
    values = survivor_order_values("best", "dateAdded", "brand", "colors")
    arrivals = (
        raw.where(F.col("id").isNotNull() & F.col(arrived).isNotNull())
        .groupBy("id", F.col(arrived).alias("valid_from"))
        .agg(F.min(survivor_order_key("dateAdded", "brand", "colors")).alias("best"))
        .withColumn("arrival_day", utc_day("valid_from"))
        .where(F.col("arrival_day").isNotNull())  # said here, so that all joins below read one shuffle
    )
    days = Window.partitionBy("id").orderBy("arrival_day")
    before = (
        arrivals.groupBy("id", "arrival_day")
        .agg(F.min("best").alias("day_best"))
        .select(
            "id", "arrival_day",
            F.min("day_best").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        )
    )
    within = Window.partitionBy("id", "arrival_day").orderBy("valid_from")
    so_far = F.min("best").over(within.rowsBetween(Window.unboundedPreceding, -1))
    changes = (
        arrivals.join(before, ["id", "arrival_day"])
        .withColumn("previous", F.least("earlier", so_far))
        .where(F.col("previous").isNull() | (F.col("best") < F.col("previous")))
        .select("id", "arrival_day", "valid_from", *(values[c].alias(c) for c in ("brand", "colors", "dateAdded")))
    )
    next_day = changes.groupBy("id", "arrival_day").agg(F.min("valid_from").alias("first")).select(
        "id", "arrival_day", F.lead("first").over(days).alias("next_day_change")
    )
    spans = changes.join(next_day, ["id", "arrival_day"]).select(
        "id", "brand", "colors", "dateAdded", "valid_from",
        F.coalesce(F.lead("valid_from").over(within), "next_day_change").alias("valid_to"),
    )
    return drop_incomplete(spans, ["brand", "colors", "dateAdded"])


def holds_at(instant) -> Column:
    """True for the spans of a history that hold at ``instant``."""
    return (F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant))


def _blocks_within(start: Column, end: Column, levels: int) -> Column:
    """The fewest blocks that make up ``start`` up to, not including, ``end``.

    A block of level ``n`` is 2^n long and starts at a multiple of its length.
    Each level gives at most one block at either end.
    """
    def of_level(n: Column) -> Column:
        length = F.call_function("shiftleft", F.lit(1).cast("bigint"), n)
        first = F.call_function("shiftright", start + length - 1, n)
        stop = F.call_function("shiftright", end, n)
        return F.array(
            F.when((first < stop) & (first % 2 == 1), F.struct(n.alias("level"), first.alias("nth"))),
            F.when((first < stop) & (stop % 2 == 1), F.struct(n.alias("level"), (stop - 1).alias("nth"))),
        )

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), of_level)))


def _blocks_around(point: Column, levels: int) -> Column:
    """The block of every level that holds ``point``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(levels)),
        lambda n: F.struct(n.alias("level"), F.call_function("shiftright", point, n).alias("nth")),
    )


def newest_at(entries: DataFrame, asked: DataFrame, since: int, until: int, k: int) -> DataFrame:
    """``key, at, n_items, items``: the ``k`` newest entries of ``key`` at instant ``at``.

    ``entries`` are history rows with a ``key``; ``asked`` holds distinct
    ``key, at`` with ``at`` from ``since`` to ``until``, both in microseconds.
    Of the entries that hold from ``since`` on for good, only the ``k`` newest
    of a key can be in an answer, and the others only when they are newer than
    the last of those.

    The time in which an entry holds is cut into blocks of doubling length, and
    each block keeps its ``k`` newest.  An instant lies in one block of each
    length, so a question meets few entries, however often its key changes.
    """
    start = F.timestamp_micros(F.lit(since))
    levels = max(until - since, 0).bit_length()
    for_good = F.col("valid_to").isNull() & (F.col("valid_from") <= start)
    lasting = top_k_per_tag(entries.where(for_good), k, tag="key")
    last = lasting.where(F.col("pos") == k).select("key", F.col("dateAdded").alias("floor"))
    opens = F.greatest(F.unix_micros("valid_from") - since, F.lit(0))
    closes = F.least(F.coalesce(F.unix_micros("valid_to") - since, F.lit(2**levels)), F.lit(2**levels))
    passing = (
        entries.where(~for_good & (F.col("valid_to").isNull() | (F.col("valid_to") > start)))
        .join(last, "key", "left")
        .where(F.col("floor").isNull() | (F.col("dateAdded") >= F.col("floor")))
        .drop("floor")
        .withColumn("block", F.explode(_blocks_within(opens, closes, levels)))
    )
    whole = F.struct(F.lit(levels).alias("level"), F.lit(0).cast("bigint").alias("nth"))
    held = top_k_per_tag(passing, k, tag=["key", "block"]).unionByName(lasting.withColumn("block", whole))
    point = F.unix_micros("at") - since
    met = asked.withColumn("block", F.explode(_blocks_around(point, levels))).join(held.drop("pos"), ["key", "block"])
    return items_array(top_k_per_tag(met, k, tag=["key", "at"]), by=("key", "at"))


def brand_lists_at(history: DataFrame, asked: DataFrame, since: int) -> DataFrame:
    """``day, at, brands``: the ordered brand counts of ``day`` at instant ``at``.

    ``asked`` holds distinct ``day, at`` with ``at`` not before ``since``, in
    microseconds.  The listings of a brand are counted through time first, so
    a question meets each brand of its day once.
    """
    start = F.timestamp_micros(F.lit(since))
    came = F.struct(F.greatest("valid_from", start).alias("valid_from"), F.lit(1).alias("n"))
    went = F.struct(F.col("valid_to").alias("valid_from"), F.lit(-1).alias("n"))
    steps = (
        history.where(F.col("valid_to").isNull() | (F.col("valid_to") > start))
        .select(utc_day("dateAdded").alias("day"), "brand", F.inline(F.array(came, went)))
        .where(F.col("valid_from").isNotNull())
        .groupBy("day", "brand", "valid_from")
        .agg(F.sum("n").alias("n"))
    )
    through_time = Window.partitionBy("day", "brand").orderBy("valid_from")
    counted = steps.select(
        "day", "brand", "valid_from",
        F.lead("valid_from").over(through_time).alias("valid_to"),
        F.sum("n").over(through_time).alias("cnt"),
    ).where(F.col("cnt") > 0)
    pairs = F.sort_array(F.collect_list(F.struct((-F.col("cnt")).alias("neg"), F.col("brand"))))
    met = asked.join(counted, "day").where(holds_at(F.col("at")))
    return met.groupBy("day", "at").agg(pairs.alias("pairs")).select(
        "day", "at",
        F.transform("pairs", lambda p: F.struct(p["brand"].alias("brand"), (-p["neg"]).alias("cnt"))).alias("brands"),
    )


def changes_after(entries: DataFrame, since: int) -> DataFrame:
    """``key, changed``: the instants after ``since`` (microseconds) at which an entry of ``key`` came or went."""
    return (
        entries.select("key", F.explode(F.array("valid_from", "valid_to")).alias("changed"))
        .where(F.col("changed") > F.timestamp_micros(F.lit(since)))
        .distinct()
    )


def with_last_change(asked: DataFrame, changes: DataFrame, since: int) -> DataFrame:
    """``asked`` with ``changed``, the last change of ``key`` up to ``at``, or ``since`` if there is none.

    The search runs within each day and over the days, so a key that is asked
    very often is divided over its days.
    """
    marks = changes.withColumn("at", F.col("changed"))
    both = asked.unionByName(marks, allowMissingColumns=True).withColumn("day", utc_day("at"))
    days = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = both.groupBy("key", "day").agg(F.max("changed").alias("last")).select(
        "key", "day", F.max("last").over(days).alias("earlier")
    )
    so_far = F.max("changed").over(Window.partitionBy("key", "day").orderBy("at"))
    return (
        both.withColumn("so_far", so_far)
        .where(F.col("changed").isNull())
        .join(before, ["key", "day"])
        .select(*asked.columns, F.coalesce("so_far", "earlier", F.timestamp_micros(F.lit(since))).alias("changed"))
    )


def color_entries(history: DataFrame) -> DataFrame:
    """History rows once per colour token, as ``key``; empty tokens are dropped."""
    return history.select("*", F.explode(split_tags("colors")).alias("key")).where(F.col("key") != "")
