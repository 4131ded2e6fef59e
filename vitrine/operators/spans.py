"""Join events that follow each other closely into spans of time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def event_spans(events: DataFrame, keys: Sequence[str], at: str, gap_micros: int) -> DataFrame:
    """The keys, ``first``, ``last`` and number of ``events`` of every span.

    Events of one key lie in one span as long as each comes at most
    ``gap_micros`` after the one before it.  Null keys equal each other, and
    events without a time are left out.

    Events are first counted in blocks of time too short to hold a gap.  So the
    window over a key meets one row per block, however many events the key has.
    """
    block = F.floor(F.unix_micros(at) / F.lit(gap_micros + 1))
    blocks = (
        events.where(F.col(at).isNotNull())
        .groupBy(*keys, block.alias("_block"))
        .agg(F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("_events"))
    )
    in_order = Window.partitionBy(*keys).orderBy("_block")
    gap = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    opens = blocks.withColumn("_opens", F.coalesce(gap > gap_micros, F.lit(True)).cast("int"))
    return (
        opens.withColumn("_span", F.sum("_opens").over(in_order))
        .groupBy(*keys, "_span")
        .agg(F.min("_first").alias("first"), F.max("_last").alias("last"), F.sum("_events").alias("events"))
        .drop("_span")
    )
