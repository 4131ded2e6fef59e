"""Choose a join by the counted size of its smaller side."""

from __future__ import annotations

from pyspark.sql import DataFrame

BROADCAST_ROWS = 250_000  # rows of a few numbers each, about 10 MB in memory


def hint_by_size(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` to be broadcast if it has at most ``most`` rows, else to be hashed by key.

    Counts no further than the bound.  For tables whose rows are a few numbers
    or short names; give one that is cheap to read twice.
    """
    small = df.limit(most + 1).count() <= most
    return df.hint("broadcast" if small else "shuffle_hash")
