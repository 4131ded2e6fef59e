"""A small hand-built catalogue holding every awkward case the jobs handle.

The listings are made up for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

UTC = datetime.timezone.utc


def ts(text: str | None):
    if text is None:
        return None
    return datetime.datetime.fromisoformat(text).replace(tzinfo=UTC)


EDGE_ROWS = [
    ("a1", "Acme", "Blue,Red", "2020-01-01 10:00:00"),
    ("a1", "Acme", "Blue", "2020-01-01 09:00:00"),        # older copy of a1
    ("a2", "Bolt", "Blue,Blue", "2020-01-01 23:59:59"),   # repeated token, tie on time
    ("a3", "Acme", "Red, Blue", "2020-01-01 23:59:59"),   # tie, token with a leading space
    ("a4", "Café", "BLUE", "2020-01-02 00:00:00"),        # upper case, midnight, non-ASCII
    ("a5", None, "Blue", "2020-01-02 05:00:00"),          # survivor with a null brand
    ("a5", "Dune", "Blue", "2020-01-02 04:00:00"),
    ("a6", "A & B", "Navy Blue,", "2020-01-02 01:00:00"),  # trailing empty token
    ("a7", "Echo", "Blue Suede", "2020-01-03 08:00:00"),  # substring but followed by a space
    ("a8", "Echo", None, "2020-01-03 09:00:00"),
    ("a9", "Echo", "Blue", None),
    ("a1", "Acme", "Blue,Red", "2020-01-01 10:00:00"),    # exact repeat of the a1 survivor
]


def edge_catalog(spark, rows=EDGE_ROWS):
    data = [(i, b, c, ts(t), "f1.csv", ts("2020-02-01 00:00:00")) for i, b, c, t in rows]
    df = spark.createDataFrame(
        data, "id string, brand string, colors string, dateAdded timestamp, feedFile string, ingestedAt timestamp"
    )
    return df.withColumn("extra", F.lit("x"))
