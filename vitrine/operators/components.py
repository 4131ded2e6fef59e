"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import shared_dir


def _towards_smallest(links: DataFrame) -> DataFrame:
    """For each node in ``a``, its smallest neighbour in ``b`` or itself."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` for every node that has a link to another one.

    The component is its smallest node.  Every round first ties a node's larger
    neighbours to its smallest neighbour, then its smaller ones, which keeps
    components whole and ends in stars after about log(n) rounds.  Each round
    is written to the checkpoint folder, so a lost executor repeats one round.
    Links that have a null end or join a node to itself are ignored.
    """
    shared_dir(links.sparkSession)
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    stars = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    while True:
        # Stars are reached once no node is both an end and a centre or has two centres.
        uses = stars.groupBy("a").agg(F.count("*").alias("n")).withColumn("end", F.lit(1))
        centres = stars.select(F.col("b").alias("a")).distinct()
        unsettled = uses.where("n > 1").select("a").union(uses.join(centres, "a").select("a"))
        if unsettled.isEmpty():
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                centres.select("a", "a")
            )
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            both.join(_towards_smallest(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        lowest = _towards_smallest(larger)
        stars = (
            larger.join(lowest, "a")
            .where("b <> low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b")))
            .distinct()
            .checkpoint()
        )
