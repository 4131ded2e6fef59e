"""Incremental refresh of the clean catalogue from feed deliveries.

The survivor of an id is the minimum of its rows under a fixed total order,
and a minimum can be taken in any grouping and any order.  So the store keeps,
for every merged delivery, the per-id survivors of that delivery alone,
tagged with the delivery; the catalogue after any set of deliveries is the survivor
over their stored rows, with incomplete survivors dropped.  Merging a delivery
touches only that delivery's rows and never rewrites what is stored.

A small log records each merged delivery with its position in the delivery
order; pending deliveries are found with an anti join against it, so a
stopped refresh resumes without reapplying anything.

Reading reduces every stored row, so reads grow with the number of merged
deliveries.  ``compact`` writes the reduced survivors (nulls kept) of all
deliveries up to a sequence number as a new base; later reads start from
the newest base and add only deliveries merged after it.  Nothing is
deleted, so the catalogue after any earlier delivery can still be read, and
``history`` gives the catalogue after every delivery as one table of spans.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import survivor_order_key
from vitrine.operators.clean import drop_incomplete, survivors
from vitrine.schema import SERVICE_COLUMNS
from vitrine.session import shared_dir
from vitrine.sources.tables import read_or_empty

LOG_SCHEMA = "delivery string, seq bigint, first_ingested timestamp, path string"
BASE_LOG_SCHEMA = "path string, upto_seq bigint"
MERGED_SCHEMA = "id string, brand string, colors string, dateAdded timestamp, delivery string"


class CatalogRefresh:
    """A store of merged deliveries under ``root``."""

    def __init__(self, spark: SparkSession, root: str, delivery_col: str = "feedFile",
                 arrival_col: str = "ingestedAt"):
        self.spark = spark
        self.root = root.rstrip("/")
        shared_dir(spark)
        self.delivery_col = delivery_col
        self.arrival_col = arrival_col

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    @property
    def base_log_path(self) -> str:
        return f"{self.root}/bases"

    def log(self) -> DataFrame:
        return read_or_empty(self.spark, self.log_path, LOG_SCHEMA)

    def merged(self, deliveries: DataFrame) -> DataFrame:
        """Stored rows of the log entries ``deliveries``, each with its ``seq``.

        Only the folders of merges that hold one of them are opened.
        """
        paths = [row["path"] for row in deliveries.select("path").distinct().collect()]
        if not paths:
            return self.spark.createDataFrame([], MERGED_SCHEMA + ", seq bigint")
        rows = self.spark.read.schema(MERGED_SCHEMA).parquet(*paths)
        return rows.join(deliveries.select("delivery", "seq"), "delivery")

    def pending(self, raw: DataFrame) -> DataFrame:
        """``delivery, first_ingested`` of deliveries not merged yet.

        Deliveries are ordered by their first arrival time, then name.
        """
        files = raw.groupBy(F.col(self.delivery_col).alias("delivery")).agg(
            F.min(self.arrival_col).alias("first_ingested")
        )
        return files.join(self.log().select("delivery"), "delivery", "left_anti")

    def merge(self, raw: DataFrame, max_deliveries: int | None = None) -> int:
        """Merge pending deliveries of ``raw`` in delivery order; returns how many.

        ``max_deliveries`` bounds how many are merged by this call (the rest
        stay pending).  Each call writes a folder of its own and then logs it,
        so an interrupted merge leaves only an unused folder and is merged
        again on resume.
        """
        last = self.log().agg(F.coalesce(F.max("seq"), F.lit(0)).alias("m")).first()["m"]
        # One row per delivery file: the window sees the delivery list, not the rows.
        order = Window.orderBy("first_ingested", "delivery")
        todo = (
            self.pending(raw)
            .withColumn("rank", F.row_number().over(order))
            .select("delivery", (F.lit(last) + F.col("rank")).alias("seq"), "first_ingested", "rank")
        )
        if max_deliveries is not None:
            todo = todo.where(F.col("rank") <= max_deliveries)
        todo = todo.drop("rank").checkpoint(eager=True)
        n = todo.count()
        if n == 0:
            return 0
        rows = raw.join(
            todo.select(F.col("delivery").alias(self.delivery_col)), self.delivery_col, "left_semi"
        ).select(*SERVICE_COLUMNS, F.col(self.delivery_col).alias("delivery"))
        per_delivery = survivors(rows, key=["delivery", "id"])
        path = f"{self.root}/merged/{uuid.uuid4().hex}"
        per_delivery.write.parquet(path)
        todo.withColumn("path", F.lit(path)).write.mode("append").parquet(self.log_path)
        return n

    def _newest_base(self, upto_seq: int | None):
        bases = read_or_empty(self.spark, self.base_log_path, BASE_LOG_SCHEMA)
        if upto_seq is not None:
            bases = bases.where(F.col("upto_seq") <= upto_seq)
        row = bases.orderBy(F.desc("upto_seq")).limit(1).collect()
        return (row[0]["path"], row[0]["upto_seq"]) if row else None

    def survivors_after(self, upto_seq: int | None = None) -> DataFrame:
        """Per-id survivors (nulls kept) over deliveries merged up to ``upto_seq``."""
        base = self._newest_base(upto_seq)
        log = self.log()
        window = F.lit(True)
        if upto_seq is not None:
            window = window & (F.col("seq") <= upto_seq)
        if base is not None:
            window = window & (F.col("seq") > base[1])
        rows = self.merged(log.where(window)).select(*SERVICE_COLUMNS)
        if base is not None:
            rows = self.spark.read.schema(MERGED_SCHEMA).parquet(base[0]).select(*SERVICE_COLUMNS).unionByName(rows)
        return survivors(rows)

    def catalog_after(self, upto_seq: int | None = None) -> DataFrame:
        """The clean catalogue over deliveries merged up to ``upto_seq`` (all by default)."""
        return drop_incomplete(self.survivors_after(upto_seq))

    def compact(self) -> int | None:
        """Write the survivors of every merged delivery as a new base.

        Returns the sequence number the base covers, or None when nothing is
        merged.  The base is written before it is recorded, so a stop in
        between leaves only an unused folder.
        """
        upto = self.log().agg(F.max("seq").alias("m")).first()["m"]
        if upto is None:
            return None
        path = f"{self.root}/base/upto={int(upto):012d}-{uuid.uuid4().hex[:8]}"
        self.survivors_after(upto).withColumn("delivery", F.lit(None).cast("string")).write.parquet(path)
        self.spark.range(1).select(F.lit(path).alias("path"), F.lit(int(upto)).cast("bigint").alias("upto_seq")) \
            .write.mode("append").parquet(self.base_log_path)
        return int(upto)

    def history(self) -> DataFrame:
        """``id, from_seq, to_seq, brand, colors, dateAdded``: the published
        catalogue after every merged delivery, in one table.

        A row is the id's clean row for deliveries ``from_seq <= s < to_seq``
        (``to_seq`` null while current); spans where the id's survivor has a
        null are absent, as the id is then absent from the catalogue.  The
        survivor after each delivery is a running minimum over the id's
        per-delivery survivors, whose number is bounded by the deliveries.
        """
        rows = self.merged(self.log())
        order = survivor_order_key("dateAdded", "brand", "colors")
        candidate = F.struct(order.alias("o"), F.struct("brand", "colors", "dateAdded").alias("row"))
        by_seq = Window.partitionBy("id").orderBy("seq")
        running = rows.select(
            "id", "seq",
            F.min(candidate).over(by_seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("best"),
        )
        changes = running.withColumn("prev", F.lag("best").over(by_seq)).where(
            F.col("prev").isNull() | (F.col("prev") != F.col("best"))
        )
        spans = changes.select(
            "id",
            F.col("seq").alias("from_seq"),
            F.lead("seq").over(by_seq).alias("to_seq"),
            F.col("best.row.brand").alias("brand"),
            F.col("best.row.colors").alias("colors"),
            F.col("best.row.dateAdded").alias("dateAdded"),
        )
        return drop_incomplete(spans, ["id", "brand", "colors", "dateAdded"])


def as_of(history: DataFrame, seq: int) -> DataFrame:
    """The catalogue after delivery ``seq`` from a ``history`` table."""
    live = (F.col("from_seq") <= seq) & (F.col("to_seq").isNull() | (F.col("to_seq") > seq))
    return history.where(live).select(*SERVICE_COLUMNS)
