"""Streaming maintenance of the per-day and per-colour answers.

Catalogue rows arrive as a stream (files landing in a folder).  A streaming
aggregation keeps each id's survivor in Spark's state store: the survivor is
the minimum of the id's rows under a fixed total order, so it is correct
whatever order or batch sizes rows arrive in, and no row is dropped as late,
however old its ``dateAdded``.

A micro-batch emits only the ids it touched (update output mode).  Each is
compared with its survivor before the batch, which tells the days or colours
that gained or lost a row; those groups alone are worked out again.  A row
superseded by a newer row of its id therefore stops counting at once, and
lower entries move up.

A micro-batch writes its survivors and answers to a folder of its own and then
records it in a log, so readers see whole batches.  Progress (source offsets and
aggregation state) lives in the checkpoint folder, so a restarted query resumes
from the last committed batch; a batch that is replayed after it was recorded
finds nothing changed.  Every ``compact_every`` batches the stored rows are
merged into one folder, from which later reads start.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.clean import drop_incomplete, project_service_columns, survivors
from vitrine.operators.counts import daily_brand_counts
from vitrine.operators.latest import latest_per_day, with_day
from vitrine.operators.tags import tag_entries, top_items_all_tags
from vitrine.schema import CLEAN_SCHEMA
from vitrine.session import shared_dir
from vitrine.sources.tables import read_or_empty

LOG_SCHEMA = "batch bigint, path string, merged boolean"


@dataclass(frozen=True)
class GroupedAnswer:
    """An answer whose groups can each be worked out from their own rows.

    ``members`` adds the column ``key`` to clean rows, once per group that a row
    belongs to.  ``answer`` gives the answer over clean rows, ``key`` included.
    """

    key: str
    members: Callable[[DataFrame], DataFrame]
    answer: Callable[[DataFrame], DataFrame]


DAILY_LATEST = GroupedAnswer(
    "day", with_day, lambda clean: latest_per_day(clean).select("day", "id", "brand", "colors")
)
DAILY_BRAND_COUNTS = GroupedAnswer("day", with_day, daily_brand_counts)
TOP_ITEMS_BY_COLOR = GroupedAnswer(
    "color", tag_entries, lambda clean: top_items_all_tags(clean).select("color", "pos", "id", "dateAdded")
)


def catalog_stream(
    spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Catalogue rows landing as Parquet files under ``landing_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


class AnswerStream:
    """Keeps answers over the clean catalogue current under ``root`` as rows stream in.

    Several answers share one survivor state and one pass per micro-batch.  A
    folder belongs to the answers it was started with.
    """

    def __init__(
        self, spark: SparkSession, root: str, answers: Mapping[str, GroupedAnswer], compact_every: int = 100
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.answers = dict(answers)
        self.compact_every = compact_every
        shared_dir(spark)

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def _folders(self) -> list[str]:
        """Folders of the newest merged batch and of every batch after it."""
        log = read_or_empty(self.spark, f"{self.root}/log", LOG_SCHEMA)
        merged = log.where("merged").orderBy(F.desc("batch"), "path").limit(1).collect()
        later = log.where(~F.col("merged") & (F.col("batch") > (merged[0]["batch"] if merged else -1)))
        return [row["path"] for row in merged + later.orderBy("batch").collect()]

    def _survivors(self) -> DataFrame:
        """Stored survivors; an id has a row for every batch that touched it."""
        paths = [f"{path}/survivors" for path in self._folders()]
        if not paths:
            return self.spark.createDataFrame([], CLEAN_SCHEMA)
        return self.spark.read.schema(CLEAN_SCHEMA).parquet(*paths)

    def _newest(self, name: str) -> DataFrame:
        """Answer rows of the last batch that worked out their group."""
        paths = [f"{path}/{name}" for path in self._folders()]
        if not paths:
            raise KeyError(f"no batch was published in {self.root}")
        rows, key = self.spark.read.parquet(*paths), self.answers[name].key
        return rows.join(rows.groupBy(key).agg(F.max("_batch").alias("_batch")), [key, "_batch"], "left_semi")

    def _new_folder(self, batch: int) -> str:
        return f"{self.root}/batches/{batch:012d}-{uuid.uuid4().hex[:8]}"

    def _record(self, batch: int, path: str, merged: bool) -> None:
        entry = self.spark.range(1, numPartitions=1).select(
            F.lit(batch).cast("bigint").alias("batch"), F.lit(path).alias("path"), F.lit(merged).alias("merged")
        )
        entry.write.mode("append").parquet(f"{self.root}/log")

    def _publish(self, changed: DataFrame, batch: int) -> None:
        path = self._new_folder(batch)
        changed.write.parquet(f"{path}/survivors")
        now = self.spark.read.schema(CLEAN_SCHEMA).parquet(f"{path}/survivors")
        stored = self._survivors()
        before = drop_incomplete(survivors(stored.join(now.select("id"), "id", "left_semi")))
        after = drop_incomplete(now)
        moved = before.subtract(after).union(after.subtract(before)).checkpoint()
        everything = stored.union(now)
        for name, grouped in self.answers.items():
            key = grouped.key
            touched = grouped.members(moved).select(key).distinct()
            # An id that left a touched group still has an older row there, so survivors are taken again.
            ids = grouped.members(drop_incomplete(everything)).join(touched, key, "left_semi").select("id")
            clean = drop_incomplete(survivors(everything.join(ids, "id", "left_semi")))
            rows = grouped.answer(clean).withColumn("_present", F.lit(True))
            # A group that lost its last row is stored without one.
            touched.join(rows, key, "left").withColumn("_batch", F.lit(batch)).write.parquet(f"{path}/{name}")
        self._record(batch, path, merged=False)
        if len(self._folders()) > self.compact_every:
            self.compact(batch)

    def compact(self, batch: int) -> None:
        """Merge what is stored up to ``batch``, the last one, into one folder."""
        path = self._new_folder(batch)
        survivors(self._survivors()).write.parquet(f"{path}/survivors")
        for name in self.answers:
            self._newest(name).write.parquet(f"{path}/{name}")
        self._record(batch, path, merged=True)

    def start(
        self, rows: DataFrame, available_now: bool = True, processing_time: str | None = None
    ) -> StreamingQuery:
        """Start maintaining the answers over the streaming ``rows``.

        With ``available_now`` the query processes everything that has
        landed, in as many micro-batches as the source allows, and stops;
        otherwise it keeps running until stopped, starting a micro-batch
        every ``processing_time`` (for example ``"10 minutes"``) when given.
        """
        current = survivors(project_service_columns(rows))
        writer = (
            current.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._publish)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_available(self, rows: DataFrame) -> None:
        """Process every row landed so far, then return."""
        query = self.start(rows, available_now=True)
        query.awaitTermination()

    def read(self, name: str) -> DataFrame:
        """Answer ``name`` as of the last recorded micro-batch."""
        return self._newest(name).where("_present").drop("_present", "_batch")
