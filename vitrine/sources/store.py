"""A folder of published answer tables, replaced atomically by version.

Each publish writes a complete new version next to the old ones and then
records it in a small commit log; readers resolve the newest committed
version.  Tables that belong together are written first and then committed
in one record, so readers see all of them or none.  Publishing never
deletes files: replacing a table means committing a newer version.  Tables
that grow by appending (the colour store) take new files in one folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import new_run_dir
from vitrine.sources.tables import read_or_empty

_LOG = "_commits"
_LOG_SCHEMA = "table_name string, version string, path string"


def _stamp() -> str:
    """A name that sorts by time and is never used twice."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Written(NamedTuple):
    """A table that is written but not yet visible."""

    name: str
    path: str


class ResultStore:
    """Published answer tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, name: str = "store") -> "ResultStore":
        """A new, empty store in a fresh folder under the shared folder."""
        return cls(spark, new_run_dir(spark, name))

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def publish(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str] | str | None = None,
        partition_by: Sequence[str] | str | None = None,
    ) -> str:
        """Write ``df`` as the new version of table ``name`` and commit it; returns its path."""
        written = self.write(name, df, key, partition_by)
        self.commit(written)
        return written.path

    def write(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str] | str | None = None,
        partition_by: Sequence[str] | str | None = None,
    ) -> Written:
        """Write ``df`` as a version of table ``name`` that readers see once it is committed.

        With ``key`` the rows are range-partitioned and sorted by it, so the
        files hold disjoint, ordered key ranges and a key lookup reads few
        row groups.  With ``partition_by`` the table is divided into
        folders by those columns, so a predicate on them prunes files.
        """
        path = f"{self.table_dir(name)}/{_stamp()}"
        keys = [key] if isinstance(key, str) else list(key or [])
        parts = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
        out = df
        if parts:
            # Range partitioning on (folder columns, key) with the session's
            # shuffle parallelism: small folders share a task, a folder
            # holding a large share of the rows is split across several, and
            # each task writes a contiguous run of folders.
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            out = out.repartitionByRange(n, *parts, *keys).sortWithinPartitions(*parts, *keys)
        elif keys:
            out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
        writer = out.write.mode("errorifexists")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(path)
        return Written(name, path)

    def commit(self, *tables: Written) -> None:
        """Make ``tables`` the current versions, all in one record."""
        version = _stamp()
        entries = self.spark.createDataFrame([(t.name, version, t.path) for t in tables], _LOG_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/{_LOG}")

    def current_paths(self) -> dict[str, str]:
        """Path of the newest committed version of every table, from one look at the log.

        Tables committed together are found together, whatever is published meanwhile.
        """
        log = read_or_empty(self.spark, f"{self.root}/{_LOG}", _LOG_SCHEMA)
        newest = log.groupBy("table_name").agg(F.max_by("path", "version").alias("path"))
        return {r["table_name"]: r["path"] for r in newest.collect()}

    def current_path(self, name: str) -> str | None:
        """Path of the newest committed version of ``name``, or None.

        Reads the log each time, since another writer may have published.
        """
        log = read_or_empty(self.spark, f"{self.root}/{_LOG}", _LOG_SCHEMA)
        row = (
            log.where(F.col("table_name") == name)
            .orderBy(F.desc("version"))
            .select("path")
            .limit(1)
            .collect()
        )
        return row[0]["path"] if row else None

    def read(self, name: str, schema=None) -> DataFrame:
        """The newest committed version of ``name``."""
        path = self.current_path(name)
        if path is None:
            raise KeyError(f"table {name!r} was never published in {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def lookup(self, name: str, column: str, value) -> DataFrame:
        """Rows of ``name`` whose ``column`` equals ``value``.

        The equality reaches the Parquet scan as a pushed filter; on a table
        published with that column as its key, row-group statistics let the
        reader skip every row group but the one holding the key.
        """
        return self.read(name).where(F.col(column) == F.lit(value))

    def versions(self, name: str) -> DataFrame:
        """``version, path`` of every committed version of ``name``."""
        log = self.spark.read.parquet(f"{self.root}/{_LOG}")
        return log.where(F.col("table_name") == name).select("version", "path")
