"""Session helpers: UTC semantics and the shared folder for stored tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Calendar days, timestamp parsing and JSON rendering are all defined in
    UTC; the expressions in this package avoid depending on the session zone
    where they can, and this pins the rest (display, collected values).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored answer tables, stream checkpoints and lineage cuts live below it,
    so every executor can reach them.  When the setting is absent a local
    session (tests, a laptop) gets a fresh folder of its own; a cluster
    session must name one, because a machine-local folder would not be seen
    by other executors.
    """
    sc = spark.sparkContext
    value = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value:
        try:
            value = spark.conf.get(CHECKPOINT_DIR_KEY)
        except Exception:
            value = None
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        value = tempfile.mkdtemp(prefix="vitrine-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/vitrine/{name}/{uuid.uuid4().hex}"
