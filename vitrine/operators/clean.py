"""Cleaning: projection, deduplication by id, removal of incomplete rows.

The clean catalogue keeps, for every ``id``, one *survivor*: its newest row by
``dateAdded``, ties broken by ``brand`` then ``colors`` ascending (code-point
order), nulls last in each.  Deduplication happens before the null check, so
an id whose survivor has a null disappears even when an older row of it is
complete.  The choice is total: rows tied on all three columns are identical
in the four service columns.

The survivor is taken with ``groupBy(id).agg(min(order_struct))`` rather than
a window partitioned by id: the aggregate combines map-side, so an id holding
a third of all rows is reduced inside each map task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import survivor_order_key, survivor_order_values
from vitrine.schema import SERVICE_COLUMNS
from vitrine.session import shared_dir


def project_service_columns(raw: DataFrame, columns: Sequence[str] = SERVICE_COLUMNS) -> DataFrame:
    """Keep only the columns the service reads, one row per input row."""
    return raw.select(*columns)


def survivors(
    df: DataFrame,
    key: str | Sequence[str] = "id",
    ts: str = "dateAdded",
    tiebreak: Sequence[str] = ("brand", "colors"),
) -> DataFrame:
    """One row per ``key``: its first row by ``ts`` descending, then each
    ``tiebreak`` column ascending, nulls last.  Nulls in the kept row stay.
    Columns keep their input order.

    The columns that decide are read back from the order key, so that each value
    is shuffled once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    decided = survivor_order_values("best._order", ts, *tiebreak)
    others = [c for c in df.columns if c not in keys and c not in decided]
    best = F.min(F.struct(survivor_order_key(ts, *tiebreak).alias("_order"), *others)).alias("best")
    picked = decided | {c: F.col(f"best.{c}") for c in others} | {c: F.col(c) for c in keys}
    return df.groupBy(*keys).agg(best).select(*(picked[c].alias(c) for c in df.columns))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null in any of ``columns`` (all by default).

    Empty or blank text is a value, not a null, and is kept.
    """
    return df.na.drop(how="any", subset=list(columns) if columns else None)


def clean_catalog(raw: DataFrame) -> DataFrame:
    """The clean catalogue: one complete row per id, survivors only."""
    projected = project_service_columns(raw)
    return drop_incomplete(survivors(projected))


def with_row_identity(raw: DataFrame, name: str = "_row") -> DataFrame:
    """Add a unique, stable identity per input row.

    For a file scan this is the file path and the row's index in the file,
    which every recomputation reproduces.  Other inputs get a generated id
    and are checkpointed into the shared folder so that the id cannot change
    between the two reads that use it.
    """
    try:
        return raw.withColumn(name, F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
    except AnalysisException:  # not a file scan
        shared_dir(raw.sparkSession)
        tagged = raw.withColumn(
            name, F.struct(F.lit("").alias("file_path"), F.monotonically_increasing_id().alias("row_index"))
        )
        return tagged.checkpoint(eager=True)


def catalog_rejects(raw: DataFrame) -> DataFrame:
    """The rows cleaning removes, each with a reason.

    Every raw row except one copy of its id's survivor is a ``duplicate``;
    that copy is ``incomplete`` when one of the four columns is null and is
    not listed otherwise.  Rejected rows plus clean rows give back the raw
    rows as a multiset.

    Each raw row carries a unique identity; the survivor aggregate (which
    combines map-side) also picks the identity of one surviving copy, and a
    join on id then labels every row.  Exact copies are told apart by
    identity, so no group, however large, is ever gathered or expanded.
    """
    cols = list(SERVICE_COLUMNS)
    rows = with_row_identity(raw).select(*cols, "_row")
    order = survivor_order_key("dateAdded", "brand", "colors")
    best = rows.groupBy("id").agg(F.min(F.struct(order.alias("o"), F.col("_row"))).alias("best"))
    kept = best.select(F.col("id").alias("_id"), F.col("best._row").alias("_kept"))
    joined = rows.join(kept, rows["id"].eqNullSafe(kept["_id"]), "left")
    incomplete = F.lit(False)
    for c in cols:
        incomplete = incomplete | F.col(c).isNull()
    reason = F.when(F.col("_row") != F.col("_kept"), F.lit("duplicate")).when(incomplete, F.lit("incomplete"))
    return joined.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())
