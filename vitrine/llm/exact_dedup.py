"""Exact duplicates through an exchange of compressed fingerprints.

Texts are equal when they are identical after lower-casing A-Z.  Each task
sorts the fingerprints of its rows and sends them, Golomb-coded, to the owners
of their ranges.  An owner sees every task's fingerprints of its range and
answers each task with a bitmap of those that occur elsewhere too.  Only the
texts so marked are shuffled and compared byte by byte.

A task sends each fingerprint once, however many of its rows share it, so a
text that makes up a third of the corpus costs an owner one entry per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vitrine.session import shared_dir

FINGERPRINT_BITS = 48
SEGMENT_ROWS = 500_000  # rows a sender holds before it sends, about 60 MB
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_SENT = pa.schema(
    {
        "id": pa.int64(),
        "row": pa.int64(),
        "text_sha256": pa.string(),
        "repeated": pa.bool_(),
        "sender": pa.int64(),
        "owner": pa.int32(),
        "position": pa.int32(),
        "coded": pa.binary(),
    }
)


def golomb_encode(values: np.ndarray) -> bytes:
    """Code sorted distinct integers as gaps, with a power of two as divisor.

    Quotients are written in unary, then all remainders at a fixed width.
    """
    gaps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    width = max(0, int(np.log2(max(1.0, float(values[-1]) / len(values))))) if len(values) else 0
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    places = np.arange(width, dtype=np.uint64)
    remainders = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    header = np.array([len(values), width, len(unary)], "<u4").tobytes()
    return header + np.packbits(unary).tobytes() + np.packbits(remainders).tobytes()


def golomb_decode(coded: bytes) -> np.ndarray:
    """The sorted integers that :func:`golomb_encode` coded."""
    count, width, length = (int(x) for x in np.frombuffer(coded, "<u4", 3))
    body = np.frombuffer(coded, np.uint8, offset=12)
    unary, rest = body[: (length + 7) // 8], body[(length + 7) // 8 :]
    ends = np.flatnonzero(np.unpackbits(unary, count=length))
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    bits = np.unpackbits(rest, count=count * width).reshape(count, width).astype(np.uint64)
    gaps += (bits << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64)


def _send(ids: list, digests: list[bytes], sender: int, owners: int) -> Iterator[pa.RecordBatch]:
    """The rows of one sender, then its coded fingerprints for each owner."""
    prefix = np.frombuffer(b"".join(d[:8] for d in digests), ">u8").astype(np.uint64)
    prints = prefix >> np.uint64(64 - FINGERPRINT_BITS)
    distinct, at, counts = np.unique(prints, return_inverse=True, return_counts=True)
    edges = np.array([(k << FINGERPRINT_BITS) // owners for k in range(owners + 1)], np.uint64)
    cuts = np.searchsorted(distinct, edges)
    owner = np.searchsorted(cuts, at, side="right") - 1
    n = len(ids)
    rows = {
        "id": ids,
        "row": np.arange(n) + (sender << 20),
        "text_sha256": [d.hex() for d in digests],
        "repeated": counts[at] > 1,
        "sender": np.full(n, sender),
        "owner": owner.astype(np.int32),
        "position": (at - cuts[owner]).astype(np.int32),
        "coded": [None] * n,
    }
    yield pa.RecordBatch.from_pydict(rows, schema=_SENT)
    full = [k for k in range(owners) if cuts[k] < cuts[k + 1]]
    empty = [None] * len(full)
    blobs = dict.fromkeys(_SENT.names, empty) | {
        "sender": [sender] * len(full),
        "owner": full,
        "coded": [golomb_encode(distinct[cuts[k] : cuts[k + 1]] - edges[k]) for k in full],
    }
    yield pa.RecordBatch.from_pydict(blobs, schema=_SENT)


def _answer(sent: pd.DataFrame) -> pd.DataFrame:
    """For each sender, a bitmap of its fingerprints that another sender has too."""
    lists = [golomb_decode(c) for c in sent["coded"]]
    distinct, counts = np.unique(np.concatenate(lists), return_counts=True)
    shared = distinct[counts > 1]
    words = []
    for own in lists:
        bits = np.zeros(-(-len(own) // 64) * 64, np.uint8)
        bits[: len(own)] = np.isin(own, shared, assume_unique=True)
        words.append(np.packbits(bits, bitorder="little").view("<i8").tolist())
    return pd.DataFrame({"sender": sent["sender"], "owner": sent["owner"], "shared": words})


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row, with the copy that stays of its group of equal texts.

    Returns the id, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.  A null text counts as
    empty.  Of rows that repeat an id and a text, exactly one is kept; a null id
    stays only where its whole group has none.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = TaskContext.get().partitionId() << 20
        ids: list = []
        digests: list[bytes] = []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            digests += [
                hashlib.sha256((t.as_buffer().to_pybytes() if t.is_valid else b"").lower()).digest()
                for t in batch.column(1)
            ]
            if len(ids) >= SEGMENT_ROWS:
                yield from _send(ids, digests, sender, owners)
                ids, digests, sender = [], [], sender + 1
        if ids:
            yield from _send(ids, digests, sender, owners)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sent = texts.mapInArrow(fingerprints, from_arrow_schema(_SENT)).checkpoint()
    rows = sent.where("coded is null").drop("coded")
    bitmaps = (
        sent.where("coded is not null")
        .select("sender", "owner", "coded")
        .groupBy("owner")
        .applyInPandas(_answer, "sender long, owner int, shared array<long>")
    )
    is_shared = F.getbit(
        F.element_at("shared", (F.col("position") / 64).cast("int") + 1), F.col("position") % 64
    )
    suspects = (
        rows.join(bitmaps, ["sender", "owner"])
        .where(F.col("repeated") | (is_shared == 1))
        .select("id", "row", "text_sha256")
    )
    groups = suspects.groupBy("text_sha256").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size")
    )
    suspect_ids = suspects.select(F.col("id").alias("suspect_id")).distinct().hint("shuffle_hash")
    normalised = F.translate(F.coalesce("text", F.lit("")), UPPER, UPPER.lower())
    contents = (
        texts.join(suspect_ids, F.col("id").eqNullSafe(F.col("suspect_id")), "left_semi")
        .select(normalised.alias("text"))
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
        .select(F.sha2("text", 256).alias("text_sha256"))
    )
    verified = groups.join(contents, "text_sha256")
    found = F.col("keep").isNotNull()
    return rows.join(verified, "text_sha256", "left").select(
        F.col("id").alias(id_col),
        F.when(found, F.col("keep.id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.when(found, F.col("keep.row") == F.col("row")).otherwise(True).alias("kept"),
        "text_sha256",
    )
