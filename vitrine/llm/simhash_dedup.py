"""Near-duplicate texts by SimHash fingerprints searched in sharded BK-trees.

Two fingerprints within ``radius`` bits agree in at least one of ``radius + 1``
blocks of bits.  Fingerprints are therefore dealt into shards by block value,
each shard is put into a BK-tree whose children are keyed by their Hamming
distance to the parent, and a search follows only edges within the radius.
Equal fingerprints are merged first, so exact copies cost one entry.

A shard too large for one task is searched another exact way, which has no hot
key at all: see :func:`_links_by_neighbours`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import map_columns
from vitrine.operators.components import connected_components
from vitrine.session import shared_dir

BITS = 64
SEED = 42
LEAF = 32  # nodes of up to so many fingerprints are compared directly
SHARD_ROWS = 4096  # larger shards are searched by neighbours
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text's word shingles, zero if it has no words.

    A bit is 1 if more than half of the shingles' XXH64 hashes have it.  Words
    are separated by ASCII white space, and A-Z are lower-cased.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in map(b" ".join, parts)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        some = hashes[start : start + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """``id`` and ``print``, the fingerprint as a signed long, of every row."""

    def run(columns: dict[str, list]) -> dict[str, list]:
        prints = np.array([simhash(t, shingle) for t in columns["text"]], np.uint64)
        return {"id": columns["id"], "print": prints.view(np.int64)}

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_columns(texts, run, "id long, print long")


def search_tree(
    prints: np.ndarray, members: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions (query, member) within ``radius``, a BK-tree node at a time.

    The first member is the node.  The others hang below it by distance, and a
    query follows the edges that differ from its own distance by the radius at most.
    """
    while len(members) and len(queries):
        if len(members) <= LEAF:
            apart = np.bitwise_count(prints[queries][:, None] ^ prints[members])
            q, m = np.nonzero(apart <= radius)
            yield queries[q], members[m]
            return
        root, members = members[0], members[1:]
        below = np.bitwise_count(prints[members] ^ prints[root]).astype(np.int64)
        apart = np.bitwise_count(prints[queries] ^ prints[root]).astype(np.int64)
        near = queries[apart <= radius]
        yield near, np.full(len(near), root)
        edges = np.unique(below)
        for edge in edges[:-1]:
            follow = queries[np.abs(apart - edge) <= radius]
            yield from search_tree(prints, members[below == edge], follow, radius)
        queries = queries[np.abs(apart - edges[-1]) <= radius]
        members = members[below == edges[-1]]


def _lowest_linked(prints: np.ndarray, ids: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a shard, the smallest id it is linked to, directly or not."""
    everyone = np.arange(len(prints))
    pairs = list(search_tree(prints, everyone, everyone, radius))
    a, b = (np.concatenate([p[k] for p in pairs]) for k in (0, 1))
    low = ids.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, a, low[b])
        np.minimum.at(low, b, low[a])
        if (low == before).all():
            return low


def _links_in_shards(shards: DataFrame, radius: int) -> DataFrame:
    """Links within every (block, value) shard: each id with the smallest it reaches."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        """``rows``: whole shards, one after another."""
        ids, lows = [], []
        cuts = np.flatnonzero((np.diff(rows[:, :2], axis=0) != 0).any(axis=1)) + 1
        for shard in np.split(rows, cuts):
            if len(shard) > 1:
                own = shard[:, 3]
                low = _lowest_linked(shard[:, 2].view(np.uint64), own, radius)
                ids.append(own[low != own])
                lows.append(low[low != own])
        empty = [np.empty(0, np.int64)]
        columns = [pa.array(np.concatenate(x or empty)) for x in (ids, lows)]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 4), np.int64)
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows = np.concatenate([rest, rows.astype(np.int64)])
            last = (rows[:, :2] == rows[-1, :2]).all(axis=1) if len(rows) else np.empty(0, bool)
            yield linked(rows[~last])  # the last shard may go on in the next batch
            rest = rows[last]
        if len(rest):
            yield linked(rest)

    dealt = shards.repartition("block", "value").sortWithinPartitions("block", "value")
    return dealt.select("block", "value", "print", "id").mapInArrow(run, "a long, b long")


def _links_by_neighbours(prints: DataFrame, radius: int) -> DataFrame:
    """Links within one or two bits, found without comparing fingerprints.

    Two fingerprints are within two bits exactly when some value is within one
    bit of both.  Every fingerprint is listed under the 65 values within one bit
    of it, so no list is longer than 65, however many fingerprints are alike.
    """
    flips = F.expr(f"transform(sequence(0, {BITS - 1}), k -> print ^ shiftleft(1L, k))")
    if radius == 1:
        flipped = prints.select(F.col("id").alias("a"), F.explode(flips).alias("print"))
        return flipped.join(prints, "print").select("a", F.col("id").alias("b"))
    lists = (
        prints.select("id", F.explode(F.concat(F.array("print"), flips)).alias("centre"))
        .groupBy("centre")
        .agg(F.collect_set("id").alias("ids"))
        .where(F.size("ids") > 1)
    )
    return lists.select(F.explode("ids").alias("a"), F.array_min("ids").alias("b")).where("a <> b")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    radius: int = 2,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """One row per document: its ``fingerprint`` in hex and its ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    a component is named by its smallest id.  Texts without words, null ones
    included, have fingerprint zero and are linked like any other.  Rows that
    repeat an id keep their own row; a null id never names a component that has
    another id.  ``radius`` is 2 at most.
    """
    if not 0 <= radius <= 2:
        raise ValueError("radius must be 0, 1 or 2")
    shared_dir(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    prints = rows.groupBy("print").agg(F.min("id").alias("id"))

    width = -(-BITS // (radius + 1))
    blocks = F.array(
        *(
            F.struct(
                F.lit(k).alias("block"),
                F.shiftrightunsigned("print", k * width)
                .bitwiseAND(F.lit((1 << width) - 1 if width < BITS else -1))
                .alias("value"),
            )
            for k in range(radius + 1)
        )
    )
    shards = prints.where("id is not null").select("print", "id", F.inline(blocks))
    sizes = shards.groupBy("block", "value").agg(F.count("*").alias("n")).where("n > 1")
    shared = shards.join(sizes, ["block", "value"]).checkpoint()
    links = _links_in_shards(shared.where(F.col("n") <= shard_rows), radius)
    large = shared.where(F.col("n") > shard_rows)
    if not large.isEmpty():
        alike = large.select("print", "id").distinct()
        links = links.union(_links_by_neighbours(alike, radius))
    found = connected_components(links)

    named = prints.join(found, prints["id"] == found["node"], "left").select(
        "print", F.coalesce("component", "id").alias("component_id")
    )
    return rows.join(named, "print").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
