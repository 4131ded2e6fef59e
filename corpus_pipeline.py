"""From raw documents to token ids: every stage works on what the one before it kept."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import bpe, decontaminate, exact_dedup, jobs, simhash_dedup
from vitrine.llm.sizes import hint_by_size
from vitrine.session import new_run_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

KEY_MARK = "corpus_pipeline.row_key"  # in the metadata of the column that holds the keys


def row_key(docs: DataFrame) -> str | None:
    """The column with the keys of :func:`with_row_keys`, told by its metadata, not its name."""
    return next((f.name for f in docs.schema if KEY_MARK in f.metadata), None)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key for every row, whatever its id is, and the name of that column.

    Rows without keys are first written with them to the shared folder, so that
    a key means the same row each time it is read.  Later stages keep the keys.
    The column gets a name that ``docs`` doesn't have.
    """
    if (key := row_key(docs)) is not None:
        return docs, key
    taken = {c.lower() for c in docs.columns}
    key = next(name for n in count() if (name := "row_key" + "_" * n) not in taken)
    path = new_run_dir(spark, "keyed")
    docs.withColumn(key, F.monotonically_increasing_id().alias(key, metadata={KEY_MARK: True})).write.parquet(path)
    return spark.read.parquet(path), key


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys are in the only column of ``dropped``."""
    keys = dropped.distinct().toDF("dropped_key").checkpoint()
    return docs.join(hint_by_size(keys), docs[row_key(docs)] == keys["dropped_key"], "left_anti")


def spare_copies(docs: DataFrame, groups: DataFrame, largest: bool) -> DataFrame:
    """Keys of all rows but one of each group; ``groups`` has row keys and the ``group`` of each.

    The row with the largest or else the smallest id stays, and one without an id
    only if no row of its group has one.
    """
    ids = docs.select(F.col(row_key(docs)).alias("key"), "doc_id")
    members = groups.toDF("key", "group").join(ids, "key").checkpoint()
    rank = F.struct("doc_id", "key") if largest else F.struct(F.isnull("doc_id"), "doc_id", "key")
    best = F.max(rank) if largest else F.min(rank)
    stay = members.groupBy("group").agg(best["key"].alias("key"))
    return members.select("key").join(stay.select("key"), "key", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without text in a known language."""
    docs, key = with_row_keys(spark, docs)
    return without(docs, jobs.languages_of(docs, key).where("not accepted").select(key))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the largest id of each group of equal texts."""
    docs, key = with_row_keys(spark, docs)
    found = exact_dedup.exact_duplicates(docs, id_col=key).where("group_size > 1")
    return without(docs, spare_copies(docs, found.select(key, F.col("keep_id").alias("group")), largest=True))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    docs, key = with_row_keys(spark, docs)
    found = simhash_dedup.near_duplicates(
        docs, id_col=key, shingle=jobs.SIMHASH_WORDS, radius=jobs.SIMHASH_BITS
    )
    return without(docs, spare_copies(docs, found.select(key, F.col("component_id").alias("group")), largest=False))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    docs, key = with_row_keys(spark, docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without(docs, decontaminate.benchmark_matches(docs, benchmark, id_col=key).select(key))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, and the text decoded from them."""
    return bpe.encode_decode(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to ``documents``, writing each result to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{uuid.uuid4().hex}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
