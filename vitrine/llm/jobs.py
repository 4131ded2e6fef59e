"""The jobs of this package over the tables of a folder, with their production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    alignment,
    bpe,
    decontaminate,
    exact_dedup,
    language,
    licenses,
    page_text,
    personal_data,
    simhash_dedup,
    text_quality,
    token_counts,
)

GOOD_FROM = 0.3  # least score of a text that counts as good
SIMHASH_WORDS = 3
SIMHASH_BITS = 2


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encode_decode(_table(spark, sf_dir, "documents"), digests=True)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; its source counts as the host."""
    return languages_of(_table(spark, sf_dir, "documents"))


def languages_of(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Languages of documents, with likelihoods fitted on a sample of each of their own labels."""
    model = language.fit_languages(docs, id_col, "text", "lang")
    return language.identify_languages(docs, model, id_col, "text", F.col("lang"), F.col("source"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    documents, benchmark = (_table(spark, sf_dir, t) for t in ("documents", "benchmark"))
    return decontaminate.benchmark_matches(documents, benchmark)


def equal_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the copy that stays of all documents with its text."""
    return exact_dedup.exact_duplicates(_table(spark, sf_dir, "documents"))


def similar_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its fingerprint and its group of near duplicates."""
    documents = _table(spark, sf_dir, "documents")
    return simhash_dedup.near_duplicates(documents, shingle=SIMHASH_WORDS, radius=SIMHASH_BITS)


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page."""
    return page_text.page_texts(_table(spark, sf_dir, "pages"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return licenses.license_statements(_table(spark, sf_dir, "documents"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(_table(spark, sf_dir, "documents"))


def token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return token_counts.count_tokens(_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones.

    A fifth of all ids, by checksum, is held out, so that the scores can be
    measured on labels that nothing was learned from.
    """
    documents, labels = (_table(spark, sf_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = text_quality.fit_quality(documents, labels.where(~held_out))
    good = (F.col("score") >= GOOD_FROM).cast("int")
    return text_quality.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", good.alias("predicted")
    )


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document."""
    return alignment.align_tokens(_table(spark, sf_dir, "documents"), digests=True)
