"""Catalogue jobs: projection, deduplication, cleaning, day keys, JSON items,
rejected rows and the day-partitioned clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.clean import (
    catalog_rejects as rejects_of,
    clean_catalog,
    drop_incomplete,
    project_service_columns,
    survivors,
)
from vitrine.operators.latest import with_day
from vitrine.session import use_utc
from vitrine.sources.json_items import items_from_json, items_to_json
from vitrine.sources.store import ResultStore
from vitrine.sources.tables import read_or_empty, read_table

CATALOG = "catalog_rows"

# DuckDB: the clean catalogue, shared by the reference SQL of every job.
CLEAN_CATALOG_CTES = """
WITH projected AS (SELECT id, brand, colors, dateAdded FROM catalog_rows),
survivors AS (
  SELECT * FROM projected
  QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY dateAdded DESC NULLS LAST, brand ASC NULLS LAST, colors ASC NULLS LAST) = 1),
clean AS (
  SELECT * FROM survivors
  WHERE id IS NOT NULL AND brand IS NOT NULL AND colors IS NOT NULL AND dateAdded IS NOT NULL),
dated AS (SELECT *, CAST(timezone('UTC', dateAdded) AS DATE) AS day FROM clean)
"""

PROJECT_COLUMNS_SQL = "SELECT id, brand, colors, dateAdded FROM catalog_rows"
DEDUP_BY_ID_SQL = CLEAN_CATALOG_CTES + "SELECT * FROM survivors"
DROP_NULL_ROWS_SQL = (
    "SELECT id, brand, colors, dateAdded FROM catalog_rows "
    "WHERE id IS NOT NULL AND brand IS NOT NULL AND colors IS NOT NULL AND dateAdded IS NOT NULL"
)
CLEAN_PRODUCTS_SQL = CLEAN_CATALOG_CTES + "SELECT * FROM clean"
DAY_KEY_SQL = CLEAN_CATALOG_CTES + "SELECT id, day FROM dated"
ITEMS_JSON_PARSED_SQL = CLEAN_PRODUCTS_SQL
CLEAN_PRODUCTS_BY_DAY_SQL = CLEAN_CATALOG_CTES + "SELECT day, id, brand, colors, dateAdded FROM dated"
CATALOG_REJECTS_SQL = """
WITH projected AS (SELECT id, brand, colors, dateAdded FROM catalog_rows),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id
    ORDER BY dateAdded DESC NULLS LAST, brand ASC NULLS LAST, colors ASC NULLS LAST) AS rn
  FROM projected)
SELECT id, brand, colors, dateAdded,
  CASE WHEN rn > 1 THEN 'duplicate' ELSE 'incomplete' END AS reason
FROM numbered
WHERE rn > 1 OR id IS NULL OR brand IS NULL OR colors IS NULL OR dateAdded IS NULL
"""


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, CATALOG)


def clean_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalogue of a data folder."""
    return clean_catalog(catalog(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four service columns of every raw row, repeats and nulls kept."""
    return project_service_columns(catalog(spark, data_dir))


def dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One survivor row per id, before any null filtering."""
    return survivors(project_service_columns(catalog(spark, data_dir)))


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows complete in the four service columns, repeats kept."""
    return drop_incomplete(project_service_columns(catalog(spark, data_dir)))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalogue: one complete survivor row per id."""
    return clean_of(spark, data_dir)


def day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, day``: the UTC calendar day of each clean item."""
    return with_day(clean_of(spark, data_dir)).select("id", "day")


def items_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean item as the JSON object the service returns."""
    return items_to_json(clean_of(spark, data_dir))


def items_json_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON items parsed back: equal to the clean catalogue."""
    return items_from_json(items_json(spark, data_dir))


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by cleaning, with reason, written to a quarantine table
    and read back."""
    store = ResultStore.create(spark, "quarantine")
    store.publish("catalog_rejects", rejects_of(catalog(spark, data_dir)))
    return store.read("catalog_rejects")


def clean_products_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalogue stored divided by UTC day and read back whole.

    A query on one day then lists and reads only that day's folder
    (``PartitionFilters`` in the plan).
    """
    store = ResultStore.create(spark, "clean_by_day")
    dated = with_day(clean_of(spark, data_dir)).select("day", "id", "brand", "colors", "dateAdded")
    store.publish("clean", dated, key="id", partition_by="day")
    return read_clean_by_day(store).select("day", "id", "brand", "colors", "dateAdded")


def read_clean_by_day(store: ResultStore, day=None) -> DataFrame:
    """Read the day-divided clean table, or with ``day`` (a date) one day of it.

    A one-day read names that day's folder (with ``basePath`` so ``day``
    stays a column), so only that folder is listed and read; a day with no
    rows gives an empty table.
    """
    schema = "id string, brand string, colors string, dateAdded timestamp, day date"
    if day is None:
        return store.read("clean", schema=schema)
    base = store.current_path("clean")
    return read_or_empty(store.spark, f"{base}/day={day.isoformat()}", schema, base_path=base)
