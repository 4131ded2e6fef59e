"""Published tables, the colour store, incremental refresh and request answers."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.operators.clean import clean_catalog
from vitrine.operators.refresh import LOG_SCHEMA, CatalogRefresh, as_of
from vitrine.session import new_run_dir
from vitrine.sources.store import ResultStore
from vitrine.sources.tables import read_table

FOLDER = "sf0.001"


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_publish_replaces_whole_table(spark):
    store = ResultStore.create(spark, "test-store")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "day int, v string")
    second = spark.createDataFrame([(2, "c")], "day int, v string")
    p1 = store.publish("t", first, key="day")
    store.publish("t", second, key="day")
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(2, "c")]
    assert spark.read.parquet(p1).count() == 2
    assert store.versions("t").count() == 2


def test_incremental_refresh_equals_rebuild_after_every_prefix(spark):
    raw = spark.read.parquet(data_dir(FOLDER) + "/catalog_rows.parquet")
    refresh = CatalogRefresh(spark, new_run_dir(spark, "test-refresh"))
    assert refresh.merge(raw, max_deliveries=5) == 5
    assert refresh.compact() == 5
    total = raw.select("feedFile").distinct().count()
    assert refresh.merge(raw) == total - 5
    assert refresh.merge(raw) == 0
    assert same(refresh.catalog_after(), clean_catalog(raw))
    order = [r["delivery"] for r in refresh.log().orderBy("seq").collect()]
    for k in (1, 5, total // 2):
        seen = raw.where(F.col("feedFile").isin(order[:k]))
        assert same(refresh.catalog_after(k), clean_catalog(seen))
    assert refresh.compact() == total
    assert same(refresh.catalog_after(), clean_catalog(raw))
    history = refresh.history()
    for k in (1, 5, total // 2, total):
        seen = raw.where(F.col("feedFile").isin(order[:k]))
        assert same(as_of(history, k), clean_catalog(seen).select("id", "brand", "colors", "dateAdded"))


def test_refresh_opens_only_folders_newer_than_the_base(spark):
    raw = read_table(spark, data_dir(FOLDER), "catalog_rows")
    refresh = CatalogRefresh(spark, new_run_dir(spark, "test-refresh"))
    refresh.merge(raw, max_deliveries=5)
    refresh.compact()
    old = {row["path"] for row in refresh.log().collect()}
    refresh.merge(raw)
    opened = refresh.catalog_after().inputFiles()
    assert opened and not any(path in file for path in old for file in opened)


def test_refresh_stopped_between_data_and_log_merges_again(spark, monkeypatch):
    raw = read_table(spark, data_dir(FOLDER), "catalog_rows")
    refresh = CatalogRefresh(spark, new_run_dir(spark, "test-refresh"))
    with monkeypatch.context() as stop:
        stop.setattr(CatalogRefresh, "log_path", "unreachable://nowhere/log")
        stop.setattr(CatalogRefresh, "log", lambda self: spark.createDataFrame([], LOG_SCHEMA))
        with pytest.raises(Exception, match="unreachable"):
            refresh.merge(raw)
    assert refresh.catalog_after().isEmpty()
    refresh.merge(raw)
    assert same(refresh.catalog_after(), clean_catalog(raw))
