"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.plans import catalog as PC
from vitrine.plans import colors as PK
from vitrine.plans import days as PD


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_service_columns(spark):
    text = plan(PC.clean_products(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:string,dateAdded:timestamp,brand:string,colors:string>" in text


def test_dedup_aggregates_map_side(spark):
    text = plan(PC.dedup_by_id(spark, data_dir("sf0.001")))
    assert "partial_min" in text


def test_top_per_colour_limits_before_shuffle(spark):
    text = plan(PK.top_items_all_colors(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_substring_top_per_colour_limits_before_shuffle(spark):
    # With the row side too large to broadcast, as at scale, entries reach
    # the per-colour window through an exchange, and the limit runs before it.
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = PK.top_items_all_colors_contains(spark, data_dir("sf0.001"))
        df.collect()
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "row_number(), 10, Partial" in text


def test_single_colour_uses_take_ordered(spark):
    text = plan(PK.items_by_color(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_no_cross_or_nested_loop_joins(spark):
    d = data_dir("sf0.001")
    for df in (PK.top_items_all_colors_contains(spark, d), PK.top_items_all_colors_regex(spark, d),
               PD.daily_latest_ties(spark, d), PD.recent_item_requests(spark, d)):
        text = plan(df)
        assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_python_only_in_the_custom_summary(spark):
    d = data_dir("sf0.001")
    for df in (PD.daily_brand_list(spark, d), PK.top_items_all_colors(spark, d), PC.items_json(spark, d)):
        text = plan(df)
        assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text
    assert "FlatMapGroupsInPandas" in plan(PD.daily_brand_list_custom(spark, d))


def test_day_filter_prunes_partitions(spark):
    from vitrine.plans.catalog import read_clean_by_day
    from vitrine.sources.store import ResultStore
    import datetime

    store = ResultStore.create(spark, "test-by-day")
    dated = PC.clean_products_by_day(spark, data_dir("sf0.001"))
    store.publish("clean", dated, partition_by="day")
    day = dated.groupBy("day").count().orderBy("count", "day", ascending=[False, True]).first()["day"]
    whole = read_clean_by_day(store).where(F.col("day") == F.lit(day))
    text = whole._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in text
    one = read_clean_by_day(store, day)
    assert one.inputFiles() and all(f"day={day.isoformat()}" in f for f in one.inputFiles())
    assert sorted(one.collect()) == sorted(whole.collect())
    assert one.count() == dated.where(F.col("day") == F.lit(day)).count() > 0
    assert read_clean_by_day(store, datetime.date(1999, 1, 1)).count() == 0
