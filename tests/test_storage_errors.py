"""Only a missing path is an empty table; any other failure is raised."""

import pytest
from vitrine.operators.tags import filter_exact, filter_exact_distinct
from vitrine.plans.quality import deliveries_report
from vitrine.sources.store import ResultStore

UNREACHABLE = "hdfs://no-such-host.invalid:1/store"


def test_writers_see_each_other(spark):
    first = ResultStore.create(spark, "shared")
    second = ResultStore(spark, first.root)
    first.publish("t", spark.range(1))
    second.publish("t", spark.range(2))
    assert first.read("t").count() == second.read("t").count() == 2


def test_no_colour_gives_no_rows(spark):
    clean = spark.createDataFrame([("a", "b", "Red,,Blue"), ("c", "b", "")], "id string, brand string, colors string")
    for colour in ("", None):
        for find in (filter_exact, filter_exact_distinct):
            assert find(clean.selectExpr("*", "timestamp '2020-01-01' as dateAdded"), colour).collect() == []


def test_one_surviving_row_per_id(spark):
    rows = [
        ("a", "x", "Red", 5, "f1"), ("a", "x", "Red", 5, "f1"), ("a", "x", "Red", 5, "f2"), ("a", "x", "Red", 3, "f2"),
        ("b", "x", "Red", 1, "f1"), ("b", "x", "Red", 9, "f3"), ("c", None, None, None, "f2"),
    ]
    raw = spark.createDataFrame(rows, "id string, brand string, colors string, day int, feedFile string").selectExpr(
        "*", "timestamp_seconds(day * 86400) as dateAdded", "timestamp_seconds(864000) as ingestedAt"
    )
    got = {r.delivery: (r.rows, r.late_rows, r.max_delay_days, r.surviving_rows) for r in deliveries_report(raw).collect()}
    assert got == {"f1": (3, 3, 9, 1), "f2": (3, 2, 7, 1), "f3": (1, 0, 1, 1)}
