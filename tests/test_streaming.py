"""The streaming answers equal the batch answers, across batches and a restart."""

from __future__ import annotations

import datetime

from tests.edge import EDGE_ROWS, edge_catalog
from vitrine.operators.clean import clean_catalog, survivors
from vitrine.session import new_run_dir
from vitrine.streaming.catalog_stream import (
    DAILY_BRAND_COUNTS,
    DAILY_LATEST,
    TOP_ITEMS_BY_COLOR,
    AnswerStream,
    catalog_stream,
)

# Made-up later deliveries: a newer a2 moves it to another day, a newer a3
# with no colours hides a3, an old row of a new id arrives very late.
LATER = [
    ("a2", "Bolt", "Green", "2020-01-04 12:00:00"),
    ("a3", "Acme", None, "2020-01-05 00:00:00"),
    ("b1", "Zed", "Blue", "2019-06-01 00:00:00"),
]
ANSWERS = {"latest": DAILY_LATEST, "counts": DAILY_BRAND_COUNTS, "colors": TOP_ITEMS_BY_COLOR}


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_equals_batch_after_restart(spark):
    root = new_run_dir(spark, "test-stream")
    first, later = edge_catalog(spark), edge_catalog(spark, LATER)
    schema = first.schema
    first.coalesce(1).write.parquet(f"{root}/landing/d1")
    AnswerStream(spark, f"{root}/job", ANSWERS).run_available(catalog_stream(spark, f"{root}/landing/*", schema))
    later.coalesce(1).write.parquet(f"{root}/landing/d2")
    everything = first.unionByName(later)
    job = AnswerStream(spark, f"{root}/job", ANSWERS)
    job.run_available(catalog_stream(spark, f"{root}/landing/*", schema))
    for name, grouped in ANSWERS.items():
        assert same(job.read(name), grouped.answer(clean_catalog(everything))), name
    latest = {r["day"]: r["id"] for r in job.read("latest").collect()}
    assert latest[datetime.date(2020, 1, 4)] == "a2"
    assert "a3" not in latest.values()
    assert len(EDGE_ROWS) + len(LATER) == everything.count()


def test_a_batch_works_out_only_the_groups_it_changed(spark):
    # Made-up rows on three days; the second batch moves x from the first day to a new one.
    rows = [("x", "A", "Red", "2020-01-01 08:00:00"), ("y", "B", "Blue", "2020-01-02 08:00:00"),
            ("z", "C", "Red", "2020-01-03 08:00:00")]
    newer = [("x", "A", "Red", "2020-01-04 08:00:00"), ("y", "B", "Blue", "2020-01-01 08:00:00")]
    job = AnswerStream(spark, new_run_dir(spark, "test-stream"), ANSWERS, compact_every=2)
    first = edge_catalog(spark, rows).select("id", "brand", "colors", "dateAdded")
    second = first.union(edge_catalog(spark, newer).select(*first.columns))
    job._publish(survivors(first), 0)
    job._publish(survivors(second).where("id <> 'z'"), 1)
    written = spark.read.parquet(f"{job._folders()[-1]}/latest")
    assert {r["day"].day for r in written.collect()} == {1, 4}
    assert {r["day"].day: r["id"] for r in job.read("latest").collect()} == {2: "y", 3: "z", 4: "x"}

    job._publish(survivors(second).where("id <> 'z'"), 1)  # replayed: nothing changes, and folders are merged
    assert len(job._folders()) == 1
    for name, grouped in ANSWERS.items():
        assert same(job.read(name), grouped.answer(clean_catalog(second))), name
