"""Catalogue history and what follows from it, against plain Python over small tables."""

from __future__ import annotations

import datetime
import json
import random
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.edge import ts
from vitrine.operators.history import _blocks_within, catalog_history, newest_at
from vitrine.plans import history

# Made-up listings: id, brand, colors, dateAdded, ingestedAt.
ROWS = [
    ("a1", "Acme", "Blue", "2020-01-01 10:00:00", "2020-01-02 00:00:00"),
    ("a1", "Acme", "Blue", "2020-01-01 10:00:00", "2020-01-03 00:00:00"),  # a repeat starts no span
    ("a1", "Acme", "Blue", "2020-01-01 09:00:00", "2020-01-03 01:00:00"),  # nor does an older version
    ("a1", None, "Blue", "2020-01-05 10:00:00", "2020-01-06 00:00:00"),    # leaves the catalogue
    ("a1", "Acme", "Red,Red", "2020-01-07 10:00:00", "2020-01-08 00:00:00"),  # and returns
    ("a2", "Bolt", "Blue,,Red", "2020-01-01 10:00:00", "2020-01-04 00:00:00"),
    ("a2", "Bolt", "Blue", "2020-01-01 10:00:00", "2020-01-04 00:00:00"),  # arrives together, wins
    ("a3", "Acme", "Blue", None, "2020-01-04 00:00:00"),
]
SCHEMA = "id string, brand string, colors string, dateAdded timestamp, ingestedAt timestamp"


def catalog_of(spark, rows=ROWS):
    return spark.createDataFrame([(i, b, c, ts(d), ts(at)) for i, b, c, d, at in rows], SCHEMA)


def test_spans_of_each_listing(spark):
    spans = catalog_history(catalog_of(spark)).select(
        "id", "brand", "colors", F.date_format("valid_from", "dd HH").alias("f"), F.date_format("valid_to", "dd HH")
    )
    assert sorted(map(tuple, spans.collect())) == [
        ("a1", "Acme", "Blue", "02 00", "06 00"),
        ("a1", "Acme", "Red,Red", "08 00", None),
        ("a2", "Bolt", "Blue", "04 00", None),
    ]


def test_empty_catalogue_has_no_history(spark):
    assert catalog_history(catalog_of(spark, [])).isEmpty()


def clean_at(rows, at):
    """The clean catalogue over the rows that had arrived at ``at``."""
    best = {}
    for r in rows:
        if at is None or r["ingestedAt"] <= at:
            added = r["dateAdded"]
            order = (
                added is None, -added.timestamp() if added else 0,
                r["brand"] is None, r["brand"] or "", r["colors"] is None, r["colors"] or "",
            )
            if r["id"] not in best or order < best[r["id"]][0]:
                best[r["id"]] = (order, r)
    return [r for _, r in best.values() if None not in (r["id"], r["brand"], r["colors"], r["dateAdded"])]


def answer(clean, route, arg):
    """The answer to one request, by going through the whole catalogue."""
    newest = sorted(clean, key=lambda r: (-r["dateAdded"].timestamp(), r["id"]))
    if route == "getItemsbyColor":
        hits = [r for r in newest for color in r["colors"].split(",") if arg and color == arg]
        return [[r["id"], r["brand"], r["colors"].split(",")] for r in hits[:10]]
    of_day = [r for r in newest if r["dateAdded"].strftime("%Y-%m-%d") == arg]
    if route == "getRecentItem":
        return {k: of_day[0][k] if k != "colors" else of_day[0][k].split(",") for k in ("id", "brand", "colors")} \
            if of_day else {}
    counts = Counter(r["brand"] for r in of_day)
    return [[b, n] for b, n in sorted(counts.items(), key=lambda x: (-x[1], x[0]))] or None


def parsed(text):
    value = None if text is None else json.loads(text)
    if isinstance(value, list) and value and isinstance(value[0], dict):
        return [[x["id"], x["brand"], x["colors"]] for x in value]
    return value


def test_outdated_answers_equal_answers_over_the_rows_of_the_time(spark):
    """Requests made up at the middle of the arrivals, so that many answers change."""
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/catalog_rows.parquet").select(
        "id", "brand", "colors", "dateAdded", "ingestedAt"
    )
    rows = [r.asDict() for r in raw.collect()]
    arrivals = sorted(r["ingestedAt"] for r in rows)
    args = {
        "getRecentItem": sorted({r["dateAdded"].strftime("%Y-%m-%d") for r in rows if r["dateAdded"]})[::9] + ["2016-5-1"],
        "getBrandsCount": sorted({r["dateAdded"].strftime("%Y-%m-%d") for r in rows if r["dateAdded"]})[::7] + [None],
        "getItemsbyColor": ["Black", "Blue", "Red", " Blue", "", None, "no such colour"],
        "health": [None],
    }
    asked = [(route, arg, arrivals[len(arrivals) * part // 7]) for route in args for arg in args[route] for part in (3, 5, 6)]
    asked = [(n, *a) for n, a in enumerate(asked)]
    requests = spark.createDataFrame(asked, "request_id bigint, route string, arg string, requested_at timestamp")
    got = {
        r["request_id"]: (parsed(r["answer_then"]), parsed(r["answer_now"]))
        for r in history.changed_answers(catalog_history(raw), requests).collect()
    }
    states = {at: clean_at(rows, at) for at in {a[3] for a in asked} | {None}}
    expected = {}
    for number, route, arg, at in asked:
        if route != "health":
            then, now = answer(states[at], route, arg), answer(states[None], route, arg)
            if then != now:
                expected[number] = (then, now)
    assert len(expected) > 10
    assert got == expected


def test_blocks_make_up_each_span_with_two_of_a_length_at_most(spark):
    spans = [(a, b) for a in range(17) for b in range(a, 17)]
    blocks = spark.createDataFrame(spans, "a bigint, b bigint").select(
        "a", "b", _blocks_within(F.col("a"), F.col("b"), 4).alias("blocks")
    )
    for a, b, found in blocks.collect():
        covered = [n for x in found for n in range(x["nth"] << x["level"], (x["nth"] + 1) << x["level"])]
        assert sorted(covered) == list(range(a, b))
        assert max(Counter(x["level"] for x in found).values(), default=0) <= 2


def test_newest_entries_of_a_key_that_changes_all_the_time(spark):
    """Made-up entries that come and go between the questions."""
    rng = random.Random(5)
    start = ts("2020-01-01 00:00:00")

    def after(seconds):
        return start + datetime.timedelta(seconds=seconds)

    spans = [(rng.randrange(-300, 900), rng.choice([None, 1, 40, 700])) for _ in range(400)]
    rows = [
        (f"i{n}", "Acme", "Red", after(rng.randrange(200)), after(a), length and after(a + length), rng.choice("xxy"))
        for n, (a, length) in enumerate(spans)
    ]
    entries = spark.createDataFrame(
        rows, "id string, brand string, colors string, dateAdded timestamp, valid_from timestamp, valid_to timestamp, key string"
    )
    asked = [(key, after(n)) for key in "xyz" for n in range(0, 1000, 9)]
    since = int(start.timestamp()) * 1_000_000
    got = newest_at(entries, spark.createDataFrame(asked, "key string, at timestamp"), since, since + 1_700_000_000, 3)
    expected = {}
    for key, at in asked:
        held = [r for r in rows if r[6] == key and r[4] <= at and (r[5] is None or r[5] > at)]
        if held:
            expected[key, int(at.timestamp())] = [r[0] for r in sorted(held, key=lambda r: (-r[3].timestamp(), r[0]))[:3]]
    found = got.select("key", F.unix_seconds("at").alias("at"), "items.id").collect()
    assert {(r["key"], r["at"]): r["id"] for r in found} == expected
