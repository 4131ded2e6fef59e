"""Listing search, products under several ids, offers and summaries against plain Python.

The listings are made up for the tests.
"""

from __future__ import annotations

import datetime
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from tests.edge import ts
from vitrine.operators import offers, recovery, search, summaries
from vitrine.operators.products import _name_key, _one_word_more, same_products
from vitrine.operators.spans import event_spans
from vitrine.plans import trends

CLEAN = "id string, brand string, colors string, dateAdded timestamp"
NAMED = CLEAN + ", name string"
WORDS = "soft leather ankle boot with low heel and side zip for winter days in black or tan".split()


def named(spark, rows):
    when = ts("2020-01-01 00:00:00")
    return spark.createDataFrame([(i, b, c, when, n) for i, b, c, n in rows], NAMED)


def words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text)]


def best_by_score(asked, listings, k=10):
    """The rows of ``search_listings``, with every listing scored for every text."""
    total = len(listings)
    mean = sum(map(len, listings.values())) / max(1, total)
    holding = Counter(w for held in listings.values() for w in set(held))
    for text in asked:
        scored = []
        for key, held in listings.items():
            shared = set(words(text)) & set(held)
            score = sum(
                math.log(1 + (total - holding[w] + 0.5) / (holding[w] + 0.5))
                * 2.2 * held.count(w) / (held.count(w) + 0.3 + 0.9 * len(held) / mean)
                for w in shared
            )
            if shared:
                scored.append((-round(score, 6), key))
        yield from ((text, pos, key, -score) for pos, (score, key) in enumerate(sorted(scored)[:k], 1))


def test_search_equals_scoring_every_listing(spark):
    rng = random.Random(6)
    # "boot" stands in nearly every name, so the best ones for it alone matter too.
    texts = {f"i{k:03}": " ".join(["boot"] * (k % 9 > 0) + rng.choices(WORDS, k=rng.randrange(6))) for k in range(400)}
    texts["long"] = "boot " * 3000
    asked = ["Boot", "boot BLACK", "tan zip boot", "low heel boot and zip", "unknown", "", "?!", "Zip-Boot zip", "Été boot"]
    listings = search.listing_words(named(spark, [(i, "B", "", t) for i, t in texts.items()])).checkpoint()
    got = search.search_listings(spark.createDataFrame([(a,) for a in asked], "color string"), listings)
    expected = list(best_by_score(asked, {i: words(t) for i, t in texts.items()}))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_search_in_an_empty_catalogue(spark):
    asked = spark.createDataFrame([("Boot",)], "color string")
    assert search.search_listings(asked, search.listing_words(named(spark, []))).collect() == []


def test_latest_name_of_every_listing(spark):
    raw = spark.createDataFrame(
        [("a", "Old", ts("2020-01-01 00:00:00")), ("a", "New B", ts("2020-01-02 00:00:00")),
         ("a", "New A", ts("2020-01-02 00:00:00")), ("a", None, ts("2020-01-03 00:00:00")), ("b", None, ts("2020-01-01 00:00:00"))],
        "id string, name string, ingestedAt timestamp",
    )
    assert spark_rows(search.latest_names(raw)) == [("a", "New A")]


def products_by_pairs(rows):
    """The rows of ``same_products``, with every two listings compared."""
    held = [(i, b.strip(" ").lower(), Counter(words(n))) for i, b, _, n in rows]
    product = {i: i for i, _, _ in held}
    for _ in held:  # often enough for the smallest id to reach every match
        changed = False
        for i, b, x in held:
            for j, d, y in held:
                if i < j and b == d and x and y and 10 * sum((x & y).values()) >= 9 * sum((x | y).values()):
                    low = min(product[i], product[j])
                    changed |= product[i] != low or product[j] != low
                    product[i] = product[j] = low
        if not changed:
            break
    sizes = Counter(product.values())
    return sorted((i, p, sizes[p]) for i, p in product.items() if sizes[p] > 1)


def test_products_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    rows = []
    for k in range(12):
        name = rng.choices(WORDS, k=rng.choice([3, 9, 10, 11, 20]))
        for n in range(12):
            name = list(name)
            if n % 2:
                name[rng.randrange(len(name))] = rng.choice(WORDS + ["rare"])  # a chain of small changes
            if n % 5 == 4:
                name.append("extra")
            rng.shuffle(name)
            brand = rng.choice(["Acme", " ACME ", "acme"] if k % 3 else ["Bolt", "Acme"])
            rows.append((f"i{k:02}{n:02}", brand, "Red", " ".join(w.title() if n % 3 else w for w in name)))
    rows += [(f"e{n}", "Acme", "Red", "") for n in range(3)] + [(f"p{n}", "Acme", "Red", "?!") for n in range(3)]
    rows += [(f"s{n:03}", "Mega", "Red", "one shoe many sellers") for n in range(150)]
    expected = products_by_pairs(rows)
    assert 150 < len(expected) < len(rows)
    assert spark_rows(same_products(named(spark, rows).repartition(5))) == expected
    assert same_products(named(spark, [])).collect() == []


def test_products_of_every_name_length(spark):
    """Names of 7 to 39 made-up words, each with up to four words added."""
    rows = []
    for size in range(7, 40):
        stem = [f"w{n}" for n in range(size - 1)] + [f"only{size}"]
        rows += [(f"{size}-{more}", f"brand{size}", "Red", " ".join(stem + ["more"] * more)) for more in range(5)]
    assert spark_rows(same_products(named(spark, rows))) == products_by_pairs(rows)


def test_names_that_share_most_words_meet_only_if_they_match(spark):
    """Made-up names of one pattern, which differ in one word each, and one with a word more."""
    stem = [f"w{n}" for n in range(9)]
    names = [sorted([*stem, f"x{n}"]) for n in range(50)] + [sorted([*stem, "x7", "y"])]
    groups = spark.createDataFrame([(f"i{n}", "acme", w) for n, w in enumerate(names)], "first string, brand string, words array<string>")
    pairs = _one_word_more(groups.withColumn("key", _name_key(F.col("brand"), F.col("words"))))
    assert [tuple(r) for r in pairs.collect()] == [("i7", "i50")]


@pytest.mark.parametrize("gap", [0, 9, 600])
def test_spans_equal_a_walk_in_time_order(spark, gap):
    rng = random.Random(gap)
    start = ts("1969-12-31 23:00:00")  # instants before 1970 have negative numbers
    rows = [(rng.choice(["a", None, "hot", "hot"]), start + datetime.timedelta(seconds=rng.randrange(40_000))) for _ in range(900)]
    rows += rows[:50] + [("a", None)]
    expected = []
    times = defaultdict(list)
    for key, at in rows:
        times[key] += [at] if at else []
    for key, held in times.items():
        for at in sorted(held):
            if expected and expected[-1][0] == key and (at - expected[-1][2]).total_seconds() <= gap:
                expected[-1][2:] = [at, expected[-1][3] + 1]
            else:
                expected.append([key, at, at, 1])
    got = event_spans(spark.createDataFrame(rows, "key string, at timestamp"), ["key"], "at", gap * 1_000_000)
    as_rows = spark.createDataFrame([tuple(r) for r in expected], got.schema)
    assert spark_rows(got) == spark_rows(as_rows)


def offer(merchant, low, high, seen, currency="EUR"):
    return ("x", currency, merchant, low, high, seen)


OFFERS = "id string, currency string, merchant string, priceMin double, priceMax double, dateSeen string"


def test_conflicts_and_availability(spark):
    raw = spark.createDataFrame([
        offer("A", 10.0, 12.0, "2020-03-01T00:00:00Z, 2020-01-01T00:00:00Z"),
        offer("A", 10.0, 12.0, "2020-03-01T00:00:00Z, 2020-01-01T00:00:00Z"),  # repeated
        offer("B", 20.0, 25.0, "2020-03-01T00:00:00Z,n/a,,2020-02-30T00:00:00Z"),  # one shared instant
        offer("A", 13.0, 13.0, "2020-01-15T00:00:00Z,2020-02-20T10:00:00Z"),  # the same merchant
        offer("C", 12.0, 99.0, "2020-01-01T00:00:00Z"),  # not dearer than 12
        offer("D", 50.0, 60.0, "2020-03-01T00:00:01Z"),  # a second late
        offer("E", 50.0, 60.0, "2020-01-20T00:00:00Z", "USD"),
        offer("F", float("nan"), float("nan"), "2020-01-20T00:00:00Z"),
        offer(None, 50.0, 60.0, "2020-01-20T00:00:00Z"),
        offer("G", 60.0, 50.0, "2020-01-20T00:00:00Z"),
        offer("H", 60.0, 70.0, None),
        offer("I", 60.0, 70.0, "2020-01-20 00:00:00"),
    ], OFFERS)
    day = {k: ts(f"2020-{k} 00:00:00") for k in ("01-01", "01-15", "03-01")}
    expected = spark.createDataFrame([
        ("x", "EUR", "A", 12.0, "B", 20.0, day["03-01"], day["03-01"]),
        ("x", "EUR", "A", 12.0, "A", 13.0, day["01-15"], ts("2020-02-20 10:00:00")),
    ], offers.price_conflicts(raw).schema)
    assert spark_rows(offers.price_conflicts(raw)) == spark_rows(expected)
    spans = offers.listing_availability(raw)
    assert [r[3] for r in spark_rows(spans)] == [3, 3]
    assert offers.price_conflicts(raw.limit(0)).collect() == offers.listing_availability(raw.limit(0)).collect() == []


def test_summaries_of_an_empty_catalogue(spark):
    clean = spark.createDataFrame([], CLEAN)
    raw = spark.createDataFrame([], "id string, merchant string, isSale boolean, currency string, priceMin double")
    assert summaries.catalogue_summary(clean, raw).collect() == []
    assert summaries.colour_companions(clean).collect() == []
    assert summaries.price_quartiles(summaries.monthly_prices(clean, raw)).collect() == []


def test_companions_of_odd_colour_texts(spark):
    clean = spark.createDataFrame(
        [(str(n), "B", c, ts("2020-01-01 00:00:00")) for n, c in enumerate(["Red,Blue,Red", "Blue,,Red", "Tan", "Tan,Red", "", ","])],
        CLEAN,
    )
    assert spark_rows(summaries.colour_companions(clean)) == [("Blue", "Red", 2, 3, 2, 2.0)]


def test_quartiles_are_within_their_error(spark):
    rows = trends.price_quantiles(spark, data_dir("sf0.1")).collect()
    raw = spark.read.parquet(data_dir("sf0.1") + "/catalog_rows.parquet")
    prices = defaultdict(list)
    listed = {r["id"]: r for r in trends.clean_of(spark, data_dir("sf0.1")).collect()}
    for r in raw.where("currency is not null and priceMin is not null and not isnan(priceMin)").distinct().collect():
        if r["id"] in listed:
            item = listed[r["id"]]
            month = item["dateAdded"].astimezone(datetime.timezone.utc).date().replace(day=1)
            prices[item["brand"], r["currency"], "month", month].append(r["priceMin"])
            prices[item["brand"], r["currency"], "year", month.replace(month=1)].append(r["priceMin"])
    assert len(rows) == len(prices)
    for r in rows:
        held = prices[r["brand"], r["currency"], r["period"], r["start"]]
        assert r["offers"] == len(held)
        error = 0.02 * len(held) + 1
        for share, value in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert value in held
            assert sum(p < value for p in held) <= share * len(held) + error
            assert sum(p <= value for p in held) >= share * len(held) - error


def test_unusual_days_need_items_and_a_quiet_time_before(spark):
    day = datetime.date(2020, 6, 1)
    counts = spark.createDataFrame(
        [(day, "a", 5), (day + datetime.timedelta(90), "a", 5), (day + datetime.timedelta(181), "a", 4),
         (day, "b", 100), (day + datetime.timedelta(1), "b", 11), (day + datetime.timedelta(90), "b", 13),
         (day + datetime.timedelta(91), "b", 5)],
        "day date, brand string, cnt bigint",
    )
    got = {(r["brand"], (r["day"] - day).days, r["cnt_before"]) for r in summaries.unusual_days(counts).collect()}
    assert got == {("a", 0, 0), ("a", 90, 5), ("b", 0, 0), ("b", 90, 111), ("b", 91, 24)}


def test_recovered_listings(spark):
    new, old = "2020-02-01 00:00:00", "2020-01-01 00:00:00"
    rows = [
        ("clean", new, "Acme", "Red", None), ("other", new, "Acme Sport", "Red", None), ("void", new, "", "Red", None),
        ("survivor", new, "Bolt", None, None), ("survivor", old, "Dune", "Blue", None),
        ("offer", new, None, "Tan", None), ("offer", old, "Dune", "Blue", None),
        ("title", new, None, "Tan", "Acme Sport shoe"), ("title2", new, None, "Tan", "Acme Sporty shoe"),
        ("whole", new, None, "Tan", "Acme Sport"), ("unknown", new, None, "Tan", "Acmes shoe"),
        ("long", new, None, "Tan", "Acme Sportive" * 500), ("dateless", None, "Bolt", "Tan", None),
        ("nocolor", new, None, None, "Acme shoe"), ("nocolor", old, "Bolt", None, None),
    ]
    raw = spark.createDataFrame(
        [(i, ts(d), b, c, n, ts(new)) for i, d, b, c, n in rows * 2],
        "id string, dateAdded timestamp, brand string, colors string, name string, ingestedAt timestamp",
    )
    got = {r["id"]: (r["brand"], r["colors"], r["brand_source"]) for r in recovery.recovered_listings(raw).collect()}
    assert got == {
        "survivor": ("Bolt", "Blue", "survivor"), "offer": ("Dune", "Tan", "offer"),
        "title": ("Acme Sport", "Tan", "title"), "title2": ("Acme", "Tan", "title"),
        "whole": ("Acme Sport", "Tan", "title"), "long": ("Acme", "Tan", "title"),
    }
    assert recovery.recovered_listings(raw.limit(0)).collect() == []
