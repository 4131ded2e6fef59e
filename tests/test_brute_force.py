"""Jobs without reference SQL, checked against brute force over collected rows."""

from __future__ import annotations

import json
import re

import pytest

from tests.conftest import data_dir
from tests.edge import edge_catalog
from vitrine.operators import tags as G
from vitrine.operators.clean import clean_catalog
from vitrine.plans import catalog as PC
from vitrine.plans import colors as PK
from vitrine.plans import days as PD


def clean_rows(spark, folder):
    if folder == "edge":
        return clean_catalog(edge_catalog(spark))
    return clean_catalog(spark.read.parquet(data_dir(folder) + "/catalog_rows.parquet"))


def brute_top(rows, k, matches):
    vocab = sorted({t for r in rows for t in r["colors"].split(",") if t})
    out = set()
    ordered = sorted(rows, key=lambda r: (-r["dateAdded"].timestamp(), r["id"]))
    for t in vocab:
        hits = [r for r in ordered if matches(t, r["colors"])][:k]
        out |= {(t, i + 1, r["id"]) for i, r in enumerate(hits)}
    return out


def not_before_space(t, s):
    return re.search(re.escape(t) + "(?! )", s) is not None


@pytest.mark.parametrize("folder", ["edge", "sf0.001", "odd"])
@pytest.mark.parametrize("mode", ["contains", "not_before_space"])
def test_top_by_occurrence_equals_brute_force(spark, folder, mode):
    clean = clean_rows(spark, folder)
    rows = clean.collect()
    match = (lambda t, s: t in s) if mode == "contains" else not_before_space
    got = G.top_items_all_tags_by_occurrence(clean, 10, not_before_space=(mode != "contains"))
    assert {(r["color"], r["pos"], r["id"]) for r in got.collect()} == brute_top(rows, 10, match)


def test_items_json_round_trip(spark):
    d = data_dir("odd")
    items = PC.items_json(spark, d).collect()
    clean = {r["id"]: r for r in PC.clean_products(spark, d).collect()}
    assert len(items) == len(clean)
    for it in items:
        obj = json.loads(it["item"])
        row = clean[obj["id"]]
        assert obj["brand"] == row["brand"] and obj["colors"] == row["colors"].split(",")
        assert obj["dateAdded"] == row["dateAdded"].strftime("%Y-%m-%dT%H:%M:%S.000Z")
    back = PC.items_json_parsed(spark, d)
    assert back.exceptAll(PC.clean_products(spark, d)).count() == 0


def test_brand_lists_and_maps_agree_with_counts(spark):
    d = data_dir("odd")
    counts = {}
    for r in PD.daily_brand_counts(spark, d).collect():
        counts.setdefault(r["day"], []).append([r["brand"], r["cnt"]])
    expected = {day: sorted(v, key=lambda p: (-p[1], p[0])) for day, v in counts.items()}
    lists = {r["day"]: json.loads(r["brand_counts"]) for r in PD.daily_brand_list(spark, d).collect()}
    assert lists == expected
    custom = {r["day"]: json.loads(r["brand_counts"]) for r in PD.daily_brand_list_custom(spark, d).collect()}
    assert custom == expected
    maps = {r["day"]: r["brand_map"] for r in PD.daily_brand_map(spark, d).collect()}
    assert maps == {day: dict(map(tuple, v)) for day, v in expected.items()}
    clean_days = {}
    for r in PD.clean_of(spark, d).collect():
        day = r["dateAdded"].date()
        clean_days[day] = clean_days.get(day, 0) + 1
    assert {day: sum(c for _, c in v) for day, v in expected.items()} == clean_days


def test_unpacked_equals_counts_when_brands_hold_no_separator(spark):
    d = data_dir("sf0.01")
    unpacked = PD.daily_brand_unpacked(spark, d)
    counts = PD.daily_brand_counts(spark, d)
    plain = counts.where(~counts.brand.contains(":") & ~counts.brand.contains("|"))
    bad_days = counts.where(counts.brand.contains(":") | counts.brand.contains("|")).select("day")
    assert plain.join(bad_days, "day", "left_anti").exceptAll(unpacked.join(bad_days, "day", "left_anti")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counts_within_five_percent(spark, folder):
    d = data_dir(folder)
    exact = {}
    for r in PD.daily_brand_counts(spark, d).collect():
        exact[r["day"]] = exact.get(r["day"], 0) + 1
    for r in PD.daily_distinct_brands_approx(spark, d).collect():
        assert abs(r["n_brands"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]
    items = {}
    for r in PK.color_tokens(spark, d).where("color != ''").select("color", "id").distinct().collect():
        items[r["color"]] = items.get(r["color"], 0) + 1
    got = {r["color"]: r["n_items"] for r in PK.color_item_counts_approx(spark, d).collect()}
    assert got.keys() == items.keys()
    assert all(abs(got[c] - n) <= 0.05 * n for c, n in items.items())


def test_top_all_restricted_to_one_colour_equals_colour_route(spark):
    d = data_dir("sf0.01")
    top = PK.top_items_all_colors(spark, d).where("color = 'Blue'").orderBy("pos")
    route = PK.items_by_color(spark, d).orderBy("pos")
    assert [(r["pos"], r["id"]) for r in top.collect()] == [(r["pos"], r["id"]) for r in route.collect()]


def test_reconciliation_all_ok(spark):
    d = data_dir("odd")
    rows = PD.daily_count_reconciliation(spark, d).collect()
    assert rows and all(r["ok"] for r in rows)


def test_json_answers_agree_with_row_answers(spark):
    d = data_dir("odd")
    latest = {r["day"]: r for r in PD.daily_latest_item(spark, d).collect()}
    for r in PD.recent_items_json(spark, d).collect():
        w = latest[r["day"]]
        assert json.loads(r["item"]) == {"id": w["id"], "brand": w["brand"], "colors": w["colors"].split(",")}
    assert len(latest) == PD.recent_items_json(spark, d).count()
    top = {}
    for r in PK.top_items_all_colors(spark, d).collect():
        top.setdefault(r["color"], []).append((r["pos"], r["id"], r["dateAdded"].strftime("%Y-%m-%dT%H:%M:%S.000Z")))
    clean = {r["id"]: r for r in PC.clean_products(spark, d).collect()}
    rendered = {r["color"]: json.loads(r["items"]) for r in PK.items_by_color_json(spark, d).collect()}
    assert rendered.keys() == top.keys()
    for color, entries in top.items():
        want = [{"id": i, "brand": clean[i]["brand"], "colors": clean[i]["colors"].split(","), "dateAdded": ts}
                for _, i, ts in sorted(entries)]
        assert rendered[color] == want


def test_brand_counts_batch_lookup_brute_force(spark):
    d = data_dir("odd")
    lists = {r["day"].isoformat(): json.loads(r["brand_counts"]) for r in PD.daily_brand_list(spark, d).collect()}
    requests = spark.read.parquet(d + "/api_requests.parquet").where("route = 'getBrandsCount'").collect()
    got = {r["request_id"]: r for r in PD.brand_counts_batch_lookup(spark, d).collect()}
    assert len(got) == len(requests)
    for req in requests:
        arg = req["arg"]
        valid = arg is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", arg) is not None
        if valid:
            try:
                import datetime

                datetime.date.fromisoformat(arg)
            except ValueError:
                valid = False
        r = got[req["request_id"]]
        assert (r["day"].isoformat() if r["day"] else None) == (arg if valid else None)
        assert r["found"] == (valid and arg in lists)
        assert (json.loads(r["brand_counts"]) if r["brand_counts"] else None) == (lists.get(arg) if valid else None)


def test_brand_pairs_json_round_trip(spark):
    from pyspark.sql import functions as F

    from vitrine.functions import decode_brand_pairs
    from vitrine.operators import counts as C

    d = data_dir("odd")
    lists = C.daily_brand_lists(C.daily_brand_counts(PD.clean_of(spark, d)))
    back = C.brand_list_json(lists).select("day", decode_brand_pairs("brand_counts").alias("brands"))
    assert back.exceptAll(lists).count() == 0 and lists.exceptAll(back).count() == 0
    assert back.where(F.exists("brands", lambda p: p["cnt"].isNull())).count() == 0
