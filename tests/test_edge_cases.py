"""Cleaning, day, count and colour semantics on the hand-built catalogue."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.edge import edge_catalog
from vitrine.functions import parse_day_text
from vitrine.operators import counts as C
from vitrine.operators import latest as L
from vitrine.operators import tags as G
from vitrine.operators.clean import catalog_rejects, clean_catalog, survivors


def ids(df, col="id"):
    return [r[col] for r in df.collect()]


def test_clean_keeps_survivors_only(spark):
    clean = clean_catalog(edge_catalog(spark))
    assert sorted(ids(clean)) == ["a1", "a2", "a3", "a4", "a6", "a7"]
    a1 = clean.where("id = 'a1'").first()
    assert a1["colors"] == "Blue,Red"


def test_survivor_with_null_hides_complete_copy(spark):
    kept = survivors(edge_catalog(spark).select("id", "brand", "colors", "dateAdded"))
    a5 = kept.where("id = 'a5'").first()
    assert a5["brand"] is None


def test_latest_ties_and_winner(spark):
    clean = clean_catalog(edge_catalog(spark))
    assert sorted(ids(L.latest_ties(clean))) == ["a2", "a3", "a6", "a7"]
    latest = L.number_days_newest_first(L.latest_per_day(clean)).orderBy("pos")
    assert ids(latest) == ["a7", "a6", "a2"]


def test_brand_list_json_order(spark):
    clean = clean_catalog(edge_catalog(spark))
    lists = C.brand_list_json(C.daily_brand_lists(C.daily_brand_counts(clean)))
    row = lists.where("day = DATE'2020-01-01'").first()
    assert json.loads(row["brand_counts"]) == [["Acme", 2], ["Bolt", 1]]


def test_custom_summary_equals_builtin_list(spark):
    clean = clean_catalog(edge_catalog(spark))
    counts = C.daily_brand_counts(clean)
    builtin = {r["day"]: json.loads(r["brand_counts"]) for r in C.brand_list_json(C.daily_brand_lists(counts)).collect()}
    custom = {r["day"]: json.loads(r["brand_counts"]) for r in C.summarize_days(counts.repartition(3)).collect()}
    assert builtin == custom


def test_items_by_color_repeats_fill_slots(spark):
    clean = clean_catalog(edge_catalog(spark))
    assert ids(G.items_for_tag(clean, "Blue").orderBy("pos")) == ["a2", "a2", "a1"]
    assert G.items_for_tag(clean, "").count() == 0
    assert G.items_for_tag(clean, None).count() == 0
    folded = ids(G.items_for_tag(clean, "blue", ignore_case=True).orderBy("pos"))
    assert folded == ["a4", "a2", "a2", "a1"]


def test_filters(spark):
    clean = clean_catalog(edge_catalog(spark))
    assert sorted(ids(G.filter_contains(clean, "Blue"))) == ["a1", "a2", "a3", "a6", "a7"]
    assert sorted(ids(G.filter_not_before_space(clean, "Blue"))) == ["a1", "a2", "a3", "a6"]
    assert sorted(ids(G.filter_exact(clean, "Blue"))) == ["a1", "a2", "a2"]
    assert sorted(ids(G.filter_exact_distinct(clean, "Blue"))) == ["a1", "a2"]
    # A value that looks like SQL is only ever a literal.
    assert G.filter_exact(clean, 'Blue" OR "1"="1').count() == 0


def test_regex_filter_takes_pattern_characters_literally(spark):
    # Made-up listings whose colours hold regular-expression characters.
    rows = [("r1", "x", "a+b", "2020-01-01 00:00:00"), ("r2", "x", "aab", "2020-01-01 00:00:00"),
            ("r3", "x", "Q\\E.*", "2020-01-01 00:00:00"), ("r4", "x", "(Blue) Suede", "2020-01-01 00:00:00")]
    clean = clean_catalog(edge_catalog(spark, rows))
    assert ids(G.filter_not_before_space(clean, "a+b")) == ["r1"]
    assert ids(G.filter_not_before_space(clean, "\\E.*")) == ["r3"]
    assert ids(G.filter_not_before_space(clean, "(Blue)")) == []
    assert ids(G.filter_not_before_space(clean, "(Blue) ")) == ["r4"]


def test_tokens_keep_spaces_case_and_empties(spark):
    clean = clean_catalog(edge_catalog(spark))
    toks = {(r["id"], r["pos"], r["color"]) for r in G.color_tokens(clean).collect()}
    assert ("a6", 1, "") in toks and ("a3", 1, " Blue") in toks
    distinct = set(ids(G.distinct_colors(clean), "color"))
    assert {"Blue", "BLUE", " Blue", ""} <= distinct
    keys = {r["color"]: r["color_key"] for r in G.color_keys(clean).collect()}
    assert keys["BLUE"] == keys["Blue"] == "color:blue"
    assert "" not in keys


def test_top_all_trimmed_and_folded(spark):
    clean = clean_catalog(edge_catalog(spark))
    trimmed = G.top_items_all_tags(clean, normalize=G.trim_tag).where("color = 'Blue'").orderBy("pos")
    assert ids(trimmed) == ["a2", "a2", "a3", "a1"]
    folded = G.top_items_all_tags(clean, normalize=G.fold_tag).where("color = 'blue'").orderBy("pos")
    assert ids(folded) == ["a4", "a2", "a2", "a1"]
    once = G.top_items_all_tags(clean, distinct_per_row=True).where("color = 'Blue'").orderBy("pos")
    assert ids(once) == ["a2", "a1"]


def test_packed_and_unpacked_with_separators(spark):
    # Made-up listings whose brands hold the packing separators.
    rows = [("p1", "A:B", "Red", "2020-01-01 01:00:00"), ("p2", "X|Y", "Red", "2020-01-01 02:00:00"),
            ("p3", "Plain", "Red", "2020-01-01 03:00:00"), ("p4", "Plain", "Red", "2020-01-01 04:00:00")]
    clean = clean_catalog(edge_catalog(spark, rows))
    lists = C.daily_brand_lists(C.daily_brand_counts(clean))
    packed = C.packed_brand_counts(lists).first()["packed"]
    assert packed == "Plain:2|A:B:1|X|Y:1"
    unpacked = sorted((r["brand"], r["cnt"]) for r in C.unpack_brand_counts(C.packed_brand_counts(lists)).collect())
    assert unpacked == [("A", None), ("Plain", 2), ("X", None), ("Y", 1)]
    mapping = C.brand_count_map(lists).first()["brand_map"]
    assert mapping == {"Plain": 2, "A:B": 1, "X|Y": 1}


def test_day_text_validation(spark):
    # Made-up request arguments in the malformed shapes logs contain.
    texts = ["2016-05-31", "2016-5-31", " 2016-05-31", "2016-05-31 ", "2017-02-30", "", None,
             "09/04/2017", "20170409", "2017-04-09T00:00:00", "yesterday"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_day_text("t").alias("d"))
    parsed = {r["t"]: r["d"] for r in df.collect()}
    assert str(parsed["2016-05-31"]) == "2016-05-31"
    assert all(v is None for k, v in parsed.items() if k != "2016-05-31")


def test_rejects_account_for_every_raw_row(spark):
    raw = edge_catalog(spark)
    rejected = catalog_rejects(raw)
    reasons = sorted((r["id"], r["reason"]) for r in rejected.collect())
    assert reasons == [("a1", "duplicate"), ("a1", "duplicate"), ("a5", "duplicate"), ("a5", "incomplete"),
                       ("a8", "incomplete"), ("a9", "incomplete")]
    clean = clean_catalog(raw)
    cols = ["id", "brand", "colors", "dateAdded"]
    back = rejected.select(*cols).unionByName(clean.select(*cols))
    assert back.exceptAll(raw.select(*cols)).count() == 0
    assert raw.select(*cols).exceptAll(back).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    raw = edge_catalog(spark)
    one = clean_catalog(raw.coalesce(1))
    many = clean_catalog(raw.repartition(7, F.rand(seed=3)))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_misses_give_empty_typed_answers(spark):
    from vitrine.operators import lookup as Q

    clean = clean_catalog(edge_catalog(spark))
    latest = L.latest_per_day(clean)
    counts = C.daily_brand_counts(clean)
    lists = C.daily_brand_lists(counts)
    for text in ("1999-01-01", "2020-1-01", " 2020-01-01", "", None, "2020-02-30"):
        assert Q.recent_item(latest, text).count() == 0
        assert Q.brand_rows_for_day(counts, text).count() == 0
        assert Q.brand_rows_from_list(lists, text).count() == 0
    assert Q.recent_item(latest, "2020-01-01").columns == ["id", "brand", "colors"]
    # Made-up colour requests: unknown, empty, and holding a quote or comma.
    for color in ("Mauve", "", 'Blue"', "Blue,Red", None):
        assert G.items_for_tag(clean, color).count() == 0
    assert G.items_for_tag(clean, "Mauve").columns == ["pos", "id", "brand", "colors", "dateAdded"]
    ranked = Q.brand_rows_from_list(lists, "2020-01-01").orderBy("pos").collect()
    assert [(r["pos"], r["brand"], r["cnt"]) for r in ranked] == [(1, "Acme", 2), (2, "Bolt", 1)]
