"""Property tests: random small catalogues and texts against brute force.

All rows and texts here are generated for the tests.
"""

from __future__ import annotations

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.functions import parse_day_text, split_tags
from vitrine.operators import tags as G
from vitrine.operators.clean import clean_catalog, survivors

UTC = datetime.timezone.utc
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

tag_text = st.text(alphabet=list("Bblue ,.+\\(*"), max_size=14)


def maybe(s):
    return st.one_of(st.none(), s)


moment = st.integers(min_value=0, max_value=5).map(
    lambda h: datetime.datetime(2020, 1, 1, 22 + h // 3, (h % 3) * 20, tzinfo=UTC)
)
row = st.tuples(
    st.sampled_from(["a", "b", "c", "B", "a "]),
    maybe(st.sampled_from(["Acme", "acme", "Bolt", "", "Zed"])),
    maybe(st.sampled_from(["Blue", "Blue,Red", "Red, Blue", "Navy Blue,", "BLUE", "Blue Suede", ""])),
    maybe(moment),
)


def frame(spark, rows):
    return spark.createDataFrame(rows, "id string, brand string, colors string, dateAdded timestamp")


def brute_survivors(rows):
    best = {}
    for r in rows:
        key = (
            (0, -r[3].timestamp()) if r[3] else (1, 0),
            (r[1] is None, r[1] or ""),
            (r[2] is None, r[2] or ""),
        )
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    return {r for _, r in best.values()}


def as_set(df):
    return {(r["id"], r["brand"], r["colors"], r["dateAdded"].replace(tzinfo=UTC) if r["dateAdded"] else None)
            for r in df.collect()}


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25))
def test_survivors_and_clean_equal_brute_force(spark, rows):
    df = frame(spark, rows)
    want = brute_survivors(rows)
    assert as_set(survivors(df)) == want
    assert as_set(clean_catalog(df)) == {r for r in want if None not in r}


@SETTINGS
@given(st.lists(tag_text, min_size=1, max_size=30), tag_text.filter(bool))
def test_text_matching_equals_python(spark, texts, needle):
    rows = [(f"r{i}", "x", t, datetime.datetime(2020, 1, 1, tzinfo=UTC)) for i, t in enumerate(texts)]
    clean = frame(spark, rows)
    def ids(df):
        return sorted(r["id"] for r in df.collect())

    assert ids(G.filter_contains(clean, needle)) == sorted(i for i, _, t, _ in rows if needle in t)
    pattern = re.compile(re.escape(needle) + "(?! )")
    assert ids(G.filter_not_before_space(clean, needle)) == sorted(i for i, _, t, _ in rows if pattern.search(t))
    assert ids(G.filter_exact_distinct(clean, needle)) == sorted(i for i, _, t, _ in rows if needle in t.split(","))
    back = clean.select("colors", F.array_join(split_tags("colors"), ",").alias("back")).collect()
    assert all(r["colors"] == r["back"] for r in back)


def python_day(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return datetime.date.fromisoformat(text)
    except ValueError:
        return None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=list("0123456789- /T"), max_size=12),
                          st.dates().map(lambda d: d.isoformat())), min_size=1, max_size=40))
def test_day_texts_equal_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_day_text("t").alias("d"))
    for r in df.collect():
        assert r["d"] == python_day(r["t"]), r["t"]


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25), st.booleans())
def test_top_by_occurrence_equals_brute_force(spark, rows, before_space):
    clean = clean_catalog(frame(spark, rows))
    kept = clean.collect()
    vocab = {t for r in kept for t in r["colors"].split(",") if t}
    ordered = sorted(kept, key=lambda r: (-r["dateAdded"].timestamp(), r["id"]))
    want = set()
    for t in vocab:
        test = (lambda s: re.search(re.escape(t) + "(?! )", s)) if before_space else (lambda s: t in s)
        hits = [r["id"] for r in ordered if test(r["colors"])][:10]
        want |= {(t, i + 1, h) for i, h in enumerate(hits)}
    got = G.top_items_all_tags_by_occurrence(clean, 10, not_before_space=before_space)
    assert {(r["color"], r["pos"], r["id"]) for r in got.collect()} == want


request_colour = st.one_of(st.none(), st.sampled_from(["Blue", "Red", "", "Blue ", "BLUE", "Mauve", "Navy Blue"]))


delivery_row = st.tuples(row, st.integers(min_value=0, max_value=3))


@SETTINGS
@given(st.lists(delivery_row, min_size=1, max_size=25), st.lists(st.integers(min_value=1, max_value=3), max_size=3))
def test_refresh_equals_rebuild_for_any_split(spark, rows, steps):
    from vitrine.operators.refresh import CatalogRefresh
    from vitrine.session import new_run_dir

    data = [(*r, f"d{k}", datetime.datetime(2020, 2, 1 + k, tzinfo=UTC)) for r, k in rows]
    raw = spark.createDataFrame(
        data, "id string, brand string, colors string, dateAdded timestamp, feedFile string, ingestedAt timestamp"
    )
    refresh = CatalogRefresh(spark, new_run_dir(spark, "prop-refresh"))
    for n in steps:
        refresh.merge(raw, max_deliveries=n)
        refresh.compact()
    refresh.merge(raw)
    assert refresh.merge(raw) == 0
    got, want = refresh.catalog_after(), clean_catalog(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
