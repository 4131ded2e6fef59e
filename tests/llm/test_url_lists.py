"""Captures judged by lists against a loop over all entries."""

import datetime
import random

from vitrine.llm.url_lists import judge_captures

DAY = datetime.datetime(2020, 1, 1)
CAPTURES = "page_id long, url string, fetched_at timestamp, name string"
ENTRIES = "name string, action string, listed_at timestamp, host string"


def day(k):
    return DAY + datetime.timedelta(days=k)


def verdict(host, at, entries):
    """The last entry of the longest name that covers the host, unless it was removed."""
    names = [host.split(".", k)[-1] for k in range(host.count(".") + 1)] if host else []
    for name in names:
        past = [(when, action) for n, action, when in entries if n == name and when <= at]
        if past and max(past)[1] != "remove":
            when, action = max(past)
            return action == "block", name, when
    return False, None, None


def test_captures_equal_a_loop_over_entries(spark):
    rng = random.Random(8)
    names = ["org", "site.org", "a.site.org", "b.site.org", "other.net"]
    hosts = ["a.site.org", "b.site.org", "site.org", "x.a.site.org", "othersite.org", "other.net", "none.com"]
    entries = [(rng.choice(names), rng.choice(["block", "allow", "remove"]), day(rng.randrange(60))) for _ in range(40)]
    captures = [(k, rng.choice(hosts), day(rng.randrange(-3, 65))) for k in range(400)]
    captures += [(1000 + k, "a.site.org", day(30)) for k in range(200)]
    rows = [(k, f"http://user@{h.upper()}:80/p?x=//y", at, "x") for k, h, at in captures]
    table = spark.createDataFrame(rows, CAPTURES)
    listed = spark.createDataFrame([(f" {n.upper()} ", a, at, "x") for n, a, at in entries], ENTRIES)
    got = {r.page_id: (r.blocked, r.matched_name, r.listed_at) for r in judge_captures(table, listed).collect()}
    assert got == {k: verdict(h, at, entries) for k, h, at in captures}


def test_odd_rows(spark):
    rows = [
        (1, None, day(5), None), (2, "http://bad.org/", None, None), (3, "no address", day(5), None),
        (4, "//bad.org./x", day(5), None), (4, "//bad.org./x", day(5), None), (None, "https://bad.org", day(5), None),
        (5, "http://bad.org", day(2), None), (6, "http://" + "a." * 500 + "bad.org", day(3), None),
    ]
    captures = spark.createDataFrame(rows, CAPTURES)
    entries = spark.createDataFrame(
        [("bad.org", "block", day(3), None), (None, "block", day(1), None), ("bad.org", "odd", day(4), None),
         ("bad.org", "block", None, None)], ENTRIES)
    got = sorted((str(r.page_id), r.blocked) for r in judge_captures(captures, entries).collect())
    assert got == [("1", False), ("2", False), ("3", False), ("4", True), ("4", True), ("5", False), ("6", True), ("None", True)]
    assert judge_captures(captures.limit(0), entries).collect() == []
    assert judge_captures(captures, entries.limit(0)).where("blocked").count() == 0
