"""Colour suggestions, column profiles and the lasting store."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.edge import ts
from vitrine.__main__ import main
from vitrine.operators.profile import column_profile
from vitrine.plans import reports
from vitrine.session import new_run_dir


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left = [i]
        for j, y in enumerate(b, 1):
            left.append(min(left[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = left
    return row[-1]


def test_suggestions_equal_a_search_of_the_whole_vocabulary(spark):
    clean = spark.createDataFrame(
        [(f"i{n}", "Acme", c, ts("2020-01-01 00:00:00"))
         for n, c in enumerate(["Blue,Blue", "BLUE", "blue ", "BLUE", "Rot,Red", "Grün, ", "Tan,Red", ""])],
        "id string, brand string, colors string, dateAdded timestamp",
    )
    asked = ["bleu", " Blue", "Rod", "grun", "ｂｌｕｅ", "' OR 1=1 --", "x" * 500, "   "]
    misses = spark.createDataFrame([(a, 2) for a in asked], "color string, requests bigint")
    items: dict[str, set] = {}
    for r in clean.collect():
        for color in r["colors"].split(","):
            items.setdefault(color, set()).add(r["id"])
    expected = set()
    for a in asked:
        best = min(
            (distance(a.strip(" ").lower(), c.strip(" ").lower()), -len(ids), c) for c, ids in items.items() if c.strip(" ")
        )
        expected.add((a, 2, best[2], best[0]))
    assert {tuple(r) for r in reports.suggest_colors(misses, clean).collect()} == expected
    nothing = reports.suggest_colors(misses, clean.limit(0)).collect()
    assert {tuple(r)[2:] for r in nothing} == {(None, None)} and len(nothing) == len(asked)


def test_column_profile(spark):
    rows = spark.createDataFrame(
        [("1", "1.", "2020-01-01 00:00:00", "9223372036854775808", None),
         ("+2", ".5", "2020-01-01T00:00:00Z", "1", None),
         ("1", "-1e+9", None, "1", None),
         ("-0", "7", "2020-02-30 00:00:00", " 1", None)],
        "`a.b` string, c string, d string, e string, f string",
    )
    assert [tuple(r) for r in column_profile(rows).orderBy("position").collect()] == [
        (1, "a.b", 4, 0, 3, 4, 4, 0, "bigint"),
        (2, "c", 4, 0, 4, 1, 4, 0, "double"),
        (3, "d", 3, 1, 3, 0, 0, 2, "string"),
        (4, "e", 4, 0, 3, 2, 3, 0, "string"),
        (5, "f", 0, 4, 0, 0, 0, 0, "string"),
    ]
    assert column_profile(rows.limit(0)).count() == 5


def test_ask_from_the_command_line_uses_the_store_once_built(spark, capsys):
    store_dir = new_run_dir(spark, "service")
    main(["ask", data_dir("sf0.001"), "--store", store_dir, "--color", "Black"])
    first = capsys.readouterr().out
    assert '"Black' in first or "Black" in first
    main(["ask", "--store", store_dir, "--color", "Black"])  # no catalogue is named this time
    assert capsys.readouterr().out == first
