"""Languages of texts that the test builds from made-up syllables."""

import random

import pytest
from pyspark.sql import functions as F

from vitrine.llm.language import fit_languages, identify_languages

SYLLABLES = {"en": "th er in ing tion ow the", "fr": "eau oi ent è que ré le", "de": "sch ung ich ü er zu die"}


def text(rng, language, words):
    parts = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(k, text(rng, x, 60), f"{x}-XX") for k, x in enumerate(["en", "fr", "de"] * 30)]
    rows += [(900, None, "en"), (901, "no label", None), (902, "one row", "xx")]
    return fit_languages(spark.createDataFrame(rows, "id long, text string, lang string"), "id", "text", "lang")


def test_held_out_texts(spark, model):
    assert model.languages == ["de", "en", "fr", "xx"]
    rng = random.Random(2)
    truth = {k: rng.choice(["en", "fr", "de"]) for k in range(300)}
    rows = [(k, text(rng, x, rng.randrange(3, 80)), "scores") for k, x in truth.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, guess string")
    got = identify_languages(docs, model, "doc_id", "text").collect()
    assert sum(r.language == truth[r.doc_id] for r in got) >= 0.98 * len(truth)
    assert all(r.accepted for r in got)


def test_witnesses_and_hosts_decide_where_letters_do_not(spark, model):
    rng = random.Random(3)
    rows = [(k, text(rng, "fr", 40), None, "news.site.org") for k in range(200)]
    rows += [(1000, "er", None, "news.site.org"), (1001, "er", "de", None), (1002, "er", "EN_gb", None)]
    rows += [(1003, "er", None, "www.other.de"), (1004, "er", None, "mail.site.org")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string")
    got = identify_languages(docs, model, "doc_id", "text", F.col("lang"), F.col("host"))
    named = {r.doc_id: r.language for r in got.where("doc_id >= 1000").collect()}
    assert named[1001] == named[1003] == "de" and named[1002] == "en"
    assert got.where("doc_id < 1000 and language <> 'fr'").count() == 0


def test_odd_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "12 %% 4"), (3, "12 %% 4"), (None, "thing owing"), (5, "the thing " * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = identify_languages(docs, model, "doc_id", "text").collect()
    assert sorted((str(r.doc_id), r.language, r.accepted) for r in got) == [
        ("1", "und", False), ("2", "und", False), ("3", "und", False), ("3", "und", False),
        ("5", "en", True), ("None", "en", True),
    ]
    assert identify_languages(docs.limit(0), model, "doc_id", "text").collect() == []


def test_rare_languages_are_fitted_whatever_the_others_have(spark):
    rng = random.Random(4)
    rows = [(k, text(rng, "en", 30), "en") for k in range(3000)]
    rows += [(5000, "это редкий язык со своим письмом", "ru"), (None, text(rng, "fr", 60), "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs, "doc_id", "text", "lang", sample_rows=50)
    assert model.languages == ["en", "fr", "ru"]
    got = identify_languages(docs, model, "doc_id", "text", F.col("lang")).where("language <> 'en'").collect()
    assert sorted((r.language, r.accepted) for r in got) == [("fr", True), ("ru", True)]


def test_no_labelled_rows(spark):
    rows = [(1, "some text", None), (2, "12", None), (3, None, None), (4, "12", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs, "doc_id", "text", "lang")
    got = identify_languages(docs, model, "doc_id", "text", F.col("lang")).collect()
    assert {r.language for r in got} == {"und"}
    assert {r.doc_id: r.accepted for r in got} == {1: True, 2: False, 3: False, 4: True}
