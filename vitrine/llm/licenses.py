"""Find licence statements in documents by ordered signature rules.

A rule is a regular expression over words with a label and a priority.  It is only
tried on documents that hold one of its keywords, and every text that it matches
holds one of them, so that this changes no result.  Detections become intervals of words, and one that lies within another of the same or a higher priority is
suppressed: "MIT license" says nothing more than the "released under the MIT
license" around it.

All steps are DataFrame expressions.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import shared_dir

NOT_A_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

LICENSE = "licen[sc]e"


def _version(number: str) -> str:
    """``2 0`` also as version 2, v2 and v2 0."""
    major, _, minor = number.partition(" ")
    return f"(?: {LICENSE})?(?: version| v)? ?v?{major}" + (f"(?: {minor})?" if minor == "0" else f" {minor}" if minor else "")


GPL = "(?:gnu )?(?:gpl|general public)"
LGPL = "(?:gnu )?(?:lgpl|(?:lesser|library) general public)"
AGPL = "(?:gnu )?(?:agpl|affero general public)"
CC = "(?:cc|creative commons)"
BY, NC, ND, SA = "(?:by|attribution)", "(?:nc|non ?commercial)", "(?:nd|no ?deriv(?:ative)?s)", "(?:sa|share ?alike)"
CC_WORDS = ("cc", "creative commons")
#: label: keywords, then what the licence is called, in lower-cased words.  A keyword begins a word.
NAMES = {
    "afl-3.0": (["academic free", "afl"], "(?:academic free|afl)" + _version("3 0")),
    "agpl": (["agpl", "affero"], AGPL),
    "agpl-3.0": (["agpl", "affero"], AGPL + _version("3 0")),
    "apache": (["apache"], "apache(?: software)?"),
    "apache-1.1": (["apache"], "apache(?: software)?" + _version("1 1")),
    "apache-2.0": (["apache"], "apache(?: software)?" + _version("2 0")),
    "artistic-2.0": (["artistic"], "artistic" + _version("2 0")),
    "bsd": (["bsd"], "bsd"),
    "bsd-2-clause": (["bsd", "2 clause", "simplified bsd", "freebsd"], "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    "bsd-3-clause": (["bsd"], "(?:bsd 3 clause|3 clause bsd|(?:new|revised|modified) bsd)"),
    "bsl-1.0": (["boost", "bsl"], f"(?:boost software|boost(?= {LICENSE})|bsl 1 0)"),
    "cc-by-3.0": (CC_WORDS, f"{CC} {BY} 3 0"),
    "cc-by-4.0": (CC_WORDS, f"{CC} {BY} 4 0"),
    "cc-by-nc-4.0": (CC_WORDS, f"{CC} {BY} {NC} 4 0"),
    "cc-by-nc-nd-4.0": (CC_WORDS, f"{CC} {BY} {NC} {ND} 4 0"),
    "cc-by-nc-sa-4.0": (CC_WORDS, f"{CC} {BY} {NC} {SA} 4 0"),
    "cc-by-nd-4.0": (CC_WORDS, f"{CC} {BY} {ND} 4 0"),
    "cc-by-sa-3.0": (CC_WORDS, f"{CC} {BY} {SA} 3 0"),
    "cc-by-sa-4.0": (CC_WORDS, f"{CC} {BY} {SA} 4 0"),
    "cc0-1.0": (CC_WORDS, f"(?:cc0|{CC} zero)(?: 1 0)?"),
    "cddl-1.0": (["cddl", "common development"], "(?:cddl|common development and distribution)(?: 1 0)?"),
    "cecill-2.1": (["cecill"], "cecill(?: 2 1)?"),
    "epl-1.0": (["eclipse", "epl"], "(?:eclipse public|epl)" + _version("1 0")),
    "epl-2.0": (["eclipse", "epl"], "(?:eclipse public|epl)" + _version("2 0")),
    "eupl-1.2": (["eupl", "european union public"], "(?:eupl|european union public)(?: 1 2)?"),
    "gfdl-1.3": (["gfdl", "gnu free doc", "free doc"], "(?:gfdl|(?:gnu )?free documentation)(?: 1 3)?"),
    "gpl": (["gpl", "general public"], GPL),
    "gpl-2.0": (["gpl", "general public"], GPL + _version("2 0")),
    "gpl-3.0": (["gpl", "general public"], GPL + _version("3 0")),
    "isc": (["isc"], "isc"),
    "lgpl": (["lgpl", "lesser", "library general"], LGPL),
    "lgpl-2.1": (["lgpl", "lesser", "library general"], LGPL + _version("2 1")),
    "lgpl-3.0": (["lgpl", "lesser", "library general"], LGPL + _version("3 0")),
    "mit": (["mit", "expat"], "(?:mit|expat)"),
    "mpl-1.1": (["mozilla", "mpl"], "(?:mozilla public|mpl)" + _version("1 1")),
    "mpl-2.0": (["mozilla", "mpl"], "(?:mozilla public|mpl)" + _version("2 0")),
    "ms-pl": (["microsoft public", "ms pl"], "(?:microsoft public|ms pl)"),
    "odbl-1.0": (["odbl", "open data"], "(?:odbl|(?:open data commons )?open database)(?: 1 0)?"),
    "ofl-1.1": (["ofl", "sil open font", "open font"], "(?:ofl|(?:sil )?open font)(?: 1 1)?"),
    "osl-3.0": (["osl", "open software"], "(?:osl|open software)" + _version("3 0")),
    "postgresql": (["postgresql"], f"postgresql(?= {LICENSE})"),
    "python-2.0": (["python", "psf"], f"(?:python(?: software foundation)?|psf)(?= {LICENSE})"),
    "unlicense": (["unlicense"], "unlicense"),
    "wtfpl": (["wtfpl"], "wtfpl"),
    "zlib": (["zlib"], f"zlib(?= {LICENSE})"),
}
#: Sentences of the licences themselves: label, keyword and wording.
BODIES = [
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation"),
    ("bsl-1.0", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "neither the name", "neither the names? of (?:[^ ]+ ){1,12}may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "all advertising materials", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("isc", "permission to use", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "permission to use", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("zlib", "permission is granted", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it"),
    ("apache", "you may not use this file", "you may not use this file except in compliance with the license"),
    ("apache-2.0", "www apache org", "www apache org licenses license 2 0"),
    ("gpl", "this program is free software", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "this library is free software", "this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("mpl-2.0", "this source code form", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("gfdl-1.3", "permission is granted", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("unlicense", "this is free and unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", "to the extent possible under law", "to the extent possible under law (?:[^ ]+ ){1,12}waived all copyright"),
    ("ofl-1.1", "this font software", "this font software is licensed under the sil open font license"),
]
GRANT = "(?:licen[sc]ed|released|distributed|published|available|provided|redistributed) under"
#: How a licence is stated: wording around its name, priority and strength.
STATEMENTS = {
    "spdx": ("spdx licen[sc]e identifier {spdx}", 4, 1.0),
    "grant": (GRANT + " (?:the |a )?(?:terms of the )?{name}(?: licen[sc]e)?", 3, 0.9),
    "subject": ("(?:subject to|governed by|terms of|covered by) the {name}(?: licen[sc]e)?", 2, 0.8),
    "heading": ("licen[sc]e (?:is |type )?(?:the )?{name}", 2, 0.7),
    "name": ("{name} licen[sc]e", 1, 0.6),
}
PRIORITIES = (1, 2, 3, 4)
#: Every match of a rule holds one of these.
CUES = ("licen", "under", "subject to", "governed by", "terms of", "covered by", "permission", "software", "redistribution")


class Rule(NamedTuple):
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    strength: float
    label: str
    phrase: bool = False


def signature_rules() -> list[Rule]:
    """All rules in order."""
    rules = [Rule((p,), p, 1, 0.5, label, True) for p, label in PHRASES.items()]
    rules += [Rule((keyword,), wording, 4, 1.0, label) for label, keyword, wording in BODIES]
    for (label, (keywords, name)), (how, (wording, priority, strength)) in itertools.product(
        NAMES.items(), STATEMENTS.items()
    ):
        spdx = label.replace("-", " ").replace(".", " ")
        known = ("spdx",) if how == "spdx" else tuple(keywords)
        rules.append(Rule(known, wording.format(name=name, spdx=spdx), priority, strength, label))
    return rules


def _spaced(pattern: str) -> str:
    return f"(?<= )(?:{pattern})(?= )"


def _keyword_sets() -> list[tuple[str, ...]]:
    return sorted({rule.keywords for rule in signature_rules()})


def _rules(spark: SparkSession) -> DataFrame:
    sets = _keyword_sets()
    rows = [(k, sets.index(rule.keywords), _spaced(rule.pattern), *rule[2:]) for k, rule in enumerate(signature_rules())]
    return spark.createDataFrame(
        rows, "rule int, keywords int, pattern string, priority int, strength double, label string, phrase boolean"
    )


def _spaces(text: Column | str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def license_statements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with the licences that its text states.

    Returns the id, ``n_words``; ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` of the plain phrases; ``labels`` of all detections that were
    not suppressed and of the phrases; and ``score``, the strength of the clearest
    one.  A null text counts as empty: no words, no labels, score 0.  Every row is
    judged on its own, whether its id is null or repeated.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), NOT_A_WORD, " ")), F.lit(" "))
    cued = F.exists(F.array(*map(F.lit, CUES)), lambda cue: F.contains("words", cue))
    sets = F.array(*(F.array(*(F.lit(f" {k}") for k in keywords)) for keywords in _keyword_sets()))
    held = F.transform(sets, lambda keywords, k: F.when(F.exists(keywords, lambda x: F.contains("words", x)), k))
    rows = (
        docs.select(
            F.col(id_col).alias("id"),
            F.monotonically_increasing_id().alias("row"),
            words.alias("words"),
        )
        .withColumn("n_words", F.when(F.trim("words") == "", 0).otherwise(_spaces("words") - 1).cast("long"))
        .withColumn("held", F.when(cued, F.array_compact(held)))
        .withColumn("words", F.when(F.size("held") > 0, F.col("words")))
        .checkpoint()
    )

    rules = F.broadcast(_rules(spark))  # a fixed table
    tried = (
        rows.where("words is not null")
        .select("row", "words", F.explode("held").alias("keywords"))
        .join(rules, "keywords")
        .where(F.expr("words rlike pattern"))
    )
    # What lies before a match and the match itself, by turns.
    turns = F.arrays_zip(
        F.expr("split(words, pattern)").alias("before"),
        F.expr("regexp_extract_all(words, pattern, 0)").alias("match"),
    )
    order = Window.partitionBy("row", "rule").orderBy("turn")
    places = (
        tried.select("row", "rule", "priority", "strength", "label", "phrase", F.posexplode(turns).alias("turn", "x"))
        .where("x.match is not null")
        .withColumn("length", _spaces("x.match") + 1)
        .withColumn("end", F.sum(_spaces("x.before") + F.col("length") - 1).over(order))
        .withColumn("start", F.col("end") - F.col("length"))
    )
    # Earlier and longer first: what reaches as far as one before it lies within that one.
    before = (
        Window.partitionBy("row")
        .orderBy("start", F.desc("end"), F.desc("priority"), "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reach = [F.max(F.when(F.col("priority") >= p, F.col("end"))).over(before) for p in PRIORITIES]
    within = F.coalesce(F.element_at(F.array(*reach), F.col("priority")) >= F.col("end"), F.lit(False))
    phrase, stands = F.col("phrase"), F.col("phrase") | ~F.col("within")
    found = (
        places.withColumn("within", within)
        .groupBy("row")
        .agg(
            F.count_if(phrase).alias("n_base"),
            F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
            F.array_sort(F.collect_set(F.when(phrase, F.col("label")))).alias("base_labels"),
            F.array_sort(F.collect_set(F.when(stands, F.col("label")))).alias("labels"),
            F.max(F.when(stands, F.col("strength"))).alias("score"),
        )
    )
    return rows.drop("words", "held").join(found, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce(F.array_join("base_labels", ","), F.lit("")).alias("base_labels"),
        F.coalesce(F.array_join("labels", ","), F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
