"""Licence statements against a plain search for phrases, and chosen statements."""

import random
import re

from vitrine.llm.licenses import BODIES, NAMES, PHRASES, STATEMENTS, license_statements, signature_rules

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    """Word count, and the start and label of every phrase."""
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORDS.findall(lower)
    found = sorted(
        (k, label)
        for phrase, label in PHRASES.items()
        for k in range(len(words))
        if words[k : k + phrase.count(" ") + 1] == phrase.split()
    )
    starts = [k for k, _ in found]
    labels = ",".join(sorted({x for _, x in found}))
    return len(words), len(found), min(starts, default=None), max(starts, default=None), labels


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(6)
    parts = ["MIT", "license", "License", "apache", "general", "public", "é", "x9", "licensed under the", "2.0"]
    texts = [rng.choice(["", "-", "\n"]) + rng.choice([" ", ", ", "_", "\n"]).join(rng.choices(parts, k=rng.randrange(40)))
             for _ in range(300)]
    texts += [None, "", "MIT license " * 20_000, "mit licenses", "permit license", "MIT-License", "·mit license"]
    rows = [(k, t, 1) for k, t in enumerate(texts)] + [(5, texts[5], 1), (None, "the MIT license", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    got = license_statements(docs).collect()
    want = sorted(repr((i, *plain(t))) for i, t, _ in rows)
    assert sorted(repr((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)) for r in got) == want
    assert all(0 <= r.score <= 1 and {*r.base_labels.split(",")} <= {*r.labels.split(","), ""} for r in got)
    assert license_statements(docs.limit(0)).collect() == []


def test_statements_and_suppression(spark):
    cases = {
        "Licensed under CC BY-NC 4.0.": ("cc-by-nc-4.0", 0.9),
        "Released under the MIT License.": ("mit", 0.9),
        "Licensed under the Apache License, Version 2.0.": ("apache,apache-2.0", 0.9),
        "licensed under the GNU General Public License, version 3.": ("gpl,gpl-3.0", 0.9),
        "// SPDX-License-Identifier: BSD-3-Clause": ("bsd-3-clause", 1.0),
        "He licensed a horse from MIT.": ("", 0.0),
        "New BSD license": ("bsd-3-clause", 0.6),
        "Released under MIT.": ("mit", 0.9),
        "Distributed under BSD": ("bsd", 0.9),
        "Licensed under GPLv3": ("gpl-3.0", 0.9),
        "License: LGPL": ("lgpl", 0.7),
        "Expat license": ("mit", 0.6),
        "FreeBSD license": ("bsd-2-clause", 0.6),
        "Creative Commons Attribution 4.0 license": ("cc-by-4.0", 0.6),
        "Apache License v2.0": ("apache", 0.5),
        "Available under the Apache License v2": ("apache,apache-2.0", 0.9),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files": ("mit", 1.0),
        "Redistribution and use in source and binary forms, with or without modification, are permitted": ("bsd", 1.0),
        "Made available under Python 2.7, mit dem Zug": ("", 0.0),
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in license_statements(docs).collect()}
    assert [got[k] for k in range(len(cases))] == list(cases.values())
    assert len(signature_rules()) > 200


def by_plain_loop(text):
    """Labels of a text by trying every rule and comparing every pair of detections."""
    words = " " + " ".join(WORDS.findall(text.lower())) + " "
    found = []
    for k, rule in enumerate(signature_rules()):
        for m in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", words):
            start = words[: m.start()].count(" ")
            found.append((start, start + m[0].count(" ") + 1, rule.priority, k, rule))
    stands = {
        rule.label
        for start, end, priority, k, rule in found
        if rule.phrase or not any(
            (s, -e, -p, j) < (start, -end, -priority, k) and s <= start and e >= end and p >= priority
            for s, e, p, j, _ in found
        )
    }
    return ",".join(sorted(stands))


def test_keywords_and_suppression_equal_a_plain_loop(spark):
    rng = random.Random(3)
    names = ["MIT", "GPLv2", "GNU GPL version 3", "Lesser General Public License v2.1", "Apache License, Version 2.0", "BSD",
             "3-clause BSD", "CC BY-SA 4.0", "Creative Commons Attribution NonCommercial 4.0", "Eclipse Public License 2.0",
             "MPL 2.0", "zlib", "Python", "ISC", "freebsd", "SIL Open Font", "AGPL-3.0", "open database", "open software"]
    names += [label for label in NAMES]
    glue = ["licensed under the", "released under", "license:", "license", "terms of the", "and", "SPDX-License-Identifier:",
            "mit", "governed by the", "version 2", "general public license"]
    bodies = [re.sub(r"\(\?:([^|)]*)[^)]*\)(\{1,12\})?|\?", r"\1", wording).replace("[^ ]+ ", "Someone ") for _, _, wording in BODIES]
    texts = [" ".join(rng.choice(rng.choice([names, glue, glue, bodies])) for _ in range(rng.randrange(1, 9))) for _ in range(400)]
    texts += bodies + [wording.format(name=n, spdx=n).partition("(")[0] + n for n in names for wording, *_ in STATEMENTS.values()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_statements(docs).collect()}
    assert [(t, got[k]) for k, t in enumerate(texts)] == [(t, by_plain_loop(t)) for t in texts]
    assert all(got[texts.index(b)] for b in bodies)
