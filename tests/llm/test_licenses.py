"""Licence scan against a plain Python search for the base phrases."""

import re

from tiffin.llm.licenses import BASE_PHRASES, scan_licenses, signature_rules

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}

TEXTS = [
    None, "", "   \n", "no such thing here",
    "Released under the MIT License. MIT-license, mit LICENSE!",
    "summit license and mit licenses are not the mit\n\tlicense",
    "GNU General Public License v3 or the GNU Lesser General Public License version 2.1",
    "cc by cc by 4.0 cc bye", "é cc by", "écc by", "SPDX-License-Identifier: Apache-2.0",
    "Apache License 2.0 " * 500, "All rights reserved",
    "licensed under the terms of the Mozilla Public License 2.0",
]


def expected(text):
    words = WORDS.findall((text or "").translate(UPPER_TO_LOWER))
    places, labels = [], set()
    for phrase, label in BASE_PHRASES.items():
        parts = phrase.split()
        hits = [i for i in range(len(words)) if words[i:i + len(parts)] == parts]
        places += hits
        labels |= {label} if hits else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_base_phrases_match_plain_search(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(0, "mit license", "x")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect()
    got = sorted((r.doc_id, r.n_words, r.n_base, r.first_word or 0, r.last_word or 0, r.base_labels) for r in found)
    want = sorted((i, n, m, a or 0, b or 0, labels) for i, text, _ in rows for n, m, a, b, labels in [expected(text)])
    assert got == want


def test_stronger_and_longer_rules_suppress_what_they_contain(spark):
    df = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string")
    labels = {r.doc_id: (r.labels, r.score) for r in scan_licenses(df).collect()}
    assert labels[0] == ("", 0.0)
    assert labels[6][0] == "gpl,gpl-3.0,lgpl-2.1"
    assert labels[10] == ("apache-2.0", 1.0)
    assert labels[12] == ("proprietary", 0.7)
    assert labels[13] == ("mpl-2.0", 0.9)


def test_rules_number_in_the_hundreds_and_empty_table(spark):
    assert len(signature_rules()) > 200
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_wrapped_and_hyphenated_names_are_found(spark):
    texts = {
        "Creative\nCommons Attribution-ShareAlike": "cc-by-sa",
        "Server-Side Public License v1": "sspl-1.0",
        "GNU General\n  Public License, version 3": "gpl,gpl-3.0",
        "MIT-No-Attribution": "mit-0",
        "placed in the public\ndomain": "public-domain",
        "All\trights_reserved": "proprietary",
        "under the NCSA Open-Source License": "ncsa",
        "permission is hereby granted, free\nof charge, to any person obtaining a copy": "mit",
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(df).collect()} == dict(enumerate(texts.values()))
