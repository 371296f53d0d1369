"""Licence detection: places of plain phrases against a scan of word lists, labels of typical notices."""

import re

from tessera.llm.license_rules import license_rules
from tessera.llm.license_scan import scan_licenses

PHRASES = [("under the mit license", "mit"), ("cc by nc", "cc-by-nc"), ("na na", "song")]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrases_are_found_at_every_place(spark):
    texts = ["Released under the MIT License.", "under the mit-license, UNDER THE MIT\nLICENSE!", "na na na na", "CC BY-NC CC BY-NC 4.0", None, "", "...", "na",
             "under the mit licenses", "é under the mit license é", "word " * 3000 + "cc by nc", "under under the mit license", "mit license " * 2000]
    docs = spark.createDataFrame([(i if i != 7 else None, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, words string, row int")
    got = {r["doc_id"]: r for r in scan_licenses(docs, PHRASES).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row, words = got[i if i != 7 else None], words_of(text)
        places = sorted((k, k + len(p.split()), label) for p, label in PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split())
        assert row["n_words"] == len(words)
        assert sorted((f["start"], f["stop"], f["label"]) for f in row["found"] if f["phrase"]) == places, text
    assert scan_licenses(docs.limit(0), PHRASES).count() == 0


NOTICES = [
    ("Licensed under the Apache License, Version 2.0 (the \"License\");", {"apache-2.0"}),
    ("SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
    ("This work is licensed under the GNU General Public License, version 3.", {"gpl-3.0"}),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, "
     "or (at your option) any later version", {"gpl-2.0-or-later"}),
    ("GNU Lesser General Public License v2.1", {"lgpl-2.1"}),
    ("available under a Creative Commons Attribution-ShareAlike 4.0 International License", {"cc-by-sa"}),
    ("CC BY-NC-SA 4.0", {"cc-by-nc-sa"}),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", {"mit"}),
    ("Mozilla Public License 2.0 and GPLv3", {"mpl-2.0", "gpl-3.0"}),
    ("dedicated to the public domain", {"public-domain"}),
    ("dual licensed: MIT license or the Apache License 2.0", {"mit", "apache-2.0"}),
    ("er kam mit dem Rad; the general public bought a license", set()),
    ("You need a driving license. Open the software.", set()),
]


def test_notices_get_their_labels(spark):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(NOTICES)], "doc_id long, text string")
    got = {r["doc_id"]: {f["label"] for f in r["found"]} for r in scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(NOTICES))] == [labels for _, labels in NOTICES]


def test_rules_are_gated_by_a_word_of_their_own():
    rules = license_rules()
    assert len(rules) > 300
    for rule in rules:
        assert re.search(rf"(?<![a-z0-9]){rule.keyword}(?![a-z0-9?])", rule.pattern), rule
        re.compile(rule.pattern)
