"""License scan against a plain word-by-word search."""

from __future__ import annotations

import re

from emporium.llm.licenses import NOTICES, license_report

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Made-up texts: odd separators, two licences, a phrase twice, near misses, other scripts, ties.
TEXTS = [None, "", " .,;\n", "Released under the MIT License.", "under-the-mit-license and UNDER THE MIT LICENSE",
         "Licensed under CC BY-NC 4.0. Also the Apache License, Version 2.0", "under the mít license",
         "apache license version 20", "worK license", "the license license license under the mit license",
         "CC\nBY\tNC cc by nc/cc by nc", "All rights reserved.", "license " * 3000 + "cc by nc",
         "This work is licensed under the GNU General Public License, version 3.", "İ under the mit license"]


def plain(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        p = phrase.split()
        at = [k for k in range(len(words)) if words[k:k + len(p)] == p]
        places += at
        labels |= {label} if at else set()
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))


def test_base_findings_match_a_plain_search(spark):
    rows = list(enumerate(TEXTS)) + [(3, TEXTS[3]), (None, TEXTS[3])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, licenses string")
    got = sorted((r for r in license_report(docs).collect()), key=str)
    want = sorted((i, *plain(t)) for i, t in rows if i is not None) + [(None, *plain(TEXTS[3]))]
    assert sorted((tuple(r[:6]) for r in got), key=str) == sorted(want, key=str)
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[13]["labels"] == "gpl-3" and by_id[13]["base_labels"] == ""
    assert by_id[3]["score"] == 1 and by_id[0]["score"] == 0
    assert all(0 <= r["score"] <= 1 for r in got)


def test_whole_licence_texts_are_recognised_and_scored(spark):
    texts = [n.text for n in NOTICES if len(n.text) > 150]
    half = texts[0][:len(texts[0]) // 2]
    docs = [f"(c) someone, {t} And more." for t in texts] + [half, texts[0].replace("free of charge", "free of fees")]
    got = license_report(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"))
    rows = [r for r in sorted(got.collect())]
    assert [r["labels"] for r in rows] == ["mit", "isc", "apache-2", "gpl-3", "bsd", "mit", ""]
    assert all(abs(r["score"] - 1) < 1e-9 for r in rows[:5]) and 0.3 < rows[5]["score"] < 0.8
    assert [r["base_labels"] for r in rows] == ["", "", "apache-2", "", "", "", ""]


def test_empty_table(spark):
    assert license_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
