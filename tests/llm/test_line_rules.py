"""Quality rules against plain Python measures."""

from __future__ import annotations

import random
import re
from collections import Counter

from emporium.llm.line_rules import apply_rules


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    seen = Counter(windows)
    inside = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside), len(words) < 10 or 100 * len(inside) > 20 * len(words))


def test_measures(spark):
    rng = random.Random(2)
    texts = [None, "", "\n \t", " a  b\n\na b", "x " * 50, "é ü|& #\x85 a", "a\r\nb\n\nb\nb ", "q" * 5000]
    texts += [rng.choice((" ", "\n")).join(rng.choice("abc") for _ in range(rng.randint(4, 60))) for _ in range(40)]
    rows = [(k, t, "h", 1) for k, t in enumerate(texts)] + [(3, texts[3], "h", 1), (None, "a b", None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")
    got = [tuple(r[:7]) for r in apply_rules(docs).collect()]
    assert sorted(got, key=str) == sorted(((i, *plain(t)) for i, t, *_ in rows), key=str)


def test_documents_made_up_of_the_hosts_frequent_lines_are_rejected(spark):
    menu = "home news contact imprint privacy jobs press shop help login"
    own = [" ".join(f"{chr(97 + k // 26)}{chr(97 + k % 26)}{chr(97 + j)}" for j in range(26)) for k in range(60)]
    rows = [(k, f"{own[k]}\n{menu} {k}" if k < 30 else own[k], "a") for k in range(60)]
    rows += [(100, f"{menu} 7", "a"), (101, f"{menu} 7", "b")]
    rows += [(200 + k, own[0] + " copied", "a") for k in range(40)]  # copies of one text are one document
    kept = {r["doc_id"]: r["kept"] for r in apply_rules(spark.createDataFrame(
        rows, "doc_id long, text string, source string")).collect()}
    assert [i for i, k in kept.items() if not k] == [100]


def test_frequent_lines_are_cut_from_the_texts(spark):
    own = [" ".join(f"{chr(97 + k)}{chr(97 + j)}" for j in range(20)) for k in range(25)]
    texts = [f"Menu {k}\n{own[k]}\n\n{own[k][::-1]}\n menu  0\nMENU 1" for k in range(25)]
    rows = [(k, t, "a") for k, t in enumerate(texts)] + [(0, texts[0], "a"), (0, texts[0], "b"), (50, "menu 5", "a"),
                                                         (51, None, "a"), (52, "", None)]
    got = apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    left = [(k, f"{own[k]}\n\n{own[k][::-1]}", 6) for k in range(25)]
    assert Counter(map(tuple, got.select("doc_id", "text", "frequent_words").collect())) == Counter(
        [*left, left[0], (0, texts[0], 0), (50, "", 2), (51, None, 0), (52, "", 0)])


def test_the_limit_does_not_rise_with_the_host(spark):
    notice = "all rights reserved by the owners of this page"
    rows = [(k, f"{notice}\nstory {'abcdefghij'[k % 10]} {chr(1000 + k)} told here", "hot") for k in range(30)]
    rows += [(k, " ".join(chr(1000 + k + j) for j in range(12)), "hot") for k in range(30, 3000)]
    rows += [(5000 + k, rows[k][1], "small") for k in range(19)]
    got = apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(r["doc_id"] for r in got.filter("not kept").collect()) == list(range(30))


def test_empty_table(spark):
    assert apply_rules(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
