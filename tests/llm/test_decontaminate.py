"""Benchmark passages against a search for every window in every text."""

from __future__ import annotations

import hashlib
import random
import re

from emporium.llm import decontaminate


def plain(text, items):
    def words_of(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = words_of(text), set(), set()
    for item, t in items:
        w = words_of(t)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == w[k:k + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item))
    sha = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), sha, bool(hit)


def tables(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "of", "Été", "K", "a1", "x", "to", "be"])
    items = [(k, " ".join(word() for _ in range(rng.choice((0, 2, 5, 12, 30))))) for k in range(30)] + [(40, None)]
    docs = [(k, " ".join(word() for _ in range(40)) + rng.choice(items)[1].__str__().upper() + " end.") for k in range(60)]
    docs += [(100, None), (101, ""), (102, "..."), (103, (items[3][1] or "") * 50), (1, docs[1][1])]
    return (spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, leaks int").repartition(2),
            spark.createDataFrame(items, "item_id long, text string"), docs, items)


def test_report_matches_a_plain_search(spark):
    docs, benchmark, rows, items = tables(spark)
    got = sorted(map(tuple, decontaminate.leak_report(docs, benchmark).collect()))
    assert got == sorted((i, *plain(t, items)) for i, t in rows)


def test_a_benchmark_in_several_blocks_gives_the_same_spans(spark):
    docs, benchmark, *_ = tables(spark)
    one, many = (decontaminate.find_leaks(docs, benchmark, block_chars=n).select("doc_id", "leaks") for n in (10**6, 300))
    assert sorted(one.collect()) == sorted(many.collect())


def test_removal_cuts_the_passage_only(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before it. {passage.upper()}, and after."), (2, passage), (3, "Left\n as is "), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, passage)], "item_id long, text string")
    assert sorted(map(tuple, decontaminate.remove_leaks(docs, benchmark).collect())) == [
        (1, "Before it. , and after."), (3, "Left\n as is "), (4, None), (5, "")]
    assert decontaminate.remove_leaks(docs, benchmark.limit(0)).count() == 5
    assert decontaminate.leak_report(docs.limit(0), benchmark).count() == 0
