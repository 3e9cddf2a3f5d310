"""Ranked documents equal those of a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from emporium.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    counted = [(i, Counter(terms(t)), len(terms(t))) for i, t, *_ in docs if terms(t)]
    n_docs, n_terms = len(counted), sum(n for *_, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
    out = []
    for name, text, *_ in queries:
        scores = []
        for i, c, n in counted:
            m = 25 + 75 * n * n_docs // n_terms
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text)), math.inf if i is None else i))
        out += [(name, k + 1, None if i == math.inf else i, -s) for k, (s, i) in enumerate(sorted(scores)[:top]) if s < 0]
    return sorted(out, key=str)


def test_same_as_plain_scoring(spark):
    rng = random.Random(9)
    words = [f"w{k}" for k in range(80)] + ["Straße", "ÉTÉ", "x-y", "a_b", "the", "THE"]
    weights = [1 / (k + 1) for k in range(80)] + [1] * 6
    say = lambda n: " ".join(rng.choices(words, weights, k=n))
    docs = [(k, say(rng.randrange(1, 50)), 1.0) for k in range(3000)]
    docs += [(3000 + k, docs[5][1], 1.0) for k in range(200)]  # copies
    docs += [(4000, None, 1.0), (4001, "", 1.0), (4002, "-- !", 1.0), (4003, say(30_000), 1.0), (None, docs[5][1], 1.0), (None, "w3 w79", 1.0)]
    queries = [(k, say(12), 2) for k in range(20)] + [(20, None, 2), (21, "?", 2), (22, "unseen", 2), (None, "w79 w79 w3", 2)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score double").repartition(3)
    items = spark.createDataFrame(queries, "item_id int, text string, rank int")
    for block in (60, 1_000_000):
        assert sorted(map(tuple, search(frame, items, block_chars=block).collect()), key=str) == plain_search(docs, queries, 10)
    assert search(frame.limit(0), items).count() == search(frame, items.limit(0)).count() == 0
