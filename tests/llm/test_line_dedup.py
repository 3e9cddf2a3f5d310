"""Removal of repeated passages against a search over all earlier lines."""

from __future__ import annotations

import random

from emporium.llm.line_dedup import remove_repeats


def plain(docs, min_words):
    """Text of each document after the removal of every run of lines that stands earlier."""
    seen, out = set(), {}
    for i, text in sorted(docs.items()):
        if text is None:
            out[i] = None
            continue
        lines = text.split("\n")
        real = [(k, x.strip(" "), len(x.split())) for k, x in enumerate(lines) if x.split()]
        cut = set()
        for a in range(len(real)):
            for b in range(a + 1, len(real) + 1):
                run = tuple(x for _, x, _ in real[a:b])
                if sum(n for *_, n in real[a:b]) >= min_words:
                    if run in seen:
                        cut.update(k for k in range(real[a][0], real[b - 1][0] + 1))
                    seen.add(run)
        left = "\n".join(x for k, x in enumerate(lines) if k not in cut)
        if not cut or left.split():
            out[i] = left
    return out


def test_removes_exactly_the_runs_that_stand_earlier(spark):
    rng = random.Random(3)
    for min_words in (5, 8):
        pool = [" ".join(rng.choice("abcdefgh") for _ in range(rng.choice((1, 2, 3, 9)))) for _ in range(25)]
        docs = {k: "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 12))) for k in range(60)}
        docs |= {90: None, 91: "", 92: "\n\n", 93: docs[1], 94: "new line\n\n" + docs[2] + "\n", 95: "a\n" * 60}
        frame = spark.createDataFrame([(k, t, "s", k) for k, t in docs.items()],
                                      "doc_id long, text string, source string, line long").repartition(3)
        got = remove_repeats(frame, min_words=min_words)
        assert got.columns == frame.columns
        assert {r["doc_id"]: r["text"] for r in got.collect()} == plain(docs, min_words)


def test_repeated_rows_and_null_ids_stay(spark):
    text = "one two three four\nfive six seven eight"
    rows = [(1, text), (1, text), (None, "alone " * 9), (2, text + "\nand more")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), min_words=5, removed="cut")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, text, 0), (1, text, 0), (None, "alone " * 9, 0), (2, "and more", 2)], key=str)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
