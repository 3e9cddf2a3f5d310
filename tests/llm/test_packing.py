"""Packing loses nothing, overfills nothing and keeps conflicts apart."""

from __future__ import annotations

import random

from emporium.llm.packing import best_fit, pack_documents
from emporium.llm.queries import packed_sequences


def test_tightest_compatible_sequence_is_chosen():
    # 7 and 6 open sequences; 3 fits the first exactly; 2 conflicts there and with nothing in the second.
    assert best_fit([(7, 0, 0), (6, 1, 1), (3, 2, 2)], 10) == [[0, 2], [1]]
    assert best_fit([(7, 0, 0), (6, 1, 1), (3, 0, 2)], 10) == [[0], [1, 2]]
    assert best_fit([(7, 0, 0), (6, 1, 1), (3, 2, 0)], 10) == [[0], [1, 2]]
    assert best_fit([(5, -1, -1), (5, -1, -1)], 10) == [[0, 1]]
    assert best_fit([], 10) == []


def test_round_trip(spark):
    rng = random.Random(6)
    texts = {k: "".join(rng.choice("ab c") for _ in range(rng.choice((1, 20, 99, 100, 350)))) for k in range(200)}
    texts |= {300: None, 301: "", 302: texts[5], 303: "é" * 1000}
    source = {k: rng.choice(["hot", "hot", *"abcdefgh", None]) for k in texts}
    rows = [(k, t, source[k], 1) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int").repartition(3)
    packs = pack_documents(docs, capacity=100, shard_chars=4000).collect()
    pieces = {}
    for p in packs:
        assert p["n_chars"] == sum(p["lengths"]) == sum(map(len, p["texts"])) <= 100
        for i, start, text in zip(p["doc_ids"], p["starts"], p["texts"]):
            pieces.setdefault(i, []).append((start, text))
        known = [source[i] for i in p["doc_ids"] if source[i]]
        assert len(known) == len(set(known))
        words = [" ".join(texts[i].split()) for i in p["doc_ids"]]
        assert len(words) == len(set(words))
    assert {i: "".join(t for _, t in sorted(x)) for i, x in pieces.items()} == {i: t for i, t in texts.items() if t}
    assert len({p["pack_id"] for p in packs}) == len(packs)


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "same", None), (1, "same", None), (None, "other", None)],
                                 "doc_id long, text string, source string")
    packs = pack_documents(docs).collect()
    assert sorted((i for p in packs for i in p["doc_ids"]), key=str) == [1, 1, None]
    assert pack_documents(docs.limit(0)).count() == 0


def test_near_copies_of_different_sources_are_kept_apart(spark, tmp_path):
    rng = random.Random(4)
    text = " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(600))
    rows = [(1, text, "a"), (2, text + " end", "b"), (3, "something else", "c"), (None, "no id", "d")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    packs = [set(p["doc_ids"]) for p in packed_sequences(spark, str(tmp_path)).collect()]
    assert set().union(*packs) == {1, 2, 3, None} and not any({1, 2} <= p for p in packs)


def test_a_document_of_16000_characters_stays_whole(spark):
    docs = spark.createDataFrame([(1, "word " * 3200, "a")], "doc_id long, text string, source string")
    assert [p["lengths"] for p in pack_documents(docs).collect()] == [[16_000]]
