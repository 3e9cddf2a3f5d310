"""The classifier tells labelled kinds of text apart on held-out documents."""

from __future__ import annotations

import random

import numpy as np

from emporium.llm import quality_votes
from emporium.llm.queries import document_quality, table


def test_accuracy_on_held_out_documents(spark, medium_dir):
    rows = (document_quality(spark, medium_dir).join(table(spark, medium_dir, "labels"), "doc_id")
            .filter("held_out").select("predicted", "quality").collect())
    assert len(rows) > 50
    assert sum(p == q for p, q in rows) >= 0.95 * len(rows)


def test_odd_texts_and_labels(spark):
    rng = random.Random(1)
    say = lambda: " ".join(rng.choice(["some", "plain", "Words", "here,", "and", "there."]) for _ in range(80))
    good, bad = [say() for _ in range(30)], [say().replace(" ", " | ") for _ in range(30)]
    texts = good + bad + [None, "", " ", "x", "y" * 200_000]
    docs = spark.createDataFrame([(k, t, 0.5) for k, t in enumerate(texts)] + [(None, "free", 0.5)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(k, int(k < 30)) for k in range(0, 60, 2)] + [(1, None), (None, 1), (999, 1), (60, 1)],
                                   "doc_id long, quality int")
    model = quality_votes.fit(docs, labels)
    scores = quality_votes.quality_score(model, docs["text"], spark)
    got = {r[0]: r[1] for r in docs.select("doc_id", scores).collect()}
    assert all(got[k] > 0.9 for k in range(1, 30, 2)) and all(got[k] < 0.1 for k in range(31, 60, 2))
    assert got[60] == got[61] == got[62] == 1 and all(0 <= s <= 1 for s in got.values())
    assert quality_votes.keep_good(docs, model).columns == docs.columns
    bad_or_good = quality_votes.fit(docs, labels.filter("doc_id < 60"))  # no labelled text without a word
    assert bad_or_good.wordless == 0.5
    again = quality_votes.fit(docs.unionByName(docs), labels)  # repeated rows vote twice and score alike
    twice = {r[0]: r[1] for r in docs.select("doc_id", quality_votes.quality_score(again, docs["text"], spark)).collect()}
    assert all((twice[k] > 0.5) == (got[k] > 0.5) for k in range(60))
    nothing = quality_votes.fit(docs, labels.limit(0))
    assert quality_votes.keep_good(docs.limit(0), nothing).count() == 0


def test_texts_of_one_form_are_told_apart_by_their_words():
    rng = random.Random(3)
    vocabulary = {1: ["river", "stone", "under", "light", "house", "early"], 0: ["cheap", "deals", "click", "order", "bonus", "price"]}
    labels = [k % 2 for k in range(120)]
    texts = [" ".join(rng.choice(vocabulary[k]) for _ in range(60)).capitalize() + "." for k in labels]
    terms = np.stack([quality_votes.term_vector(t) for t in texts])
    scores = quality_votes.fit_space(terms[:80], np.array(labels[:80])).scores(texts[80:])
    assert [int(s > 0.5) for s in scores] == labels[80:]


def test_scores_equal_a_plain_search_for_neighbours():
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["sun", "Moon", "tide,", "42", "|", "rock."]) for _ in range(rng.randrange(4, 60))) for _ in range(90)]
    labels = np.array([rng.randrange(2) for _ in range(60)])
    terms = [quality_votes.PackedTerms.pack(quality_votes.term_vector(t)) for t in texts[:60]]
    model = quality_votes.fit_space(quality_votes.PackedTerms(terms), labels)
    got = model.scores(texts[60:])
    for text, score in zip(texts[60:], got):
        own = quality_votes.place(quality_votes.term_vector(text)[None], model.form, model.wording)[0]
        near = sorted(((max(0.0, float(own @ v)) ** 8, int(k)) for v, k in zip(model.vectors, labels)), reverse=True)[:15]
        assert abs(score - sum(w for w, k in near if k) / sum(w for w, _ in near)) < 1e-3
