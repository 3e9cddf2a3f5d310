"""Mined negatives equal those of a plain search over all scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from emporium.llm.hard_negatives import mine_hard_negatives, spanning_tree

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def plain_negatives(rows: list[tuple], every: int) -> list[tuple]:
    out = []
    scaled = {i: np.floor(np.array(v) * 256).astype(np.int64) for i, v, *_ in rows}
    labels = {i: label for i, _, label, *_ in rows}
    for a in (i for i in scaled if i % every == 0):
        order = sorted((-int(scaled[i] @ scaled[a]), i) for i in scaled if i != a)
        positives = [(-s, i) for s, i in order if labels[i] == labels[a]][:5]
        for score, positive in positives:
            hard = [(i, -s) for s, i in order if labels[i] != labels[a] and 30 * score <= -100 * s <= 90 * score][:10]
            out += [(a, positive, k + 1, i, score, s) for k, (i, s) in enumerate(hard)]
    return sorted(out)


def test_same_as_all_scores(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((4, 8))
    rows = [(k, (centres[k % 4] + rng.standard_normal(8)).round(1).tolist(), int(k // 3 % 4), "x") for k in range(400)]
    rows += [(400 + k, rows[7][1], 1, "x") for k in range(30)]  # ties
    frame = spark.createDataFrame(rows, SCHEMA).repartition(6)
    for block in (8, 1000):
        got = mine_hard_negatives(frame, F.col("vec_id") % 20 == 0, anchor_block=block)
        assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 20)


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0], 1, "x"), (1, [1.0, 0.0], 1, "x"), (2, [0.5, 0.0], 2, "x"), (2, [0.5, 0.0], 2, "x"), (3, [nan, 0.0], 2, "x"),
            (4, None, 2, "x"), (5, [0.5, None], 2, "x"), (6, [0.5, 0.0], None, "x"), (7, [0.5], 2, "x"), (None, [0.5, 0.0], 2, "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    mine = lambda df: sorted(map(tuple, mine_hard_negatives(df, F.col("vec_id") == 0).collect()))
    assert mine(frame) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]
    assert mine(frame.limit(0)) == mine(frame.filter("vec_id > 0")) == []


def test_spanning_tree_is_minimal():
    points = np.array([[0, 0], [10, 0], [1, 0], [11, 0], [5, 0]])
    tree = spanning_tree(np.arange(5), np.arange(5), np.zeros(5), points)
    assert sorted(tree.edges) == [0, 1, 1, 4, 5] and all(tree.parents[k] < k for k in range(1, 5))
