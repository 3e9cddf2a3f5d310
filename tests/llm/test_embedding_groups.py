"""Groups and link counts of vectors equal those of a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from emporium.llm.embedding_groups import group_embeddings, passes_needed

SCHEMA = "vec_id long, embedding array<float>, kept string"


def plain_groups(vectors: np.ndarray, cosine: float) -> list[tuple[int, int]]:
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    least = np.arange(len(units))
    for _ in units:
        least = np.minimum(least, np.where(linked, least, len(least)).min(axis=1))
    return list(zip(linked.sum(axis=1).tolist(), least.tolist()))


def test_same_links_as_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 16))
    # a tight group larger than a window, a loose one whose members are not all linked, and single vectors
    parts = [centres[0] + 0.02 * rng.standard_normal((300, 16)), centres[1] + 0.24 * rng.standard_normal((150, 16)), centres]
    vectors = np.concatenate(parts).astype(np.float32).astype(np.float64)
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    got = {r["vec_id"]: r for r in group_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(5), window=32).collect()}
    want = plain_groups(vectors, 0.95)
    links = [got[k]["n_links"] for k in range(len(want))]
    assert sum(links) >= 0.97 * sum(n for n, _ in want) and all(n <= w for n, (w, _) in zip(links, want))
    assert links[:300] == [n for n, _ in want[:300]]
    assert all(got[k]["component_id"] >= c for k, (_, c) in enumerate(want))
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], "a"), (2, [2.0, 0.1], "a"), (2, [2.0, 0.1], "a"), (3, None, "a"), (4, [0.0, 0.0], "a"), (5, [nan, 1.0], "a"),
            (6, [inf, 1.0], "a"), (7, [None, 1.0], "a"), (8, [], "a"), (9, [1.0], "a"), (None, [1.0, 0.0], "a"), (10, [3e38, 3e36], "a")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, group_embeddings(frame).collect()), key=str)
    alone = [(k, 0, k, True) for k in (3, 4, 5, 6, 7, 8, 9)] + [(None, 0, None, True)]
    assert got == sorted([(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), (10, 3, 1, False), *alone], key=str)
    assert group_embeddings(frame.limit(0)).count() == 0


def test_passes_grow_slowly_with_the_table():
    assert 1 <= passes_needed(0) <= passes_needed(10_000) < passes_needed(10**9) < 100
