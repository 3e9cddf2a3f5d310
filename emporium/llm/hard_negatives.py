"""Hard-negative mining: exact integer scores, bounded along a spanning tree of the anchors.

An anchor's positives are the rows of its label with the highest scores. Its hard negatives are rows of other
labels that score high, but within a given share of a positive's score.

Anchors are taken in blocks of bounded size, and each block is joined to a minimum spanning tree. A row's
score at an anchor lies within edge length times row norm of its score at the parent anchor, so walking
down the tree bounds it at every anchor. Only rows whose bounds reach into the scores that are still wanted
are scored again. Every task keeps its best rows per anchor, and Spark ranks what the tasks found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.common import stored
from emporium.llm.vectors import finite, matrix, usual_length

POSITIVES = 5
NEGATIVES = 10
LOWEST, HIGHEST = 30, 90   # per cent of the positive's score that a hard negative may have
SCALE = 256
ANCHOR_BLOCK = 1024        # anchors that are broadcast at once
BATCH_ROWS = 2048          # rows whose bounds are held at once, for every anchor of a block


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows. They must fit 64 bits."""
    length = lambda rows: np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1)).max(initial=0)
    if length(a) * length(b) < 2 ** 52:  # every partial sum is a whole number that doubles hold exactly
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


@dataclass(frozen=True)
class AnchorTree:
    """Anchors in an order that puts parents first, with the length of the edge to the parent."""
    rows: np.ndarray      # the anchors' row numbers
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def spanning_tree(rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> AnchorTree:
    """The minimum spanning tree, grown from the first anchor by always adding the nearest one."""
    n, points = len(rows), vectors.astype(np.float64)
    order, parents, edges = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
    distance, nearest = np.full(n, np.inf), np.zeros(n, np.int64)
    left = np.ones(n, bool)
    for k in range(n):
        new = int(np.where(left, distance, np.inf).argmin()) if k else 0
        order[k], parents[k], edges[k], left[new] = new, nearest[new], distance[new] if k else 0, False
        to_new = np.linalg.norm(points - points[new], axis=1)
        closer = left & (to_new < distance)
        distance[closer], nearest[closer] = to_new[closer], k
    return AnchorTree(rows[order], ids[order], labels[order], vectors[order], parents, edges)


@dataclass
class Best:
    """The highest-scoring rows seen so far whose score lies from `low` to `high`, ties by smaller id."""
    size: int
    low: float = -np.inf
    high: float = np.inf
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    rows: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @property
    def floor(self) -> float:
        """Rows that score less cannot enter any more."""
        return max(self.low, self.scores[-1]) if len(self.scores) == self.size else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        fit = (scores >= self.floor) & (scores <= self.high)
        if fit.any():
            scores, ids, rows = (np.concatenate([old, new[fit]]) for old, new in (
                (self.scores, scores), (self.ids, ids), (self.rows, rows)))
            first = np.lexsort((rows, ids, -scores))[:self.size]
            self.scores, self.ids, self.rows = scores[first], ids[first], rows[first]


def _search(tree: AnchorTree, wanted: list[list[Best]], same_label: bool, rows: np.ndarray, ids: np.ndarray,
            labels: np.ndarray, vectors: np.ndarray) -> None:
    """Add a batch of rows to the lists of every anchor."""
    norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1)) * (1 + 1e-9)
    known = np.empty((len(tree.rows), len(ids)))   # last exact score on the way from the root
    path = np.empty_like(known)                    # length of the way since then
    for k, lists in enumerate(wanted):
        if k:
            known[k], path[k] = known[tree.parents[k]], path[tree.parents[k]] + tree.edges[k]
            reach = path[k] * norms + 1e-9 * np.abs(known[k]) + 1
            low, high = known[k] - reach, known[k] + reach
            open_ = np.zeros(len(ids), bool)
            for best in lists:
                open_ |= (high >= best.floor) & (low <= best.high)
        else:
            open_ = np.ones(len(ids), bool)
        fits = (labels == tree.labels[k]) == same_label
        again = np.flatnonzero(open_ & (fits & (ids != tree.ids[k]) if k else open_))
        scores = products(vectors[again], tree.vectors[k:k + 1])[:, 0]
        known[k, again], path[k, again] = scores, 0
        partners = fits[again] & (ids[again] != tree.ids[k])
        for best in lists:
            best.add(scores[partners], ids[again][partners], rows[again][partners])


def _scan(rows: DataFrame, shared, lists: Callable[[AnchorTree], list[list[Best]]], same_label: bool) -> DataFrame:
    """`anchor`, `id` and `score` of the rows that each task found for each anchor."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value[0]
        wanted = lists(tree)
        for batch in batches:
            for part in (batch.slice(k, BATCH_ROWS) for k in range(0, batch.num_rows, BATCH_ROWS)):
                _search(tree, wanted, same_label, *(part.column(c).to_numpy() for c in ("row", "id", "label")),
                        matrix(part.column("vector"), np.int64))
        for anchor, of in zip(tree.rows.tolist(), wanted):
            if of:
                _, first = np.unique(np.concatenate([best.rows for best in of]), return_index=True)  # lists may overlap
                ids, scores = (np.concatenate([getattr(best, c) for best in of])[first] for c in ("ids", "scores"))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), anchor)), pa.array(ids), pa.array(scores)],
                                                 ["anchor", "id", "score"])

    return rows.select("row", "id", "label", "vector").mapInArrow(scan, "anchor long, id long, score long")


def _block_negatives(rows: DataFrame, block: list, positives: int, negatives: int) -> DataFrame:
    """All positives of a block of anchors, with their hard negatives."""
    spark = rows.sparkSession
    column = lambda name: np.array([r[name] for r in block], np.int64)
    tree = spanning_tree(column("row"), column("id"), column("label"), column("vector"))
    first = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    found = _scan(rows, spark.sparkContext.broadcast((tree,)), lambda t: [[Best(positives)] for _ in t.rows], True)
    # `positives` rows for each anchor of the block
    best = found.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= positives).collect()
    scores: dict[int, list[int]] = {}
    for r in best:
        scores.setdefault(r["anchor"], []).append(r["score"])

    def windows(t: AnchorTree) -> list[list[Best]]:
        return [[Best(negatives, -(-LOWEST * s // 100), HIGHEST * s // 100) for s in sorted(set(values)) if s >= 0]
                for values in (shared.value[1].get(a, []) for a in t.rows.tolist())]

    shared = spark.sparkContext.broadcast((tree, scores))
    anchor_ids = dict(zip(tree.rows.tolist(), tree.ids.tolist()))
    pairs = spark.createDataFrame([(r["anchor"], anchor_ids[r["anchor"]], r["place"], r["id"], r["score"]) for r in best],
                                  "anchor long, anchor_id long, place int, positive_id long, positive_score long")
    share = 100 * F.col("score")
    near = share.between(LOWEST * F.col("positive_score"), HIGHEST * F.col("positive_score"))
    ranks = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return stored(_scan(rows, shared, windows, False).join(pairs, "anchor").filter(near)
                  .withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= negatives)
                  .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                          F.col("score").alias("negative_score")))


def mine_hard_negatives(df: DataFrame, anchors: Column, vec_id: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                        anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score` for the rows of
    `df` that the condition `anchors` picks.

    Scores are inner products of the vectors' numbers, multiplied by 256 and rounded down. Ties go to the smaller id. Rows
    without an id or a label, and vectors that are null, empty, hold null or non-finite numbers or are not as long as most,
    take no part. Rows that share an anchor's id are not its partners; other repeated rows count each. Anchors
    without positives or negatives give no rows, nor does an empty table. Other columns are left out."""
    rows = (df.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & finite(vector))
            .select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"), anchors.alias("is_anchor")))
    rows = rows.filter(F.size("vector") == usual_length(rows, "vector"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    chosen = rows.filter("is_anchor")
    blocks = 1 + (chosen.count() * 5 // 4) // anchor_block
    dealt = stored(chosen.repartition(blocks).select(F.spark_partition_id().alias("block"),
                                                     F.monotonically_increasing_id().alias("row"), "id", "label", "vector"))
    found = None
    for k in range(blocks):
        block = dealt.filter(F.col("block") == k).collect()  # at most about `anchor_block` rows
        if block:
            part = _block_negatives(rows, block, positives, negatives)
            found = part if found is None else found.unionByName(part)
    return found if found is not None else df.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
