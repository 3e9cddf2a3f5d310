"""Ranked lexical search: exact inner products through ball trees of sparse document vectors.

A document's vector holds, for every term of the queries, the term's rarity times its saturated share of the
document, as a whole number; a query's vector counts its terms. Their inner product is the score. Every batch of
documents becomes a tree of balls. No document in a ball scores more than the query's product with the
centre plus its length times the radius, so balls are opened in order of this bound, until none can
reach the query's best documents so far. Leaves are scored exactly, in integers.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.common import stored, use_small_batches

TOP = 10
QUERY_CHARS = 1_000_000   # text of queries whose terms are broadcast at once
TREE_ROWS = 2048          # documents in one tree
LEAF_ROWS = 64
# ASCII letters lose their case; digits and all that is not ASCII are parts of terms; the rest separates them.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def _count_terms(docs: DataFrame, vocabulary) -> DataFrame:
    """`id`, `n` (terms with repeats) and the numbers and counts of the vocabulary's terms in each document
    that has a term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            sizes, numbers, counts = [], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                found = Counter(map(known.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                numbers.append(list(found.keys()))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(numbers, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, counts array<long>").filter("n > 0")


@dataclass
class SparseRows:
    """Rows of (column, value) entries, at least one each. Those of row k stand from start[k] to start[k + 1]."""
    start: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.start[rows + 1] - self.start[rows]
        start = np.concatenate([[0], np.cumsum(sizes)])
        entries = np.repeat(self.start[rows] - start[:-1], sizes) + np.arange(start[-1])
        return SparseRows(start, self.columns[entries], self.values[entries])

    def dot(self, dense: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
        """Inner products of the rows from `first` to before `last` with a dense vector, exact for integers."""
        last = len(self.start) - 1 if last is None else last
        start = self.start[first:last]
        entries = slice(start[0], self.start[last])
        return np.add.reduceat(self.values[entries] * dense[self.columns[entries]], start - start[0])

    def dense(self, first: int, last: int, width: int) -> np.ndarray:
        """The sum of the rows from `first` to before `last` as a dense vector."""
        entries = slice(self.start[first], self.start[last])
        return np.bincount(self.columns[entries], self.values[entries], minlength=width)


class BallTree:
    """A tree of balls over document vectors. Ball 0 holds all; a leaf's rows stand next to each other."""

    def __init__(self, vectors: SparseRows, width: int, leaf_rows: int = LEAF_ROWS):
        self.width, self.leaf_rows = width, leaf_rows
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.parts: list[tuple[int, int] | None] = []   # the two balls inside a ball
        self.leaves: dict[int, tuple[int, int]] = {}    # first and last row of a leaf
        self.order = np.empty(0, np.int64)              # the rows as given, leaf by leaf
        self._grow(SparseRows(vectors.start, vectors.columns, vectors.values.astype(np.float64)),
                   np.arange(len(vectors.start) - 1))
        self.rows = vectors.take(self.order)
        self.centre_table, self.radius_table = np.stack(self.centres), np.array(self.radii)

    def _grow(self, vectors: SparseRows, rows: np.ndarray) -> int:
        """Add a ball around `vectors`, which are the given `rows`; split it between the row farthest from its
        centre and the row farthest from that one."""
        squares = np.add.reduceat(vectors.values ** 2, vectors.start[:-1])

        def distances(point: np.ndarray) -> np.ndarray:
            """Distances to the rows, rounded up: the last term is far above the rounding errors of the others."""
            square = point @ point
            return np.sqrt(np.maximum(squares - 2 * vectors.dot(point) + square, 0) + 1e-9 * (squares + square))

        centre = vectors.dense(0, len(rows), self.width) / len(rows)
        from_centre = distances(centre)
        ball = len(self.radii)
        self.centres.append(centre)
        self.radii.append(float(from_centre.max()))
        self.parts.append(None)
        if len(rows) > self.leaf_rows:
            k = int(from_centre.argmax())
            one = distances(vectors.dense(k, k + 1, self.width))
            k = int(one.argmax())
            near = one < distances(vectors.dense(k, k + 1, self.width))
            if near.any() and not near.all():  # equal rows stay in one leaf
                inside, outside = np.flatnonzero(near), np.flatnonzero(~near)
                self.parts[ball] = (self._grow(vectors.take(inside), rows[inside]),
                                    self._grow(vectors.take(outside), rows[outside]))
                return ball
        self.leaves[ball] = (len(self.order), len(self.order) + len(rows))
        self.order = np.concatenate([self.order, rows])
        return ball

    def bounds(self, columns: np.ndarray, counts: np.ndarray) -> list[float]:
        """For each ball, a score that no row in it exceeds."""
        products = self.centre_table[:, columns] @ counts + np.linalg.norm(counts) * self.radius_table
        return (products * (1 + 1e-9) + 1).tolist()


class Search:
    """The best documents of every query among those added so far: scores and ids, highest first, ties by id.

    A query is a pair of arrays: its terms' numbers and how often it has them."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], width: int, top: int = TOP):
        self.queries, self.width, self.top = queries, width, top
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]

    def add(self, vectors: SparseRows, ids: np.ndarray) -> None:
        tree = BallTree(vectors, self.width)
        ids, query = ids[tree.order], np.zeros(self.width, np.int64)
        for k, (columns, counts) in enumerate(self.queries):
            if len(columns):
                query[columns] = counts
                self.best[k] = self._visit(tree, ids, query, tree.bounds(columns, counts), *self.best[k])
                query[columns] = 0

    def _visit(self, tree: BallTree, ids: np.ndarray, query: np.ndarray, bounds: list[float], scores: np.ndarray,
               found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        waiting = [(-bounds[0], 0)]
        least = int(scores[-1]) if len(scores) == self.top else 1
        while waiting and -waiting[0][0] >= least:
            ball = heapq.heappop(waiting)[1]
            if tree.parts[ball]:
                for part in tree.parts[ball]:
                    heapq.heappush(waiting, (-bounds[part], part))
                continue
            first, last = tree.leaves[ball]
            exact = tree.rows.dot(query, first, last)
            fit = exact >= least
            if fit.any():
                scores, found = np.concatenate([scores, exact[fit]]), np.concatenate([found, ids[first:last][fit]])
                best = np.lexsort((found, -scores))[:self.top]
                scores, found = scores[best], found[best]
                least = int(scores[-1]) if len(scores) == self.top else 1
        return scores, found


def _in_batches_of(rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches(rows)
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches(rows)


def _vectors(batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int) -> SparseRows:
    numbers, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
    sizes = batch.column("terms").value_lengths().to_numpy()
    length = 100 - 75 + (75 * batch.column("n").to_numpy() * n_docs) // n_terms  # 100 for the mean length
    share = (1_000_000_000 * counts) // (1000 * counts + 8 * np.repeat(length, sizes))
    return SparseRows(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), numbers, weights[numbers] * share)


def _search_block(docs: DataFrame, texts: list[str], top: int) -> DataFrame:
    """The best documents of a block of queries: `query` (its number), `rank`, `id` and `score`."""
    spark = docs.sparkSession
    counted = [Counter(terms(t)) for t in texts]
    vocabulary = {t: k for k, t in enumerate(sorted(set().union(*counted)))}
    counts = stored(_count_terms(docs, spark.sparkContext.broadcast(vocabulary)))
    n_docs, n_terms = counts.agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = np.zeros(len(vocabulary))
    for r in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a query term
        holding[r["term"]] = r["count"]
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    queries = [(np.array([vocabulary[t] for t in c], np.int64), np.array(list(c.values()), np.int64)) for c in counted]
    shared = spark.sparkContext.broadcast((queries, weights))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        search = Search(queries, len(weights), top)
        for batch in _in_batches_of(TREE_ROWS, batches):
            search.add(_vectors(batch, weights, n_docs, n_terms), batch.column("id").to_numpy())
        for k, (scores, ids) in enumerate(search.best):
            yield pa.RecordBatch.from_arrays([pa.array([k] * len(ids), pa.int32()), pa.array(ids), pa.array(scores)],
                                             ["query", "id", "score"])

    first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return stored(counts.filter(F.size("terms") > 0).mapInArrow(scan, "query int, id long, score long")
                  .withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= top))


def search(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text", top: int = TOP,
           block_chars: int = QUERY_CHARS) -> DataFrame:
    """The `top` documents with the highest scores above 0 for every row of `queries`: the query's id, `rank`,
    the document's id and `score`. Equal scores go by ascending id, documents without an id last.

    Null, empty and term-free texts find nothing and are not found; they don't count in the corpus's statistics.
    Repeated rows count each, on both sides. Other columns are left out. Document ids are whole numbers. Queries are
    searched for in blocks of at most `block_chars` characters, or of one query that is longer."""
    spark = docs.sparkSession
    use_small_batches(spark)
    last = 2 ** 63 - 1  # stands for a missing id
    plain = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(last)).alias("id"), F.col(text).alias("text"))
    numbered = stored(queries.filter(F.length(query_text) > 0).select(
        F.monotonically_increasing_id().alias("number"), F.col(query_id).alias("name"), F.col(query_text).alias("text")))
    chars = numbered.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + 2 * chars // block_chars
    found = spark.createDataFrame([], "number long, rank int, id long, score long")
    for k in range(blocks):
        block = numbered.filter(F.pmod(F.xxhash64("number"), F.lit(blocks)) == k).collect()
        if block:
            numbers = spark.createDataFrame([(n, r["number"]) for n, r in enumerate(block)], "query int, number long")
            found = found.unionByName(_search_block(plain, [r["text"] for r in block], top)
                                      .join(F.broadcast(numbers), "query").select(*found.columns))
    return found.join(numbered.select("number", "name"), "number").select(
        F.col("name").alias(query_id), "rank", F.nullif("id", F.lit(last)).alias(doc_id), "score")
