"""Near-duplicate embeddings: sorted projection passes.

Each pass gives every vector the signs of its products with 63 random directions, joined to one number,
and sorts the vectors by it. Similar vectors agree on the first signs more often than others, so they
come to stand close together; each is compared with the 128 to 255 rows after it. Pairs that are
verified are united across passes. The number of passes follows from the number of vectors.

Groups may be larger than a window, so the links within them are counted afterwards. Members within half the
linking angle of their group's mean direction are all linked with each other, which needs no comparison.
The others are compared with every member of their group, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import lookup_join, stored
from emporium.llm.components import connected_components
from emporium.llm.vectors import finite, matrix, usual_length

COSINE = 0.95
WINDOW = 128
SLICE_ROWS = 100_000   # rows sorted and compared by one task
BLOCK_ROWS = 1024      # rows of a group compared with as many others at once
BITS = 63
MISS = 0.01            # share of pairs at the threshold that no pass may bring together


def passes_needed(rows: int, cosine: float = COSINE, window: int = WINDOW, miss: float = MISS) -> int:
    """Passes after which a pair at the threshold has shared a window but for a chance of `miss`.

    A window holds vectors that agree on about log2(rows / window) signs, and each sign of such a pair
    agrees with the chance 1 - angle / pi."""
    signs = max(1.0, math.log2(max(2, rows / window)))
    together = (1 - math.acos(cosine) / math.pi) ** signs
    return math.ceil(math.log(miss) / math.log1p(-together))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _with_sort_keys(rows: DataFrame, passes: int, size: int) -> DataFrame:
    """`row`, `vector` scaled to length 1, and one sort key per pass."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = np.random.default_rng(11).standard_normal((passes, size, BITS))
        weights = np.int64(1) << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            units = _unit(matrix(batch.column("vector")))
            found = np.stack([(units @ d > 0) @ weights for d in directions], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(list(units)), pa.array(list(found))], ["row", "vector", "keys"])

    return rows.mapInArrow(keys, "row long, vector array<double>, keys array<long>")


def _united(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the smallest row reachable."""
    least = linked.argmax(axis=1)
    while True:
        lower = np.where(linked, least, len(least)).min(axis=1)
        if (lower == least).all():
            return least
        least = lower


def _neighbours(cosine: float, window: int):
    """Links of each sorted slice as (row, smallest row in reach within its window)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, vectors = np.empty(0, np.int64), None
        last = False
        source = iter(batches)
        while not last:
            batch = next(source, None)
            last = batch is None
            if batch is not None and batch.num_rows:
                new = matrix(batch.column("vector"))
                rows = np.concatenate([rows, batch.column("row").to_numpy()])
                vectors = new if vectors is None else np.concatenate([vectors, new])
            done, links = 0, []
            while done < len(rows) and (last or len(rows) - done >= 2 * window):
                near = vectors[done:done + 2 * window]
                linked = near @ near.T >= cosine
                np.fill_diagonal(linked, True)
                if linked.sum() > len(near):
                    least, ids = _united(linked), rows[done:done + 2 * window]
                    ends = least != np.arange(len(near))
                    links.append(np.stack([ids[ends], ids[least[ends]]]))
                done += window
            if done:
                rows, vectors = rows[done:], vectors[done:]
            if links:
                a, b = np.concatenate(links, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return compare


def linked_groups(keyed: DataFrame, passes: int, rows: int, cosine: float = COSINE,
                  window: int = WINDOW) -> DataFrame:
    """`node` and `component` (its smallest row) of every vector that a pass linked with another.

    Equal keys are shuffled anew in each pass, so that a large group of copies, which fills many slices,
    is joined across their borders."""
    slices = 1 + rows // SLICE_ROWS
    found = None
    for k in range(passes):
        links = (keyed.select("row", "vector", F.col("keys")[k].alias("key"), F.xxhash64("row", F.lit(k)).alias("mix"))
                 .repartitionByRange(slices, "key", "mix").sortWithinPartitions("key", "mix")
                 .select("row", "vector").mapInArrow(_neighbours(cosine, window), "a long, b long"))
        links = stored(links)
        found = links if found is None else found.unionByName(links)
    return connected_components(found)


def _links_in_groups(keyed: DataFrame, groups: DataFrame, cosine: float) -> DataFrame:
    """`row`, `component` and `n_links` for every member of a group."""
    members = stored(keyed.select("row", "vector").join(groups.withColumnRenamed("node", "row"), "row"))
    means = stored(members.groupBy("component").agg(
        F.count(F.lit(1)).alias("members"),
        vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias("mean")))
    product = F.aggregate(F.zip_with("vector", "mean", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    length = F.sqrt(F.aggregate("mean", F.lit(0.0), lambda s, x: s + x * x))
    half = math.cos(math.acos(cosine) / 2) + 1e-9
    placed = stored(lookup_join(members, means, ["component"], "inner", F.size("mean"))
                    .select("row", "component", "members", (product >= half * length).alias("core"), "vector"))
    # members of the core are linked with each other; all others are compared with the whole group
    loose = stored(placed.groupBy("component").agg(F.count_if("core").alias("cores"), F.count_if(~F.col("core"))
                                                   .alias("loose"), F.first("members").alias("members")))
    counted = (lookup_join(placed.drop("members", "vector"), loose, ["component"], "inner")
               .select("row", "component", F.when(F.col("core"), F.col("cores") - 1).otherwise(0).alias("n_links")))
    apart = loose.filter("loose > 0").select("component", (1 + F.floor(F.col("members") / BLOCK_ROWS)).alias("blocks"))
    blocks = stored(lookup_join(placed, stored(apart), ["component"], "inner")
                    .groupBy("component", "core", F.pmod(F.xxhash64("row"), F.col("blocks")).alias("block"))
                    .agg(F.collect_list("row").alias("rows"), F.flatten(F.collect_list("vector")).alias("vectors")))
    others = blocks.select("component", F.col("core").alias("in_core"), F.col("rows").alias("others"),
                           F.col("vectors").alias("other_vectors"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                a, b = np.array(pair["rows"]), np.array(pair["others"])
                linked = (np.reshape(pair["vectors"], (len(a), -1)) @ np.reshape(pair["other_vectors"], (len(b), -1)).T
                          >= cosine) & (a[:, None] != b)
                rows, sums = a, linked.sum(axis=1)
                if pair["in_core"]:  # the core's members don't look for loose ones themselves
                    rows, sums = np.concatenate([a, b]), np.concatenate([sums, linked.sum(axis=0)])
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(sums.astype(np.int64))], ["row", "n_links"])

    compared = (blocks.filter(~F.col("core")).join(others, "component")
                .select("rows", "vectors", "in_core", "others", "other_vectors")
                .mapInArrow(compare, "row long, n_links long")
                .withColumn("component", F.lit(None).cast("long")))
    return (counted.unionByName(compared.select("row", "component", "n_links")).groupBy("row")
            .agg(F.max("component").alias("component"), F.sum("n_links").alias("n_links")))


def group_embeddings(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", cosine: float = COSINE,
                     window: int = WINDOW) -> DataFrame:
    """One row per row of `df`: its id, `n_links` (other rows of its group with a cosine of at least `cosine`),
    `component_id` (the smallest id of its group, itself included) and `kept` (whether it has that id).

    Vectors that are null, empty or zero, hold null or non-finite numbers, or are not as long as most
    are linked with nothing. So are rows without an id, which are kept. Rows that share an id are rows of their own.
    Other columns are left out, whatever their names. An empty table gives no rows."""
    rows = stored(df.select(F.monotonically_increasing_id().alias("row"), F.col(vec_id).alias("id"),
                            F.col(vector).cast("array<double>").alias("vector")))
    usable = rows.filter(finite("vector") & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
    size = usual_length(usable, "vector")
    usable = usable.filter(F.size("vector") == size)
    n = usable.count()
    passes = passes_needed(n, cosine, window)
    keyed = stored(_with_sort_keys(usable.select("row", "vector"), passes, size))
    groups = linked_groups(keyed, passes, n, cosine, window)
    links = stored(_links_in_groups(keyed, groups, cosine))
    named = rows.select("row", "id").join(links, "row", "left")
    least = stored(named.filter("component is not null").groupBy("component").agg(F.min("id").alias("first_id")))
    own = F.coalesce("first_id", "id")
    return lookup_join(named, least, ["component"], "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        own.alias("component_id"), F.coalesce(own == F.col("id"), F.lit(True)).alias("kept"))
