"""Best-fit packing of documents into training sequences of fixed capacity.

Documents longer than a sequence are cut into pieces; nothing is dropped. Pieces are spread over
shards by hash, and each shard packs its own: longest first, each into the open sequence that it
fills best. Open sequences are ordered by the room they have left and carry bitmaps of the sources
and duplicate clusters inside. Where the tightest sequence conflicts, the search goes on to its
successor until one is compatible, so no sequence holds two members of a duplicate cluster, nor two
documents of one source where a source is given.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters, some 4,000 tokens. Every document of a source needs a sequence of its own, so where a third
# of all documents share a source, many sequences stay partly empty.
CAPACITY = 16_384
SHARD_CHARS = 4_000_000    # text packed by one call, on average

PACKS = "pack_id string, doc_ids array<long>, starts array<int>, lengths array<int>, " \
        "n_chars int, texts array<string>"


def best_fit(pieces: list[tuple[int, int, int]], capacity: int) -> list[list[int]]:
    """Sequences as lists of indexes into `pieces`, which hold (length, source, cluster) each. A negative
    source or cluster conflicts with nothing."""
    bins: list[list[int]] = []
    marks: list[tuple[int, int]] = []      # bitmaps of sources and clusters
    by_room: list[tuple[int, int]] = []    # (room left, bin)
    for i in sorted(range(len(pieces)), key=lambda k: (-pieces[k][0], k)):
        length, source, cluster = pieces[i]
        own = (1 << source if source >= 0 else 0, 1 << cluster if cluster >= 0 else 0)
        at = bisect_left(by_room, (length, -1))
        while at < len(by_room):
            room, b = by_room[at]
            if not (marks[b][0] & own[0] or marks[b][1] & own[1]):
                break
            at += 1
        if at < len(by_room):
            by_room.pop(at)
            bins[b].append(i)
            marks[b] = (marks[b][0] | own[0], marks[b][1] | own[1])
        else:
            room, b = capacity, len(bins)
            bins.append([i])
            marks.append(own)
        if room > length:
            insort(by_room, (room - length, b))
    return bins


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str | None = "source",
                   cluster: str | None = None, capacity: int = CAPACITY,
                   shard_chars: int = SHARD_CHARS) -> DataFrame:
    """One row per sequence: `pack_id`, the ids of its documents, where each piece starts in its document
    and how long it is (in characters), the sequence's length, and the pieces' texts.

    `source` and `cluster` name columns that may stand only once in a sequence; null values conflict
    with nothing. Without a cluster column, documents with equal words are one cluster. Null and
    empty texts take no room and are not packed. Repeated rows are packed as often as they stand.
    Full pieces of a long document are sequences of their own; its last piece is packed like a
    document. Other columns are ignored."""
    if capacity < 1:
        raise ValueError("capacity must be positive")
    same = F.xxhash64(F.lower(F.regexp_replace(text, r"\s+", " "))) if cluster is None else F.xxhash64(cluster)
    rows = docs.filter(F.length(text) > 0).select(
        F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"),
        (F.when(F.col(source).isNotNull(), F.xxhash64(source)) if source else F.lit(None).cast("long")).alias("source"),
        (same if cluster is None else F.when(F.col(cluster).isNotNull(), same)).alias("cluster"))
    chars = docs.agg(F.coalesce(F.sum(F.length(text)), F.lit(0))).first()[0]
    shards = 1 + chars // shard_chars

    def pack(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["id", "text"], kind="stable", na_position="first")
        ids = [None if pd.isna(x) else int(x) for x in shard["id"]]
        texts = shard["text"].tolist()
        numbers = [shard[c].astype("Int64").factorize()[0].tolist() for c in ("source", "cluster")]
        whole, rest = [], []  # (row, start, length)
        for row, t in enumerate(texts):
            for start in range(0, len(t), capacity):
                piece = (row, start, min(capacity, len(t) - start))
                (whole if piece[2] == capacity else rest).append(piece)
        bins = [[p] for p in whole] + [[rest[i] for i in b] for b in best_fit(
            [(n, numbers[0][row], numbers[1][row]) for row, _, n in rest], capacity)]
        return pd.DataFrame({
            "pack_id": [f"{key[0]}-{k}" for k in range(len(bins))],
            "doc_ids": [[ids[row] for row, _, _ in b] for b in bins],
            "starts": [[s for _, s, _ in b] for b in bins], "lengths": [[n for _, _, n in b] for b in bins],
            "n_chars": [sum(n for _, _, n in b) for b in bins],
            "texts": [[texts[row][s:s + n] for row, s, n in b] for b in bins]})

    shard = F.pmod(F.xxhash64("id", "text"), F.lit(shards)).alias("shard")
    return rows.groupBy(shard).applyInPandas(pack, PACKS)
