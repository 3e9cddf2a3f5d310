"""SimHash near-duplicate detection by anchor-point covering.

A document's fingerprint is the bitwise majority of the hashes of its word shingles. Two
fingerprints that differ in at most three of 64 bits differ in at most one bit of one half.
The anchors of a half are the codewords of the Hamming code of length 31 (its last bit is left
out): every value lies within one bit of exactly one anchor, its home. A fingerprint is copied
to every anchor within the covering radius (1) plus the half's threshold (1), so a near pair
always meets at the home of either one, where all its 64 bits are compared.

Equal fingerprints are compared once. An anchor that is home to very many of them is split into
blocks of homes, each compared with all members, and each task reports links that connect what
is near, not all near pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import lookup_join, stored, use_small_batches
from emporium.llm.components import connected_components

MAX_BITS = 3            # the covering below is built for this distance
HOMES_PER_BLOCK = 4096  # homes compared with an anchor's members in one task
SEED = 42

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)[:, ::-1].astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text, as a signed 64-bit integer.

    ASCII letters are lower-cased and words are split at ASCII white space. Repeated shingles
    count each time; fewer words than a shingle make one shingle; no words give zero."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype="<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    value = 0
    for k in range(8):
        ones = np.bincount(octets[:, k], minlength=256) @ _BITS
        for bit in np.flatnonzero(2 * ones > len(hashes)):
            value |= 1 << (8 * k + int(bit))
    return value - (1 << 64) if value >> 63 else value


def _syndromes() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of every 16-bit value as the lower and the upper part of a 31-bit word."""
    low, high = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
    values = np.arange(1 << 16)
    for bit in range(16):
        low ^= np.where(values >> bit & 1, bit + 1, 0)
        if bit < 15:
            high ^= np.where(values >> bit & 1, bit + 17, 0)
    return low, high


_LOW, _HIGH = _syndromes()


def _flips() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the bit patterns leading to the anchors within two bits; the first leads
    home. Unused places repeat the first and are marked."""
    flips, used = np.zeros((32, 16), np.int64), np.zeros((32, 16), bool)
    used[0, 0] = True
    for s in range(1, 32):
        pairs = [(i, i ^ s) for i in range(1, 32) if i < i ^ s]
        flips[s] = [1 << s - 1, *((1 << i - 1) | (1 << j - 1) for i, j in pairs)]
        used[s] = True
    return flips, used


_FLIPS, _USED = _flips()


def anchor_rows(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor key, index of the fingerprint, and whether the anchor is its home."""
    keys, index, home = [], [], []
    for half in (0, 1):
        word = fingerprints.astype(np.uint64) >> np.uint64(32 * half) & np.uint64(0x7FFFFFFF)
        word = word.astype(np.int64)
        syndrome = _LOW[word & 0xFFFF] ^ _HIGH[word >> 16]
        used = _USED[syndrome]
        keys.append((word[:, None] ^ _FLIPS[syndrome])[used] | half << 31)
        rows, place = np.nonzero(used)
        index.append(rows)
        home.append(place == 0)
    return np.concatenate(keys), np.concatenate(index), np.concatenate(home)


def near_links(members: np.ndarray, homes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect every member and home to all homes within `max_bits`, directly or
    through each other; at most one a member and one a home."""
    links: list[tuple[int, int]] = []
    root = np.arange(len(homes))
    step = max(1, 1_000_000 // len(homes))
    for k in range(0, len(members), step):
        part = members[k:k + step]
        near = np.bitwise_count(part[:, None] ^ homes[None, :]) <= max_bits
        linked = near.any(axis=1)
        part, near = part[linked], near[linked]
        first = near.argmax(axis=1)
        links += zip(part.tolist(), homes[first].tolist())
        for f in np.unique(first):
            roots = np.unique(root[near[first == f].any(axis=0)])
            links += ((int(homes[f]), int(homes[r])) for r in roots if r != root[f])
            root[np.isin(root, roots)] = roots[0]
    return [(a, b) for a, b in links if a != b]


def _to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        values = batch["fp"].to_numpy()
        for k in range(0, len(values), 20_000):
            key, index, home = anchor_rows(values[k:k + 20_000])
            yield pd.DataFrame({"anchor": key, "fp": values[k:k + 20_000][index], "home": home})


def _compare(max_bits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, homes = None, np.zeros(0, np.uint64)  # of the group that the last batch ended in
        for batch in batches:
            if batch.empty:
                continue
            keys = list(zip(batch["anchor"].to_numpy()[[0, -1]], batch["block"].to_numpy()[[0, -1]]))
            fp, home = batch["fp"].to_numpy().astype(np.uint64), batch["home"].to_numpy()
            new = np.flatnonzero((np.diff(batch["anchor"].to_numpy()) != 0)
                                 | (np.diff(batch["block"].to_numpy()) != 0)) + 1
            starts, ends = np.r_[0, new], np.r_[new, len(fp)]
            if keys[0] != group:
                homes = homes[:0]
            n_homes = np.add.reduceat(home.astype(np.int64), starts)
            todo = (n_homes > 0) & (ends - starts > 1)
            todo[0] |= len(homes) > 0
            links: list[tuple[int, int]] = []
            for g in np.flatnonzero(todo):
                own = fp[starts[g]:ends[g]]
                held = own[home[starts[g]:ends[g]]]
                if g == 0 and len(homes):
                    held = np.concatenate([homes, held])
                links += near_links(own, held, max_bits)
            last = fp[starts[-1]:][home[starts[-1]:]]
            homes = np.concatenate([homes, last]) if len(starts) == 1 else last
            group = keys[1]
            ends_of = np.array(links, dtype=np.uint64).reshape(-1, 2).astype(np.int64)
            yield pd.DataFrame({"a": ends_of[:, 0], "b": ends_of[:, 1]})
    return run


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links `a`, `b` that connect all distinct fingerprints (column `fp`) within `max_bits`."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"anchors cover distances up to {MAX_BITS} bits")
    rows = fingerprints.mapInPandas(_to_anchors, "anchor long, fp long, home boolean")
    crowded = stored(rows.filter("home").groupBy("anchor").count()
                         .filter(F.col("count") > HOMES_PER_BLOCK)
                         .select("anchor", F.ceil(F.col("count") / HOMES_PER_BLOCK).cast("int")
                                            .alias("blocks")))
    if crowded.isEmpty():
        placed = rows.withColumn("block", F.lit(0))
    else:
        own = F.pmod(F.xxhash64("fp"), F.coalesce("blocks", F.lit(1))).cast("int")
        placed = (lookup_join(rows, crowded, ["anchor"], "left")
                  .withColumn("own", own)
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
                  .withColumn("home", F.col("home") & (F.col("own") == F.col("block"))))
    return (placed.select("anchor", "block", "fp", "home")
                  .repartition("anchor", "block")
                  .sortWithinPartitions("anchor", "block", F.desc("home"))
                  .mapInPandas(_compare(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `fingerprint` (signed) and `component_id`, the smallest
    id that is reachable through fingerprints at most `max_bits` apart.

    A null or empty text has fingerprint zero and is linked like any other. Repeated rows are
    returned as often as they stand; a null id is kept and never names a component unless all
    ids of the component are null. Other columns of `docs` are ignored."""
    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    use_small_batches(docs.sparkSession)
    marked = stored(docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text)).alias("fp")))
    smallest = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("least_id")))
    groups = connected_components(fingerprint_links(smallest.select("fp"), max_bits))
    joined = smallest.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    heads = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = stored(joined.join(heads, "component").select("fp", "component_id"))
    return marked.join(named, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")
