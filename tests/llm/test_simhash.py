"""Near-duplicate groups against a comparison of all fingerprints."""

from __future__ import annotations

import random

import xxhash

from emporium.llm import simhash
from emporium.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def near(values, bits):
    return [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= bits]


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_documents_match_a_comparison_of_all(spark):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(200)]
    texts = [None, "", " \n", "one", "One  two", "é É ß", "one two three four"]
    for _ in range(30):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(60, 200))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            base[rng.randrange(len(base))] = "other"
            texts.append(" ".join(base).title())
    rows = list(enumerate(texts)) + [(8, texts[8])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, fp int").repartition(3)
    prints = {i: plain_fingerprint(t) for i, t in rows}
    by_print = groups(near(set(prints.values()), 3), set(prints.values()))
    least = {}
    for i, p in sorted(prints.items()):
        least.setdefault(by_print[p], i)
    got = sorted(tuple(r) for r in simhash.near_duplicates(docs).collect())
    assert got == sorted((i, signed(prints[i]), least[by_print[prints[i]]]) for i, _ in rows)
    assert len({c for *_, c in got}) < len(got) - 10


def test_every_near_pair_meets_at_an_anchor_and_crowded_anchors_are_split(spark, monkeypatch):
    rng = random.Random(1)
    centre = [rng.getrandbits(64) for _ in range(3)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centre for _ in range(150)}
    for block in (4096, 5):
        monkeypatch.setattr(simhash, "HOMES_PER_BLOCK", block)
        frame = spark.createDataFrame([(signed(v),) for v in values], "fp long")
        links = [(a & (1 << 64) - 1, b & (1 << 64) - 1) for a, b in simhash.fingerprint_links(frame).collect()]
        assert groups(links, values) == groups(near(values, 3), values)


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(k, k + 1) for k in range(40)]
    star = [(500, k) for k in range(100, 130)]
    odd = [(None, 3), (3, None), (7, 7), (2, 1), (1, 2)]
    links = spark.createDataFrame(chain + star + odd, "a long, b long")
    want = groups(chain + star, {n for p in chain + star for n in p})
    assert {r["node"]: r["component"] for r in connected_components(links).collect()} == want
    assert connected_components(links.limit(0)).count() == 0


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
