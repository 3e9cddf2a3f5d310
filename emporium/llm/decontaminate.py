"""Benchmark decontamination: find and remove passages of test items in training texts.

The test items' windows of ten consecutive words form a hash set that is broadcast in blocks of
bounded size; every document is scanned once per block, and the findings are stored between blocks, so
that a task never holds more than one. A document's words are looked up in the
items' vocabulary first, and only where ten words in a row are known is the window itself verified.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import stored, use_small_batches

WINDOW = 10
BLOCK_CHARS = 4_000_000  # text of test items that is broadcast at once; a Python worker needs some 150 MB for it

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
HITS = "n_words long, items array<string>, words array<struct<first:int,last:int>>, " \
       "chars array<struct<first:int,last:int>>"


def lower_ascii(text: str | None) -> str:
    return (text or "").encode("utf-8", "replace").lower().decode()


def item_windows(items: list[tuple[str, str]], window: int = WINDOW) -> dict[int, dict[tuple, tuple[str, ...]]]:
    """For each window length, the items that hold each window. An item with fewer words than a window
    is one window of its own length; an item without words has none."""
    found: dict[int, dict[tuple, set[str]]] = {}
    for item, text in items:
        words = WORD.findall(lower_ascii(text))
        n = min(window, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            found.setdefault(n, {}).setdefault(tuple(words[k:k + n]), set()).add(item)
    return {n: {w: tuple(sorted(x)) for w, x in of.items()} for n, of in found.items()}


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans (last included) without overlaps."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


class Scanner:
    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.windows = item_windows(items, window)
        self.known = {w for of in self.windows.values() for words in of for w in words}

    def scan(self, text: str | None) -> tuple[int, set[str], list[tuple[int, int]]]:
        """Number of words, items found, and the spans of words inside any window."""
        words = WORD.findall(lower_ascii(text))
        items: set[str] = set()
        spans: list[tuple[int, int]] = []
        if words and self.windows:
            known = np.fromiter(map(self.known.__contains__, words), bool, len(words))
            sums = np.concatenate([[0], np.cumsum(known)])
            for n, windows in self.windows.items():
                for k in np.flatnonzero(sums[n:] - sums[:-n] == n).tolist():
                    if found := windows.get(tuple(words[k:k + n])):
                        items.update(found)
                        spans.append((k, k + n - 1))
        return len(words), items, merged(spans)


def char_spans(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The characters from the first to the last word of each span."""
    places = [m.span() for m in WORD.finditer(lower_ascii(text))]
    return [(places[a][0], places[b][1] - 1) for a, b in spans]


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = WINDOW, result: str = "leaks",
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """`docs` with a struct column `result`: `n_words`, the `items` found (ids as strings, sorted), and the
    hit spans counted in `words` and in `chars`.

    Null texts have no words on either side; an empty benchmark finds nothing. Rows and other columns
    stay as they are. An item's id may be null or repeated; null ids are not reported, but hit."""
    spark = docs.sparkSession
    use_small_batches(spark)
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text).alias("text")).filter("length(text) > 0")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + chars // block_chars
    out = docs.withColumn(result, F.lit(None).cast(f"struct<{HITS}>"))
    for block in range(blocks):
        if block:
            out = stored(out)
            shared.unpersist()
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(Scanner([(r["item"], r["text"]) for r in rows], window))
        out = out.withColumn(result, _scan(shared)(F.col(text), F.to_json(result) if block else F.lit(None)
                                                   .cast("string")))
    return out


def _scan(shared):
    import json

    @F.pandas_udf(HITS)
    def scan(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, earlier in batches:
            rows = []
            for text, before in zip(texts, earlier):
                n, items, spans = shared.value.scan(text)
                if before:  # found by the blocks of items scanned so far
                    old = json.loads(before)
                    items |= set(old["items"])
                    spans = merged(spans + [(s["first"], s["last"]) for s in old["words"]])
                places = char_spans(text, spans) if spans else []
                rows.append((n, sorted(items - {""}), *([{"first": a, "last": b} for a, b in x]
                                                        for x in (spans, places))))
            yield pd.DataFrame(rows, columns=["n_words", "items", "words", "chars"])
    return scan.asNondeterministic()  # so that a filter on the result doesn't scan again


def leak_report(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: word counts, items found and a digest of their ids."""
    hits = find_leaks(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), benchmark)
    n_hit = F.aggregate("leaks.words", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return hits.select(
        "doc_id", F.col("leaks.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with every hit span cut out of `text`; a document of which no word is left is dropped.

    Documents without a hit keep their text to the letter, null and empty ones included."""
    hits = find_leaks(docs, benchmark, text, result="__leaks")
    whole, spans = F.col(text), F.col("__leaks.chars")
    first = lambda i: F.coalesce(F.get(spans, i - 1)["last"] + 1, F.lit(0))
    end = lambda i: F.coalesce(F.get(spans, i)["first"], F.length(whole))
    left = F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), lambda i: whole.substr(
        first(i) + 1, end(i) - first(i))), "")
    hits = hits.withColumn(text, F.when(F.size(spans) > 0, left).otherwise(whole))
    return hits.filter((F.size(spans) == 0) | F.col(text).rlike(WORD.pattern)).select(*docs.columns)
