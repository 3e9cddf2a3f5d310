"""Removal of passages that an earlier document, or an earlier place, already holds.

A passage is a run of whole lines with at least `min_words` words. Lines are hashed. For every
line, the shortest run that starts there and the shortest run that ends there with enough words
are its windows; winnowing keeps the smallest line hash of each window as its fingerprint, so two
texts that share a passage always share a fingerprint. Windows whose fingerprint stands at more
than one place are compared as a whole with the first place that holds the same lines. A line
goes if any window around it stood earlier: windows that start and windows that end at each line
extend a match both ways to the whole repeated run, whichever earlier text continues it.

Only DataFrame functions are used. Tables are joined on hashes, never line by line in pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.common import let, lookup_join, stored

MIN_WORDS = 50


def _windows(docs: DataFrame, doc_id: str, text: str, min_words: int) -> DataFrame:
    """Two windows a line where the document has them: the place (id, document hash, first and last
    line), the fingerprint and the hash of all lines inside."""
    lines = (docs.filter(F.length(text) > 0)
                 .select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("doc"),
                         F.posexplode(F.split(text, "\n")).alias("line", "words"))
                 .select("id", "doc", "line", F.xxhash64(F.trim("words")).alias("hash"),
                         F.regexp_count("words", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n"))
                 .filter("n > 0")
                 .repartition("id", "doc").dropDuplicates(["id", "doc", "line"]))
    of_doc = Window.partitionBy("id", "doc")
    through = F.sum("n").over(of_doc.orderBy("line").rowsBetween(Window.unboundedPreceding, 0))
    counted = (lines.withColumn("through", through).withColumn("before", F.col("through") - F.col("n"))
                    .withColumn("total", F.sum("n").over(of_doc)))
    ahead = of_doc.orderBy("before").rangeBetween(0, min_words - 1)
    behind = of_doc.orderBy("through").rangeBetween(1 - min_words, 0)

    def window(over, whole: Column) -> Column:
        return F.when(whole, F.struct(
            F.min("line").over(over).alias("first"), F.max("line").over(over).alias("last"),
            F.min("hash").over(over).alias("fingerprint"),
            F.xxhash64(F.collect_list("hash").over(over)).alias("content")))

    both = counted.select(
        "id", "doc", window(ahead, F.col("total") - F.col("before") >= min_words).alias("ahead"),
        window(behind, F.col("through") >= min_words).alias("behind")).select(
        "id", "doc", F.explode(F.array_distinct(F.array("ahead", "behind"))).alias("w"))
    return both.filter(F.col("w").isNotNull()).select("id", "doc", "w.*")


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """`id`, `doc` (hash of the text) and `lines`, the sorted numbers of the lines to delete, for each
    document that repeats a passage. Of equal passages the one with the smallest document id, then
    the smallest line number, is the first."""
    windows = stored(_windows(docs, doc_id, text, min_words))
    place = F.struct("id", "doc", "first")
    # Fingerprints with more than one place; the rest of the corpus cannot repeat anything.
    shared = stored(windows.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b"))
                           .filter("a != b").select("fingerprint"))
    candidates = windows.join(shared, "fingerprint", "left_semi")
    first = stored(candidates.groupBy("content").agg(F.min(place).alias("a"), F.max(place).alias("b"))
                             .filter("a != b").select("content", F.col("a").alias("earliest")))
    later = windows.join(first, "content").filter(place != F.col("earliest"))
    return later.groupBy("id", "doc").agg(F.array_sort(F.array_distinct(F.flatten(
        F.collect_set(F.sequence("first", "last"))))).alias("lines"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   min_words: int = MIN_WORDS, removed: str | None = None) -> DataFrame:
    """`docs` with the repeated passages cut out of `text`, and the number of lines cut in a new column
    `removed` if one is named.

    A document of which no word is left is dropped: all of it stands elsewhere. A null or empty text
    has no lines and stays as it is. Rows with equal id and text count as one document, and all of
    them are kept. All other columns are kept."""
    cut = stored(repeated_lines(docs, doc_id, text, min_words)
                 .select(F.xxhash64(F.col("id").cast("string"), "doc").alias("__cut_key"),
                         F.col("lines").alias("__cut_lines")))
    marked = docs.withColumn("__cut_key", F.xxhash64(F.col(doc_id).cast("string"), F.xxhash64(text)))
    joined = lookup_join(marked, cut, ["__cut_key"], "left", F.size("__cut_lines"))
    left = let(F.split(text, "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__cut_lines"),
        lambda i: lines[i]), "\n"))
    out = joined.withColumn(text, F.when(F.col("__cut_lines").isNull(), F.col(text)).otherwise(left))
    out = out.filter(F.col("__cut_lines").isNull() | F.col(text).rlike(r"[^\x20\x09-\x0D]"))
    if removed:
        out = out.withColumn(removed, F.coalesce(F.size("__cut_lines"), F.lit(0)))
    return out.select(*docs.columns, *([removed] if removed and removed not in docs.columns else []))
