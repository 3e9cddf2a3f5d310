"""Quality rules: simple measures of each text, and lines that a host repeats on many pages.

Lines are normalised (case, digits and white space) and hashed. For every host, the distinct
documents that hold a line are counted; copies of one text count once. Lines above the limit are
navigation, notices and the like: they are cut from the texts, and a document that loses more
than half of its words is rejected.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import let, lookup_join, stored

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 10            # fewer words are no document
MAX_REPEATED_PERCENT = 20  # of words in repeated windows
REPEAT_WINDOW = 5
MAX_LINE_DOCS = 19        # a line in more distinct documents of a host is frequent, however large the host
MIN_LEFT = 0.5            # share of its words that a document must keep


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words inside windows of `window` words that stand twice or more in the array.

    Windows are compared by a 64-bit hash. Only texts with a repeated window are sorted."""
    def of_hashes(h: Column) -> Column:
        places = F.transform(F.sequence(F.lit(0), F.size(h) - window),
                             lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(window)]))
        return F.when(F.size(h) < window, F.lit(0)).otherwise(let(places, covered))

    def covered(at: Column) -> Column:
        ranked = F.array_sort(F.transform(at, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(at)) == F.size(at), F.lit(0)).otherwise(let(ranked, union))

    def union(r: Column) -> Column:
        twice = F.filter(r, lambda x, j: F.coalesce(F.get(r, j - 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(r, j + 1)["h"] == x["h"], F.lit(False)))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, j: F.least(F.lit(window), F.coalesce(F.get(s, j + 1) - x, F.lit(window)))),
            F.lit(0), lambda a, b: a + b))

    return let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes).cast("long")


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the measures of each text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and
    `n_repeat_words`. A null text has no words, characters or lines."""
    whole = F.coalesce(F.col(text), F.lit(""))
    # split() leaves an empty string at an end that is white space
    words = F.filter(F.split(whole, SPACE), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD))

    def of_words(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"),
                        F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
                        repeated_words(w).alias("n_repeat_words"))

    return (docs.withColumn("__words", let(words, of_words))
                .withColumn("n_words", F.col("__words.n_words"))
                .withColumn("word_chars", F.col("__words.word_chars"))
                .withColumn("n_symbols", F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"))
                .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
                            .cast("long"))
                .withColumn("n_repeat_words", F.col("__words.n_repeat_words")).drop("__words"))


def _lines(docs: DataFrame) -> DataFrame:
    """The lines with a word of (host, text): their document's hash, their number in it and their own hash."""
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower("line"), r"[0-9]+", "0"), SPACE, " "))
    return (docs.filter("length(text) > 0")
                .select("host", F.xxhash64("text").alias("doc"),
                        F.posexplode(F.split("text", "\n")).alias("at", "line"))
                .filter(F.col("line").rlike(WORD))
                .select("host", "doc", "at", F.xxhash64(plain).alias("hash")))


def frequent_lines(docs: DataFrame, max_docs: int = MAX_LINE_DOCS) -> DataFrame:
    """`host` and `hash` of the lines that stand in more than `max_docs` of the host's distinct documents."""
    held = _lines(docs).groupBy("host", "hash", "doc").agg(F.lit(1).alias("one"))
    return held.groupBy("host", "hash").count().filter(F.col("count") > max_docs).select("host", "hash")


def cut_frequent_lines(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """`docs` with the lines that are frequent on their host cut from `text`.

    Documents without a host share one. All rows and columns are kept; a text that held nothing else
    is left empty."""
    place = F.coalesce(F.col(host).cast("string"), F.lit(""))
    own = docs.select(place.alias("host"), F.col(text).alias("text"))
    frequent = stored(frequent_lines(own))
    cuts = stored(lookup_join(_lines(own), frequent, ["host", "hash"], "left_semi")
                  .groupBy(F.xxhash64("host", "doc").alias("__key"))
                  .agg(F.array_sort(F.collect_set("at")).alias("__cuts")))

    def between(lines: Column) -> Column:
        edges = F.concat(F.array(F.lit(-1)), F.col("__cuts"), F.array(F.size(lines)))
        return let(edges, lambda e: F.flatten(F.transform(
            F.sequence(F.lit(0), F.size("__cuts")),
            lambda k: F.slice(lines, F.get(e, k) + 2, F.get(e, k + 1) - F.get(e, k) - 1))))

    left = F.array_join(let(F.split(text, "\n"), between), "\n")
    return (lookup_join(docs.withColumn("__key", F.xxhash64(place, F.xxhash64(text))), cuts, ["__key"], "left",
                        F.size("__cuts"))
            .withColumn(text, F.when(F.col("__cuts").isNull(), F.col(text)).otherwise(left))
            .select(*docs.columns))


def apply_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row per row of `docs`: `doc_id`, the measures, `base_failed` (too short, or too much of it
    repeats), `frequent_words` (words in lines that are frequent on its host), `kept`, and `text` without
    those lines.

    The measures are of the text as given; `kept` also asks that enough of its words are left. Rows with
    equal text count as one document of their host, and all of them are returned. Other columns are ignored."""
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), F.col(text).alias("text"))
    out = cut_frequent_lines(with_measures(own), host="host").withColumn(
        "n_left", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    depleted = F.col("n_left") < MIN_LEFT * F.col("n_words")
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      failed.alias("base_failed"), (F.col("n_words") - F.col("n_left")).alias("frequent_words"),
                      (~failed & ~depleted).alias("kept"), "text")
