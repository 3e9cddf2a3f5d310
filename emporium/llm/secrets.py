"""Secret scan: find key-like strings and keep those that a random forest takes for secrets.

Every run of sixteen or more key characters is a candidate, and so is every value, of any length and
with any marks, that is assigned to a name such as password or api_key. The forest judges it by its length,
how often the kind of character changes, how much of it common words cover, the path it was found
at and the words before it. It is trained on labelled findings.

Only DataFrame functions and Spark's own random forest are used.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import let

RUN = r"[A-Za-z0-9+/_-]{16,}"
NAME = r"(?i:key|token|secret|passw|password|passwd|passphrase|pwd|credential|credentials)"
# A value ends at its quote, or without quotes at white space or a separator. \x01 stands for an assignment
# in the words before; cleaned texts don't hold it.
_ASSIGNED = rf"(?:(?<={NAME}[\"']?[=:])|(?<=\x01))"
FOUND = rf"(?<={NAME}[\"']?[=:][\"']|\x01[\"'])[^\s\"']+|{_ASSIGNED}[^\s\"',;&]+|{RUN}"
MAX_FINDINGS = 10_000    # labelled findings of either label that the forest is trained on, at most
DICTIONARY_WORDS = 300
# Formats of well-known keys.
KNOWN = (r"^((AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|[sr]k_(live|test)_[A-Za-z0-9]{16,}"
         r"|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|glpat-[A-Za-z0-9_-]{20,})$")
FEATURES = ["length", "digits", "capitals", "changes", "covered", "named", "assigned", "sample_path"]


def candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """`doc_id`, `path`, `word` (its number in the text, from 0), `before` (the two words before it and what
    precedes it in its own word) and `candidate`. A word may hold several. Null and empty texts have none."""
    words = F.split(F.trim(F.regexp_replace(F.col(text), r"[\x00-\x20]+", " ")), " ")

    def of_word(w: Column, x: Column, i: Column) -> Column:
        last = F.coalesce(F.get(w, i - 1), F.lit(""))
        named = F.when(last.rlike("[=:]$"), F.concat_ws(" ", F.get(w, i - 2), last).rlike(rf"{NAME}[\"']? ?[=:]$"))
        marked = F.when(named, F.concat(F.lit("\x01"), x)).otherwise(x)
        held = (F.length(x) >= 16) & x.rlike(RUN) | x.rlike(rf"{NAME}[\"']?[=:]")
        held = held | F.coalesce(named, F.lit(False))
        return F.when(held, let(marked, lambda m: let(F.split(m, FOUND), lambda between: F.transform(
            F.regexp_extract_all(m, F.lit(FOUND), F.lit(0)), lambda run, k: F.struct(
                i.alias("word"), F.concat_ws(" ", F.get(w, i - 2), F.get(w, i - 1), F.translate(
                    F.get(between, k), "\x01", "")).alias("before"), run.alias("candidate"))))))

    found = let(words, lambda w: F.flatten(F.filter(F.transform(w, lambda x, i: of_word(w, x, i)),
                                                    lambda f: f.isNotNull())))
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(path).cast("string").alias("path"),
                        F.explode(found).alias("f")).select("doc_id", "path", "f.*"))


def labelled_by_format(found: DataFrame) -> DataFrame:
    """Candidates with `label`, for corpora without labelled findings.

    Known key formats, and values with letters and digits that are assigned to a credential's name, count as
    secrets (1); unassigned words, numbers and paths do not (0). The format of all others tells neither (null)."""
    c, before = F.col("candidate"), F.col("before")
    assigned = before.rlike(rf"{NAME}[\"']? ?[=:] ?[\"']?$")
    secret = c.rlike(KNOWN) | assigned & c.rlike("[0-9]") & c.rlike("[A-Za-z]") & (F.length(c) >= 8)
    harmless = ~assigned & c.rlike("^([A-Z]?[a-z]+|[A-Z]+|[0-9]+)([-_/+]+([A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[-_/+]*$")
    return found.withColumn("label", F.when(secret, 1).when(harmless, 0))


def common_words(docs: DataFrame, text: str = "text", n: int = DICTIONARY_WORDS) -> list[str]:
    """The `n` words of three to eight small letters that most documents hold."""
    words = F.array_distinct(F.regexp_extract_all(F.col(text), F.lit(r"\b[a-z]{3,8}\b"), F.lit(0)))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(n).collect()]


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Candidates with the numbers that the forest sees."""
    c, before = F.col("candidate"), F.lower(F.coalesce("before", F.lit("")))
    size = F.length(c)

    def share(pattern: str) -> Column:
        return F.regexp_count(c, F.lit(pattern)) / size

    # Longest first, so that a word is not cut short by its own beginning.
    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    change = "(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"
    numbers = {
        "length": size, "digits": share("[0-9]"), "capitals": share("[A-Z]"), "changes": share(change),
        "covered": 1 - F.length(F.regexp_replace(F.lower(c), known, "")) / size,
        "named": before.rlike("key|token|secret|passw|pwd|auth|credential|bearer"),
        "assigned": before.rlike("[=:][ \"']*$"),
        "sample_path": F.lower(F.coalesce("path", F.lit(""))).rlike("test|example|sample|fixture|mock|docs?/"),
    }
    return found.select("*", *[numbers[f].cast("double").alias(f) for f in FEATURES])


def fit_forest(findings: DataFrame, dictionary: list[str], max_findings: int = MAX_FINDINGS) -> PipelineModel | None:
    """Train on findings with the columns of `candidates` and `label` (1: a secret).

    Of each label at most `max_findings`, picked by hash, are used. Rows without a candidate or a label
    are left out. Without a secret among them there is nothing to learn from, and the result is None."""
    usable = findings.filter(F.col("candidate").isNotNull() & F.col("label").isNotNull())
    order = [F.xxhash64("candidate", "before"), "candidate", "before", "path"]
    picked = [usable.filter(F.col("label") == k).select("candidate", "before", "path", F.lit(float(k)).alias("label"))
                    .orderBy(*order).limit(max_findings) for k in (0, 1)]
    if picked[1].isEmpty():
        return None
    rows = with_features(picked[0].unionByName(picked[1]), dictionary)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=7, labelCol="label", featuresCol="features")
    return PipelineModel([vectors, forest.fit(vectors.transform(rows))])


def scan_secrets(docs: DataFrame, forest: PipelineModel | None, dictionary: list[str], doc_id: str = "doc_id",
                 text: str = "text", path: str = "source", accept: float = 0.5) -> DataFrame:
    """One row per secret: `doc_id`, `word`, `before`, `candidate` and the forest's `score`, for candidates
    that score at least `accept`. Repeated documents are reported as often as they stand. Without a forest,
    no candidate is taken for a secret."""
    found = with_features(candidates(docs, doc_id, text, path), dictionary)
    if forest is None:
        return found.filter(F.lit(False)).select("doc_id", "word", "before", "candidate", F.lit(0.0).alias("score"))
    judged = forest.transform(found)
    return (judged.withColumn("score", vector_to_array("probability")[1]).filter(F.col("score") >= accept)
                  .select("doc_id", "word", "before", "candidate", "score"))
