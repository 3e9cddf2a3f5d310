"""The corpus pipeline: from raw documents to packed training sequences.

Every stage is a function of (spark, docs, folder) and works on all that the stage before it kept.
`folder` holds the tables `documents`, `labels` and `benchmark`. All stages but the last return the
columns of the documents. Texts without a word are judged by the labels of such texts; at most one of them
passes the near-duplicate stage. Of a row that is repeated exactly one stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import decontaminate, line_dedup, packing, quality_votes, simhash
from emporium.llm.common import lookup_join, stored
from emporium.llm.queries import held_out, table


def _measured(docs: DataFrame) -> DataFrame:
    """Documents with `n_chars` brought up to date after their texts changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_votes.fit(docs, table(spark, folder, "labels").filter(~held_out("doc_id")))
    return quality_votes.keep_good(docs, model)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return _measured(line_dedup.remove_repeats(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first row of each near-duplicate group. Rows are told apart by their place, so repeated, shared and
    missing ids do no harm."""
    numbered = stored(docs.withColumn("near_duplicate_row", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(numbered, doc_id="near_duplicate_row")
    copies = stored(groups.filter("doc_id != component_id").select(F.col("doc_id").alias("near_duplicate_row")))
    return lookup_join(numbered, copies, ["near_duplicate_row"], "left_anti").select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark's items."""
    return _measured(decontaminate.remove_leaks(docs, table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next one reads it."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
