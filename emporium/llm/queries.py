"""The text operators applied to the tables of a corpus folder.

Each function takes a session and the folder holding `documents`, `labels`, `benchmark`, `pages`,
`embeddings` and `conversations` as Parquet, and works on the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (decontaminate, embedding_groups, html_text, lexical_search, licenses, line_dedup, line_rules,
                          packing, quality_votes, secrets, simhash)
from emporium.llm.common import lookup_join, stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str) -> Column:
    """Documents whose labels are kept for measuring the classifier."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    return licenses.license_report(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = table(spark, folder, "documents")
    model = quality_votes.fit(docs, table(spark, folder, "labels").filter(~held_out("doc_id")))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"),
                        quality_votes.quality_score(model, F.col("text"), spark).alias("score"))
                .withColumn("predicted", (F.col("score") >= quality_votes.ACCEPT).cast("int")))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_articles(table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones hold, and how many lines each lost."""
    return line_dedup.remove_repeats(table(spark, folder, "documents"), removed="n_removed_lines")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontaminate.leak_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, none of which holds two near-duplicates."""
    docs = table(spark, folder, "documents")
    groups = stored(simhash.near_duplicates(docs).groupBy("doc_id").agg(F.min("component_id").alias("component_id")))
    marked = lookup_join(docs.select("doc_id", "text", "source"), groups, ["doc_id"], "left")
    # documents without an id belong to no group, but equal texts among them do
    return packing.pack_documents(marked.withColumn("cluster", F.coalesce("component_id", F.xxhash64("text"))),
                                  cluster="cluster")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return line_rules.apply_rules(table(spark, folder, "documents")).drop("frequent_words", "text")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return embedding_groups.group_embeddings(table(spark, folder, "embeddings"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in the documents. The forest learns from candidates of a fifth of them, labelled by format."""
    docs = table(spark, folder, "documents")
    dictionary = secrets.common_words(docs)
    fifth = docs.filter(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
    forest = secrets.fit_forest(secrets.labelled_by_format(secrets.candidates(fifth)), dictionary)
    return secrets.scan_secrets(docs, forest, dictionary)
