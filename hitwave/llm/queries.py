"""The corpus operators applied to a folder of tables, with production parameters.

Every function takes a session and the folder and returns one row per document.  Where a
model is trained, a fold of the labelled documents (by CRC-32 of the id) is held out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitwave.llm import (
    decontamination,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    personal_data,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
)
from hitwave.llm.learning import id_remainder, with_label
from hitwave.llm.storage import WorkFolder, read_table


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by a Naive Bayes support vector machine."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 5) == 0
    labelled = with_label(docs.filter(~held_out), read_table(spark, tables_dir, "labels"), "quality", WorkFolder(spark, "quality"))
    model = quality.train_quality(labelled.filter("label IS NOT NULL"))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that no earlier document has in a 13-word window."""
    return substring_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of each document."""
    return personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the sources by weight takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 85% of their three-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal text up to white space."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document."""
    return secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document by Bloom filters of n-grams."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder("doc_id", 5) == 0
    filters = language.train_languages(docs.filter(~held_out))
    return language.predict_languages(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in each document, and whether they contaminate it."""
    return decontamination.benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in three bits at most."""
    return simhash.simhash_groups(read_table(spark, tables_dir, "documents"))
