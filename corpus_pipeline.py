"""Prepare a text corpus for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps, with
their columns; the last one returns the mix, where a document occurs as often as it is
taken.  `run` applies the stages to the `documents` table of a folder and writes each
stage's result, so a later stage never repeats an earlier one.

Rows need a `doc_id` for a decision on them: rows without one pass the duplicate and
benchmark stages and are left out of the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitwave.llm import decontamination, exact_dedup, mixing, near_dedup, quality
from hitwave.llm.learning import with_label
from hitwave.llm.storage import WorkFolder, read_table, small_side


def without(docs: DataFrame, decisions: DataFrame, dropped: str) -> DataFrame:
    """Documents but those whose decision is `dropped`; joins only the ids of the latter."""
    ids = decisions.filter(dropped).filter("doc_id IS NOT NULL").select("doc_id").distinct()
    ids = WorkFolder(docs.sparkSession, "dropped").saved(ids)
    return docs.join(small_side(ids), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read_table(spark, tables_dir, "labels")
    labelled = with_label(docs.select("doc_id", "text"), labels, "quality", WorkFolder(spark, "quality"))
    return quality.keep_good(docs, quality.train_quality(labelled.filter("label IS NOT NULL")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    found = WorkFolder(spark, "exact").saved(exact_dedup.exact_duplicates(docs).select("doc_id", "keep_id", "kept"))
    rest = without(docs, found, "doc_id <> keep_id")
    repeated = found.filter("NOT kept AND doc_id = keep_id").select("doc_id").distinct()
    if repeated.isEmpty():
        return rest
    # Rows that repeat both id and text can't be told apart by id.
    once = rest.join(repeated, "doc_id", "left_semi").select(docs.columns)
    text = F.regexp_replace(F.coalesce("text", F.lit("")), exact_dedup.NORMALISED, " ")
    once = once.withColumn("text as compared", text).dropDuplicates(["doc_id", "text as compared"]).select(docs.columns)
    return rest.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return without(docs, near_dedup.near_duplicates(docs), "NOT kept")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with benchmark passages."""
    return without(docs, decontamination.benchmark_overlap(docs, read_table(spark, tables_dir, "benchmark")), "contaminated")


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    taken = mixing.mix_sources(docs).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies_taken"))
    taken = WorkFolder(spark, "taken").saved(taken)
    times = F.explode(F.sequence(F.lit(1), F.col("copies_taken").cast("int"))).alias("copy")
    return docs.withColumnsRenamed({"copy": "copy_before"}).join(small_side(taken), "doc_id").select(*(c if c != "copy" else "copy_before" for c in docs.columns), times)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_duplicates),
    ("near-duplicate dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_by_weight),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    work = WorkFolder(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = work.saved(stage(spark, docs, tables_dir))
    return docs
