"""Trained corpus operators by held-out accuracy, the mix by its totals, and the pipeline."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hitwave.llm import mixing, queries
from hitwave.llm.storage import read_table


def test_held_out_quality_labels(spark, data_root):
    folder = str(data_root / "sf0.01")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    judged = queries.quality_scores(spark, folder).filter("held_out").join(labels, "doc_id")
    assert judged.filter("score < 0 OR score > 1 OR score IS NULL").isEmpty()
    assert judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] >= 0.95


def test_held_out_languages(spark, data_root):
    folder = str(data_root / "sf0.01")
    known = read_table(spark, folder, "documents").select("doc_id", "lang")
    judged = queries.document_languages(spark, folder).filter("held_out").join(known, "doc_id")
    assert judged.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.98


def test_flight_keeps_totals_and_leaves_two_open():
    rng = np.random.default_rng(1)
    size, chance = rng.integers(0, 500, 300), np.full(300, 0.37)
    flown = mixing.fly(size, chance, 5)
    assert np.count_nonzero((flown > 0) & (flown < 1)) <= 2
    assert flown.sum() == pytest.approx(chance.sum()) and (size * flown).sum() == pytest.approx((size * chance).sum())
    assert set(mixing.land(size, flown)) <= {0.0, 1.0}


def test_targets_are_shared_by_weight_up_to_the_limit(spark):
    sizes = spark.createDataFrame([(1, "a", 100), (2, "b", 10), (3, None, 90), (4, "c", 0)], "doc_id long, source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # Weights: a 1, b 2, c 3, NULL 1.  b stops at 30, c at 0, and the other 170 are halved.
    assert found == {"a": pytest.approx(85), "b": 30, "c": 0, None: pytest.approx(85)}


def test_mix_meets_targets_and_repeats_itself(spark, data_root):
    mixed = queries.source_mix(spark, str(data_root / "sf0.1"))
    again = queries.source_mix(spark, str(data_root / "sf0.1"))
    assert mixed.exceptAll(again).isEmpty() and mixed.filter("taken > 3 * size").isEmpty()
    off = mixed.groupBy("source_size").agg((F.sum("taken") / F.first("target") - 1).alias("off")).agg(F.max(F.abs("off"))).first()[0]
    assert off < 0.01


def test_one_very_long_document_does_not_move_a_source_off_its_target(spark):
    rows = [(i, "small", 300 + i % 101) for i in range(1000)] + [(i, "large", 300 + i % 101) for i in range(1000, 10_000)]
    rows += [(10_000, "small", 100_000), (10_001, "large", 100_000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = mixing.source_targets(sizes).withColumn("target", F.col("source_size") * 0.5)
    taken = mixing.balanced_mix(sizes, targets).groupBy("source").agg((F.sum(F.col("size") * F.col("copies")) - F.first("target")).alias("off"), F.count("*").alias("n"))
    # A total is closest when it misses by half of the shortest document at most.
    found = {r["source"]: (abs(r["off"]) <= 150, r["n"]) for r in taken.collect()}
    assert found == {"small": (True, 1001), "large": (True, 9001)}


def test_pipeline_stages_only_drop_rows(spark, data_root):
    folder = str(data_root / "odd")
    docs = read_table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns and kept.exceptAll(docs).isEmpty()
        assert 0.8 * docs.count() < kept.count() <= docs.count()
        docs = kept
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert mixed.columns == [*docs.columns, "copy"] and mixed.agg(F.max("copy")).first()[0] <= 3
