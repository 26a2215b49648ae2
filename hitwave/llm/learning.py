"""Labelled rows and calibration shared by the trained text operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitwave.llm.storage import WorkFolder, small_side


def id_remainder(id_col: str, parts: int) -> Column:
    """CRC-32 of an id written as text, modulo a number of parts; a NULL id is in part 0."""
    return F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string").cast("binary")) % parts, F.lit(0))


def with_label(docs: DataFrame, labels: DataFrame, label: str, work: WorkFolder) -> DataFrame:
    """Add `label` (0, 1 or NULL) to rows with `doc_id`.

    Labels other than 0 and 1 are ignored; if a document was labelled more than once, the
    majority counts, and 1 in a tie.
    """
    votes = labels.filter(F.col(f"`{label}`").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
    given = work.saved(votes.agg((F.avg(F.col(f"`{label}`")) >= 0.5).cast("int").alias("label")))
    return docs.join(small_side(given), "doc_id", "left")


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """At most `limit` rows, picked by a hash of their id, so reruns pick the same ones.

    The ids alone tell how far the sample reaches; only rows up to there move their texts.
    """
    place = F.xxhash64("doc_id", F.lit(17))
    last = rows.select(place.alias("place")).orderBy("place").limit(limit).agg(F.max("place")).first()[0]
    return rows.filter(place <= F.lit(last)).orderBy(place, "doc_id", "text").limit(limit)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights (the last one is the intercept) of a ridge logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = logistic(x @ weights)
        gradient = x.T @ (p - y) + penalty * weights
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, gradient)
        weights -= step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
    return weights


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))
