"""Text quality with a Naive Bayes support vector machine.

A text is a set of n-gram indicators: byte trigrams, and sequences of one to three word
shapes (letter case, digits, symbols, and whether the word was just said).  Every
indicator is scaled by the log-count ratio of the two classes over all labelled rows; a
linear hinge-loss model on the scaled indicators is then fitted by dual coordinate descent
on a bounded sample, and its margin is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwave.llm.learning import bounded_sample, fit_logistic, logistic
from hitwave.llm.words import TextBlock, Words, ngrams, text_blocks

FEATURE_BITS = 17
FEATURES = 1 << FEATURE_BITS
#: Labelled rows that the hinge-loss model and its calibration are fitted on, at most.
SAMPLE_ROWS = 6000
THRESHOLD = 0.3

_CLASSES = np.zeros(256, np.uint8)
_CLASSES[ord("a") : ord("z") + 1] = 1
_CLASSES[ord("A") : ord("Z") + 1] = 2
_CLASSES[ord("0") : ord("9") + 1] = 4
_CLASSES[[b for b in range(33, 127) if not chr(b).isalnum()]] = 8
_CLASSES[list(b".,;:'\"()-")] = 16
_CLASSES[128:] = 1


def indicators(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct features of each document, and where each document's begin."""
    data, shift = block.data, np.uint64(64 - FEATURE_BITS)
    spread = np.uint64(0x9E3779B97F4A7C15)
    codes = data.astype(np.uint32)
    trigram = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) if len(data) > 2 else codes[:0]
    doc = np.repeat(np.arange(len(block), dtype=np.int64), np.diff(block.offsets))
    whole = doc[2:] == doc[:-2]
    keys = [doc[2:][whole] << FEATURE_BITS | (trigram[whole] * spread >> shift).astype(np.int64)]

    words = Words(block)
    if len(words.start):
        kinds = np.bitwise_or.reduceat(np.append(_CLASSES[data], np.uint8(0)), np.column_stack([words.start, words.end]).ravel())[::2].astype(np.uint64)
        said = np.zeros(len(kinds), np.uint64)
        for back in (1, 2, 3):
            said[back:] |= (words.hash[back:] == words.hash[:-back]) & (words.doc[back:] == words.doc[:-back])
        shape = kinds | said << np.uint64(5) | np.minimum(words.end - words.start, 20).astype(np.uint64) // np.uint64(7) << np.uint64(6)
        for n in (1, 2, 3):
            at = words.starts(n)
            keys.append(words.doc[at] << FEATURE_BITS | (ngrams(shape + np.uint64(n << 10), n)[at] >> shift).astype(np.int64))
    found = np.sort(np.concatenate(keys))
    found = found[np.append(True, found[1:] != found[:-1])] if len(found) else found
    return (found & (FEATURES - 1)).astype(np.int32), np.searchsorted(found >> FEATURE_BITS, np.arange(len(block) + 1))


def descend(rows: list[np.ndarray], y: np.ndarray, scale: np.ndarray, cost: np.ndarray, epochs: int = 12) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent.

    `rows` hold the features of each example, whose values are `scale` at these features,
    brought to length 1; `y` is -1 or 1 and `cost` bounds each example's dual variable.
    """
    weights, dual = np.zeros(len(scale)), np.zeros(len(rows))
    values = [scale[r] / (np.linalg.norm(scale[r]) + 1e-12) for r in rows]
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            gradient = y[i] * (weights[rows[i]] @ values[i]) - 1
            changed = min(max(dual[i] - gradient, 0.0), cost[i])
            if changed != dual[i]:
                weights[rows[i]] += (changed - dual[i]) * y[i] * values[i]
                dual[i] = changed
    return weights


@dataclass
class QualityModel:
    scale: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray

    def margins(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Margin of each document; 0 for one without features."""
        scale = np.append(self.scale[features], 0.0)
        each = np.append(self.weights[features], 0.0) * scale
        empty = bounds[1:] == bounds[:-1]
        total, square = (np.where(empty, 0.0, np.add.reduceat(v, bounds[:-1])) for v in (each, scale * scale))
        return total / (np.sqrt(square) + 1e-12)

    def scores(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return logistic(self.margins(features, bounds) * self.calibration[0] + self.calibration[1])


def train_quality(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from rows of `doc_id`, `text` and `label` (0 or 1).

    With rows of one class only, every text gets that class's share as its score.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            label = np.asarray(batch.column("label"))
            for block in text_blocks(batch.column("text")):
                features, bounds = indicators(block)
                own = np.repeat(label[block.first : block.first + len(block)], np.diff(bounds))
                for k in (0, 1):
                    seen[k] += np.bincount(features[own == k], minlength=FEATURES)
        at = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[0, at]), pa.array(seen[1, at])], ["feature", "n0", "n1"])

    counted = labelled.select("label", "text").mapInArrow(count, "feature long, n0 long, n1 long")
    total = counted.groupBy("feature").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toPandas()
    n = np.ones((2, FEATURES))
    n[:, total["feature"].to_numpy(np.int64)] += total[["n0", "n1"]].to_numpy(float).T
    share = n / n.sum(axis=1, keepdims=True)
    scale = np.log(share[1] / share[0])

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in text_blocks(batch.column("text")):
                features, bounds = indicators(block)
                rows += [features[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "features"])

    sample = bounded_sample(labelled, sample_rows).select("label", "text").mapInArrow(featurise, "label int, features binary").collect()
    rows, y = [np.frombuffer(r.features, np.int32) for r in sample], np.array([r.label for r in sample], float)
    if len(set(y)) < 2:
        share = float(y.mean()) if len(y) else 0.5
        odds = np.log((share + 1e-3) / (1 - share + 1e-3))
        return QualityModel(scale, np.zeros(FEATURES), np.array([0.0, odds]))
    balance = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    fifth = np.arange(len(y)) % 5
    bounds = np.cumsum([0, *map(len, rows)])
    margins = np.zeros(len(y))
    for k in range(5):  # margins of rows that the model has not seen
        use = np.flatnonzero(fifth != k)
        model = QualityModel(scale, descend([rows[i] for i in use], 2 * y[use] - 1, scale, balance[use]), np.zeros(2))
        margins[fifth == k] = model.margins(np.concatenate(rows), bounds)[fifth == k]
    return QualityModel(scale, descend(rows, 2 * y - 1, scale, balance), fit_logistic(margins[:, None], y))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score whole texts; returns `doc_id`, `score` (0 to 1) and `predicted` (1 from 0.3 on).

    Only `text` is looked at.  An empty or NULL text has no n-grams and gets the score of a
    margin of 0; repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(*indicators(block)) for block in text_blocks(batch.column("text"))]
            score = np.concatenate([np.zeros(0), *scores])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    scored = rows.mapInArrow(apply, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Whole rows whose `text` scores from the threshold on, in one pass without a join."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(*indicators(block)) for block in text_blocks(batch.column("text"))]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) >= THRESHOLD))

    return docs.mapInArrow(apply, docs.schema)
