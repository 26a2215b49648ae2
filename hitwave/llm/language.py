"""Language identification with bit-sliced Bloom filters of n-grams.

Every language has a Bloom filter of its characteristic byte n-grams.  The filters are
stored bit-sliced: slot i holds one word whose bit k belongs to language k, so one look at
a few slots and their bitwise AND give the mask of all languages that contain an n-gram.
Per language, a text's hits are counted, corrected for the filter's false positives, and
the largest count decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwave.llm.words import TextBlock, mix, text_blocks

GRAM = 4
#: N-grams are counted in 2**20 classes; a filter has 2**20 slots of 64 languages each.
COUNT_BITS = 20
SLOT_BITS = 20
PROBES = 3
#: An n-gram is characteristic if it makes up this share of a language's text at least, and
#: is this many times as frequent there as in the average language.
MIN_SHARE = 2e-5
MIN_LIFT = 1.5
UNKNOWN = "und"

_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
_FOLDED[[b for b in range(128) if not chr(b).isalpha()]] = 32
_LETTER = re.compile(r"[^\W\d_]")


def grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Class of every n-gram of letters and word gaps, and the document it is from."""
    codes = _FOLDED[block.data]
    n = max(len(codes) - GRAM + 1, 0)
    packed = np.zeros(n, np.uint32)
    for k in range(GRAM):
        packed = packed << np.uint32(8) | codes[k : k + n]
    doc = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    whole = (doc[:n] == doc[GRAM - 1 :][:n]) & ((packed & 0xFFFF) != 0x2020)
    return (packed[whole] * np.uint32(0x9E3779B1)) >> np.uint32(32 - COUNT_BITS), doc[:n][whole]


def probes(classes: np.ndarray) -> list[np.ndarray]:
    """Filter slots of n-gram classes."""
    h = mix(classes.astype(np.uint64) + np.uint64(1))
    return [((h >> np.uint64(21 * k)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for k in range(PROBES)]


@dataclass
class LanguageFilters:
    names: list[str]
    masks: np.ndarray  # (2**COUNT_BITS, groups of 64 languages): languages with the n-gram
    chance: np.ndarray  # false positives of each language's filter

    @classmethod
    def build(cls, names: list[str], grams_of: list[np.ndarray]) -> LanguageFilters:
        groups = max(1, -(-len(names) // 64))
        slots = np.zeros((1 << SLOT_BITS, groups), np.uint64)
        for k, classes in enumerate(grams_of):
            for at in probes(classes):
                slots[at, k // 64] |= np.uint64(1 << (k % 64))
        filled = np.array([np.count_nonzero(slots[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(names))])
        masks = np.bitwise_and.reduce([slots[at] for at in probes(np.arange(1 << COUNT_BITS))])
        return cls(names, masks, (filled / (1 << SLOT_BITS)) ** PROBES)

    def predict(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language of each document, and its share of all hits."""
        classes, doc = grams(block)
        found = self.masks[classes]
        total = np.bincount(doc, minlength=len(block))
        counts = np.zeros((len(self.names), len(block)))
        for k, chance in enumerate(self.chance):
            bit = (found[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)
            hits = np.bincount(doc, weights=bit, minlength=len(block))
            counts[k] = np.maximum(hits - chance * total, 0) / (1 - chance)
        best = counts.argmax(axis=0)
        return best, counts.max(axis=0) / np.maximum(counts.sum(axis=0), 1e-9)


def train_languages(docs: DataFrame) -> LanguageFilters:
    """Build the filters from rows of `text` and `lang`; rows without a language are ignored."""
    known = docs.filter("lang IS NOT NULL").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for block in text_blocks(batch.column("text")):
                classes, doc = grams(block)
                own = langs[block.first : block.first + len(block)]
                for lang in set(own.tolist()):
                    total = seen.setdefault(lang, np.zeros(1 << COUNT_BITS, np.int32))
                    total += np.bincount(classes[(own == lang)[doc]], minlength=len(total)).astype(np.int32)
        for lang, total in seen.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at].astype(np.int64))], ["lang", "gram", "n"])

    counted = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    total = counted.groupBy("lang").agg(F.sum("n").alias("total")).toPandas().sort_values("lang")
    names = total["lang"].tolist()
    if not names:
        return LanguageFilters.build([], [])
    sizes = counted.sparkSession.createDataFrame([(n, int(t)) for n, t in zip(names, total["total"], strict=True)], "lang string, total long")
    frequent = counted.join(F.broadcast(sizes), "lang").filter(F.col("n") >= F.greatest(F.col("total") * MIN_SHARE, F.lit(2))).select("lang", "gram", (F.col("n") / F.col("total")).alias("share")).toPandas()
    average = np.bincount(frequent["gram"], frequent["share"], minlength=1 << COUNT_BITS) / len(names)
    if len(names) > 1:
        frequent = frequent[frequent["share"] >= MIN_LIFT * average[frequent["gram"]]]
    own = frequent.groupby("lang")["gram"]
    return LanguageFilters.build(names, [own.get_group(n).to_numpy() if n in own.groups else np.zeros(0, int) for n in names])


def predict_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of whole texts; returns `doc_id`, `lang_pred` and `score`.

    A text that is NULL or has no letter is `und` with score 0, as is every text if no
    language was learned.  A text whose n-grams are all unknown gets the first language
    with score 0; ties go to the first language by name.  Only `text` is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            texts = batch.column("text")
            for block in text_blocks(texts):
                if not shared.value.names:
                    names += [UNKNOWN] * len(block)
                    scores += [0.0] * len(block)
                    continue
                best, score = shared.value.predict(block)
                for i, (k, s) in enumerate(zip(best.tolist(), score.tolist(), strict=True)):
                    letters = _LETTER.search(texts[block.first + i].as_py() or "")
                    names.append(shared.value.names[k] if letters else UNKNOWN)
                    scores.append(s if letters else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(apply, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
