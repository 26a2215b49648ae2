"""Find benchmark passages in documents with a prefix-filtered containment join.

Every benchmark item is a set of windows of 13 consecutive words (a shorter item is one
window).  Words are ordered by how rare they are in the whole corpus.  A document that
contains a window contains its rarest word, so that one word is the window's necessary
prefix: only where it occurs is the window looked at.  Positional bounds (room for the
words before and after it in the document) come next, then all words are compared.

The benchmark's windows are sent to the tasks in slices of bounded size; documents pass
through one scan after another, without a shuffle, until every slice was looked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwave.llm.storage import WorkFolder
from hitwave.llm.words import ALPHANUMERIC, Words, mix, text_blocks

WINDOW = 13
#: Benchmark words in one slice; a slice takes at most about 100 bytes a word in a task.
SLICE_WORDS = 1_000_000
#: Places where a window may occur that are compared at a time.
CANDIDATES = 1 << 20
#: A document is contaminated if at least one in this many of its words is hit.
HIT_SHARE = 20


class Lookup:
    """Find 64-bit values in a sorted array, most misses by one look at a bit table."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        self._seen = np.zeros(1 << 22, bool)
        self._seen[self.values >> np.uint64(42)] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the wanted values that are here, and their index in `values`."""
        at = np.flatnonzero(self._seen[wanted >> np.uint64(42)])
        if not len(at) or not len(self.values):
            return at[:0], at[:0]
        index = np.minimum(np.searchsorted(self.values, wanted[at]), len(self.values) - 1)
        same = self.values[index] == wanted[at]
        return at[same], index[same]


@dataclass
class Windows:
    """Distinct windows of one slice, keyed by their rarest word.

    Items may share a passage, such as a prompt; its windows are kept once, with a list of
    the items.
    """

    words: np.ndarray  # hashes of all item words, item after item
    start: np.ndarray  # first word of each window
    length: np.ndarray
    item: np.ndarray  # window i is in items item[listed[i]:listed[i + 1]], indexes into `names`
    listed: np.ndarray
    names: list[str]
    offset: np.ndarray  # of the rarest word in its window
    prefix: Lookup  # rarest words
    first: np.ndarray  # windows[first[i]:first[i + 1]] have prefix word i

    @classmethod
    def build(cls, items: list[tuple[str, np.ndarray]], counts: dict[int, int], size: int) -> Windows:
        names, words = [name for name, _ in items], np.concatenate([w for _, w in items])
        start, length, item, at = [], [], [], 0
        for k, (_, own) in enumerate(items):
            n = max(1, len(own) - size + 1)
            start.append(np.arange(at, at + n))
            length.append(np.full(n, min(size, len(own))))
            item.append(np.full(n, k))
            at += len(own)
        start, length, item = map(np.concatenate, (start, length, item))
        same = length.astype(np.uint64)
        for k in range(size):
            same = np.where(k < length, mix(same * np.uint64(3) + words[np.minimum(start + k, len(words) - 1)]), same)
        _, one, window = np.unique(same, return_index=True, return_inverse=True)
        item, start, length = item[np.argsort(window, kind="stable")], start[one], length[one]
        listed = np.append(0, np.cumsum(np.bincount(window)))
        vocabulary, index, repeats = np.unique(words, return_inverse=True, return_counts=True)
        # Of equally rare words the one that fewer windows have, so that a shared prompt is not it.
        rarity = np.array([counts.get(int(w), 0) for w in vocabulary] + repeats / (len(words) + 1))[index]
        places = np.arange(size)
        inside = np.minimum(start[:, None] + places, len(words) - 1)
        offset = np.where(places < length[:, None], rarity[inside], np.inf).argmin(axis=1)
        rarest = words[start + offset]
        order = np.argsort(rarest, kind="stable")
        lookup = Lookup(rarest)
        first = np.append(np.searchsorted(rarest[order], lookup.values), len(order))
        sizes = np.diff(listed)[order]
        moved = np.append(0, np.cumsum(sizes))
        item = item[np.repeat(listed[:-1][order] - moved[:-1], sizes) + np.arange(len(item))]
        return cls(words, start[order], length[order], item, moved, names, offset[order], lookup, first)

    def names_of(self, windows: np.ndarray) -> list[str]:
        """Items that have any of the windows."""
        found = [self.item[self.listed[w] : self.listed[w + 1]] for w in np.unique(windows).tolist()]
        return [self.names[i] for i in np.unique(np.concatenate(found)).tolist()]

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Every (window, first document word) in a block where all words agree."""
        at, key = self.prefix.find(words.hash)
        repeat = self.first[key + 1] - self.first[key]
        # As many words at a time as give a bounded number of candidates.
        piece = np.cumsum(repeat) // CANDIDATES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(at)]
        found = [self._agreeing(words, at[a:b], self.first[key[a:b]], repeat[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _agreeing(self, words: Words, at: np.ndarray, first: np.ndarray, repeat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences among windows first, first + 1, ... of the words at some places."""
        window = np.repeat(first - np.cumsum(repeat) + repeat, repeat) + np.arange(repeat.sum())
        at = np.repeat(at, repeat)
        begin = at - self.offset[window]
        fits = (begin >= words.bounds[words.doc[at]]) & (begin + self.length[window] <= words.bounds[words.doc[at] + 1])
        window, begin = window[fits], begin[fits]
        for k in range(int(self.length.max())):
            longer = k < self.length[window]
            there, here = np.where(longer, self.start[window] + k, 0), np.where(longer, begin + k, 0)
            same = ~longer | (self.words[there] == words.hash[here]) if len(window) else longer
            window, begin = window[same], begin[same]
        return window, begin


def _item_words(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Word hashes of each distinct benchmark item with words."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in text_blocks(batch.column("text")):
                words = Words(block, ALPHANUMERIC, lower=True)
                found += [words.hash[a:b].tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, pa.binary())], ["item_id", "words"])

    picked = items.select(F.col(f"`{id_col}`").cast("string").alias("item_id"), F.col(f"`{text_col}`").alias("text"))
    return picked.mapInArrow(hashes, "item_id string, words binary").filter("item_id IS NOT NULL AND length(words) > 0").distinct()


def _corpus_counts(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each word of a slice occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(Lookup(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.values), np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                _, index = shared.value.find(Words(block, ALPHANUMERIC, lower=True).hash)
                total += np.bincount(index, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {int(shared.value.values[r.word]): r.n for r in rows}


def _scan(docs: DataFrame, windows: Windows) -> DataFrame:
    """Add one slice's hits to each document: hit word positions and item names."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                # Rows leave block by block, because a document may list very many items.
                rows = batch.slice(block.first, len(block))
                n_hit, hits, items = (rows.column(c).to_pylist() for c in ("n_hit", "hits", "items"))
                words = Words(block, ALPHANUMERIC, lower=True)
                window, begin = index.occurrences(words)
                steps = np.bincount(begin, minlength=len(words.start) + 1) - np.bincount(begin + index.length[window], minlength=len(words.start) + 1)
                covered = np.cumsum(steps[:-1]) > 0
                doc = words.doc[begin]
                order = np.argsort(doc, kind="stable")
                hit, first = np.unique(doc[order], return_index=True)
                for d, own_windows in zip(hit.tolist(), np.split(window[order], first[1:]), strict=False):
                    own = covered[words.bounds[d] : words.bounds[d + 1]]
                    if hits[d]:
                        own = own | np.unpackbits(np.frombuffer(hits[d], np.uint8), count=len(own)).astype(bool)
                    n_hit[d], hits[d] = int(own.sum()), np.packbits(own).tobytes()
                    items[d] = (items[d] or []) + index.names_of(own_windows)
                new = {"n_words": pa.array(words.counts.astype(np.int64)), "n_hit": pa.array(n_hit, pa.int64()), "hits": pa.array(hits, pa.binary()), "items": pa.array(items, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays([new[c] if c in new else rows.column(c) for c in rows.schema.names], rows.schema.names)

    return docs.mapInArrow(look, docs.schema)


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    Words are runs of digits, letters and characters beyond ASCII, compared with A-Z
    lower-cased.  Returns `doc_id`, `n_words`, `n_hit` (words inside any occurring window),
    `n_items`, `items_sha256` (of the sorted, comma-joined ids of items found) and
    `contaminated` (some word is hit, and one in 20 at least).  A NULL or empty text has no
    words; repeated documents are judged one by one, repeated items count once; items
    without an id or words are ignored, as are other columns; an empty benchmark hits
    nothing.
    """
    spark = docs.sparkSession
    found = WorkFolder(spark, "benchmark-words").saved(_item_words(items, item_id_col, item_text_col))
    total = found.agg(F.sum(F.length("words") / 8)).first()[0] or 0
    slices = int(total // SLICE_WORDS) + 1
    state = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"),
        F.lit(None).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.lit(None).cast("binary").alias("hits"), F.lit(None).cast("array<string>").alias("items"),
    )
    corpus = state.select("text")
    for k in range(slices):
        rows = found.filter(F.pmod(F.xxhash64("words", "item_id"), F.lit(slices)) == k).collect()
        part = sorted((r.item_id, bytes(r.words)) for r in rows)
        own = [(name, np.frombuffer(words, np.uint64)) for name, words in part]
        if not own:
            own = [("", np.zeros(1, np.uint64))]
        counts = _corpus_counts(corpus, np.concatenate([w for _, w in own]))
        state = _scan(state, Windows.build(own, counts, window))

    names = F.array_sort(F.array_distinct(F.coalesce("items", F.array().cast("array<string>"))))
    result = state.select("doc_id", "n_words", "n_hit", F.size(names).cast("long").alias("n_items"), F.sha2(F.array_join(names, ","), 256).alias("items_sha256"))
    return result.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words")))
