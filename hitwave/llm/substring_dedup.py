"""Remove passages that an earlier document already has, by De Bruijn compaction.

Every window of 13 words is an edge of a De Bruijn graph between 12-word nodes.  Edges that
only one document has need no attention; they are told apart by their minimiser, the least
hash of five consecutive words inside.  Equal windows have equal minimisers and neighbours
mostly share theirs, so few keys are counted, and a fixed-size bitmap of those that several
documents have picks the edges to look at.

A repeated edge and the next one lie on one nonbranching path if every occurrence of the
first is followed by the second and they occur equally often.  A join of the edges with
their followers finds where paths begin and end.  Only these edges get source coordinates:
along a path all edges occur in the same documents, so a document's words from a path's
begin to its end are removed if the path also occurs in a document with a smaller id.

Copies of a whole text are settled by one hash each and take no part in the graph.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwave.llm.bitmaps import holds, key_bitmap
from hitwave.llm.storage import WorkFolder
from hitwave.llm.words import TextBlock, Words, mix, text_blocks

WINDOW = 13
SEED = 5
#: Copies whose windows are left out of the graph, at most; more would only cost time.
SKIPPED_COPIES = 2_000_000
_NO_ID = (1 << 63) - 1


def minimisers(words: Words, window: int) -> np.ndarray:
    """Least hash of `SEED` consecutive words inside the window from each word on."""
    least = words.ngrams(min(SEED, window))
    result = least.copy()
    for k in range(1, window - SEED + 1):
        np.minimum(result[: len(result) - k], least[k:], out=result[: len(result) - k])
    return result


def text_keys(words: Words, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each document's word sequence, and of that sequence with the document's id."""
    place = np.arange(len(words.start)) - words.bounds[:-1][words.doc]
    total = np.add.reduceat(np.append(mix(words.hash + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), np.uint64(0)), words.bounds[:-1])
    whole = mix(np.where(words.counts > 0, total, np.uint64(0)) + words.counts.astype(np.uint64))
    return whole, mix(whole + mix(ids.view(np.uint64) + np.uint64(1)))


def _per_block(find: Callable[[TextBlock, Words, np.ndarray, np.ndarray], dict[str, np.ndarray]]):
    """Run `find` on blocks of documents with their ids and keys; it returns columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for block in text_blocks(batch.column("text")):
                words, own = Words(block), ids[block.first : block.first + len(block)]
                columns = find(block, words, own, text_keys(words, own)[1])
                yield pa.RecordBatch.from_pydict({k: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for k, v in columns.items()})

    return run


def repeated_spans(docs: DataFrame, work: WorkFolder, window: int = WINDOW) -> DataFrame:
    """Word spans of each document that also occur in a document with a smaller id.

    `docs` has `id` (long) and `text`.  Returns `key` (of the document, see `text_keys`) and
    `starts` and `stops`: sorted word positions, the stops exclusive.
    """
    context = docs.sparkSession.sparkContext

    def whole_texts(block, words, ids, keys):
        return {"id": ids, "key": keys, "whole": text_keys(words, ids)[0], "n_words": words.counts}

    texts = work.saved(docs.mapInArrow(_per_block(whole_texts), "id long, key long, whole long, n_words long"))
    classes = texts.filter(F.col("n_words") >= window).groupBy("whole").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = work.saved(texts.join(classes, "whole").filter("id > first").select("key", "n_words").distinct())
    skipped = context.broadcast(np.sort(copies.select("key").limit(SKIPPED_COPIES).toArrow()["key"].to_numpy().view(np.uint64)))

    def windows(words: Words, keys: np.ndarray) -> np.ndarray:
        """First words of the windows of a block, without those of copies."""
        copied = skipped.value
        if len(copied):
            fresh = copied[np.minimum(np.searchsorted(copied, keys), len(copied) - 1)] != keys
            return np.flatnonzero(words.starts(window) & fresh[words.doc])
        return np.flatnonzero(words.starts(window))

    def seeds(block, words, ids, keys):
        at = windows(words, keys)
        seed, doc = minimisers(words, window)[at], words.doc[at]
        new = np.append(True, (seed[1:] != seed[:-1]) | (doc[1:] != doc[:-1]))[: len(at)]
        return {"seed": seed[new], "id": ids[doc[new]]}

    counted = docs.mapInArrow(_per_block(seeds), "seed long, id long").groupBy("seed").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared_seeds = context.broadcast(key_bitmap(counted.filter("first < last"), "seed"))

    def edges(block, words, ids, keys):
        at = windows(words, keys)
        at = at[holds(shared_seeds.value, minimisers(words, window)[at])]
        names = np.where(words.starts(window), words.ngrams(window), np.uint64(0))
        follower = np.append(names[1:], np.uint64(0))[at] if len(names) else names
        follower = np.where(words.doc[np.minimum(at + 1, len(names) - 1)] == words.doc[at], follower, np.uint64(0)) if len(at) else follower[:0]
        return {"edge": names[at], "id": ids[words.doc[at]], "follower": follower}

    known = docs.mapInArrow(_per_block(edges), "edge long, id long, follower long").groupBy("edge").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"), F.min("follower").alias("follower"), F.max("follower").alias("other"),
    )
    known = work.saved(known.filter("first < last").select("edge", "first", "n", F.when(F.col("follower") == F.col("other"), F.col("follower")).alias("follower")))
    goes_on = known.filter("follower IS NOT NULL").select(F.col("edge").alias("before"), F.col("follower").alias("edge"), "n")
    inside = work.saved(goes_on.join(known.select("edge", "n"), ["edge", "n"]).select("before", "edge"))
    begins = known.join(inside.select("edge"), "edge", "left_anti").select("edge", "first", F.lit(True).alias("begins"))
    ends = known.join(inside.select(F.col("before").alias("edge")), "edge", "left_anti").select("edge", "first", F.lit(False).alias("begins"))
    borders = work.saved(begins.unionByName(ends))
    border_edges = context.broadcast(key_bitmap(borders, "edge"))

    def places(block, words, ids, keys):
        at = windows(words, keys)
        names = words.ngrams(window)[at]
        near = holds(border_edges.value, names)
        at, doc = at[near], words.doc[at[near]]
        return {"edge": names[near], "id": ids[doc], "key": keys[doc], "place": at - words.bounds[doc]}

    found = docs.mapInArrow(_per_block(places), "edge long, id long, key long, place long").join(borders, "edge").filter("first < id")
    start, stop = F.when(F.col("begins"), F.col("place")), F.when(~F.col("begins"), F.col("place") + window)
    spans = found.groupBy("key").agg(F.array_sort(F.collect_set(start)).alias("starts"), F.array_sort(F.collect_set(stop)).alias("stops"))
    whole = copies.select("key", F.array(F.lit(0).cast("long")).alias("starts"), F.array("n_words").alias("stops"))
    return spans.join(copies, "key", "left_anti").unionByName(whole)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, keep_text: bool = False) -> DataFrame:
    """Drop every word inside a window that also starts in a document with a smaller id.

    Words are what lies between spaces and controls from tab to carriage return.  Returns
    `doc_id`, `n_words`, `n_removed` and `kept_sha256` (of the kept words, joined by one
    space), and with `keep_text` these words as `kept_text`.  A NULL or empty text has no
    words; rows with the same id take nothing from each other; rows without an id count as
    later than all others; other columns are ignored.
    """
    work = WorkFolder(docs.sparkSession, "substring-dedup")
    rows = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(_NO_ID)).alias("id"), F.col(f"`{text_col}`").alias("text"))
    spans = work.saved(repeated_spans(rows, work, window))
    touched = docs.sparkSession.sparkContext.broadcast(key_bitmap(spans, "key"))

    def result(texts: list[str], starts: list, stops: list) -> dict[str, list]:
        out: dict[str, list] = {"n_words": [], "n_removed": [], "kept_sha256": [], "kept_text": []}
        for text, begin, end in zip(texts, starts, stops, strict=True):
            words = text.encode().split()
            kept = words
            if begin:
                steps = np.bincount(begin, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
                kept = [w for w, gone in zip(words, (np.cumsum(steps) > 0).tolist(), strict=False) if not gone]
            joined = b" ".join(kept)
            for name, value in zip(out, (len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest(), joined.decode() if keep_text else None), strict=True):
                out[name].append(value)
        return out

    schema = "n_words long, n_removed long, kept_sha256 string, kept_text string"

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish documents that keep all words; the text of the others goes on."""
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for block in text_blocks(batch.column("text")):
                own = ids[block.first : block.first + len(block)]
                keys = text_keys(Words(block), own)[1]
                texts = [t or "" for t in batch.column("text").slice(block.first, len(block)).to_pylist()]
                open_ = holds(touched.value, keys).tolist()
                done = result(["" if o else t for t, o in zip(texts, open_, strict=True)], [None] * len(texts), [None] * len(texts))
                yield pa.RecordBatch.from_pydict({"id": own, "key": keys.view(np.int64), "text": pa.array([t if o else None for t, o in zip(texts, open_, strict=True)], pa.string()), **{k: pa.array(v, pa.string() if k.startswith("kept") else pa.int64()) for k, v in done.items()}})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            for i, text in enumerate(rows["text"]):
                if text is not None:
                    for name, (value,) in result([text], [rows["starts"][i]], [rows["stops"][i]]).items():
                        rows[name][i] = value
            yield pa.RecordBatch.from_pydict({k: pa.array(rows[k], pa.string() if k.startswith("kept") else pa.int64()) for k in ("id", "n_words", "n_removed", "kept_sha256", "kept_text")})

    settled = rows.mapInArrow(settle, f"id long, key long, text string, {schema}")
    finished = settled.join(spans, "key", "left").mapInArrow(cut, f"id long, {schema}")
    kind = docs.schema[id_col].dataType
    columns = ["n_words", "n_removed", "kept_sha256"] + ["kept_text"] * keep_text
    return finished.select(F.when(F.col("id") != _NO_ID, F.col("id")).cast(kind).alias("doc_id"), *columns)
