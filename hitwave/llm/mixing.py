"""Mix sources to target weights with balanced (cube) sampling.

Each source gets a token target.  A document is taken a whole number of times plus once
more with a fractional probability.  The cube method moves these fractions along vectors
that leave a source's expected tokens and documents unchanged, until each is 0 or 1; what
remains is a landing problem of at most two documents per source.

The flight runs on blocks of a few thousand documents of one source, so a hot source is
many blocks; what the blocks leave open (two documents each) meets in larger blocks.
Enough decided documents of each source come along to make up for the last rounding.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitwave.llm.storage import WorkFolder, column_or_null
from hitwave.llm.words import Words, text_blocks

#: Documents of a source in one flight block, and how many blocks' leftovers meet.
BLOCK_ROWS = 4096
FAN_IN = 1024

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Number of space-separated words of each whole text (NULL: 0), with id and source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [Words(block).counts for block in text_blocks(batch.column("text"))]
            size = pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), size], ["doc_id", "source", "size"])

    picked = docs.select(F.col(f"`{id_col}`").alias("doc_id"), column_or_null(docs, source_col, "string").alias("source"), F.col(f"`{text_col}`").alias("text"))
    return picked.mapInArrow(count, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, source string, size long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Token target of each source: shares of the total by weight, none above its limit.

    Sources sorted by name (NULL last) get the weights in turn.  A target stops at
    `max_repeats` times the source's tokens and the excess goes to the others by weight:
    sources are passed in the order in which they reach their limit.
    """
    listed = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(listed) - 1) % len(weights) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"), F.max("size").alias("largest")).withColumn("weight", weight)
    limit = F.col("source_size") * F.lit(max_repeats)
    everything = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    full = sources.withColumn("full", limit * open_weight <= F.col("weight") * left)
    spent = F.sum(F.when(F.col("full"), limit).otherwise(0)).over(everything)
    sharing = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    share = F.col("weight") * (F.sum("source_size").over(everything) - spent) / sharing
    return full.select("source", "source_size", "documents", "largest", F.when(F.col("full"), limit.cast("double")).otherwise(share).alias("target"))


def fly(size: np.ndarray, chance: np.ndarray, seed: int) -> np.ndarray:
    """Move the chances of one block to 0 or 1, all but at most two.

    Each step takes three open documents and a vector orthogonal to their sizes and to
    (1, 1, 1); going either way along it until a chance is 0 or 1, with odds that keep
    every expectation, changes neither the expected tokens nor the expected documents.
    """
    chance, draw = chance.copy(), np.random.default_rng(seed).random(len(size))
    held: list[int] = []
    for k in np.flatnonzero((chance > 0) & (chance < 1)).tolist():
        held.append(k)
        if len(held) < 3:
            continue
        a, b, c = (float(size[i]) for i in held)
        way = (b - c, c - a, a - b)
        if way == (0, 0, 0):
            way = (1.0, -1.0, 0.0)
        up = min(((1 - chance[i]) / w if w > 0 else chance[i] / -w) for i, w in zip(held, way, strict=True) if w)
        down = min((chance[i] / w if w > 0 else (1 - chance[i]) / -w) for i, w in zip(held, way, strict=True) if w)
        step = up if draw[k] * (up + down) < down else -down
        for i, w in zip(held, way, strict=True):
            moved = chance[i] + step * w
            chance[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        held = [i for i in held if 0 < chance[i] < 1]
    return chance


def land(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Decide the last open documents of a source so that its tokens miss the target least.

    For each way to decide them, other documents are turned over one by one, always the one
    whose size comes nearest to what is missing, as long as that brings the total closer.
    """
    rest = np.flatnonzero((chance > 0) & (chance < 1))
    if not len(rest):
        return chance
    wanted, best, least = float((size * chance).sum()), chance, np.inf
    for choice in itertools.product((0.0, 1.0), repeat=len(rest)):
        tried = chance.copy()
        tried[rest] = choice
        missing = wanted - float((size * tried).sum())
        while True:
            after = missing - np.where(tried == 0, size, -size)
            turned = int(np.abs(after).argmin())
            if abs(after[turned]) >= abs(missing):
                break
            tried[turned], missing = 1 - tried[turned], float(after[turned])
        if abs(missing) < least:
            best, least = tried, abs(missing)
    return best


def _flight(last: bool):
    def decide(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending")])
        first = rows.slice(0, 1).to_pylist()[0]
        size, chance = rows["size"].to_numpy(), rows["chance"].to_numpy()
        chance = fly(size, chance, zlib.crc32(f"{first['source']}/{first['block']}/{first['doc_id']}".encode()))
        return rows.set_column(rows.schema.get_field_index("chance"), "chance", pa.array(land(size, chance) if last else chance))

    return decide


def balanced_mix(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Decide how often each document is taken so that every source meets its target.

    `sizes` has doc_id, source and size, `targets` comes from `source_targets`.  Returns
    `doc_id`, `source`, `size`, `source_size`, `target` and `copies`.  Reruns over the same
    rows agree; repeated rows are decided one by one; documents without words are taken as
    their source's rate says but add no tokens; an empty table gives an empty result.
    """
    work = WorkFolder(sizes.sparkSession, "mixing")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.ceil(F.col("documents") / BLOCK_ROWS)
    # One of the two ways to round a document can be made up for by half of the others' words.
    # Two documents are rounded, so that others with four times the words of the largest do.
    enough = F.greatest(F.lit(float(BLOCK_ROWS)), 4 * F.col("largest") * F.col("documents") / F.greatest("source_size", F.lit(1)))
    start = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"]).select(
        "doc_id", "source", "size", "source_size", "target",
        F.floor(rate).cast("int").alias("whole"),
        (rate - F.floor(rate)).alias("chance"),
        F.pmod(F.xxhash64("doc_id", "size"), blocks).cast("long").alias("block"),
        (F.pmod(F.xxhash64("size", "doc_id"), F.lit(1 << 30)) < enough / F.col("documents") * (1 << 30)).alias("carried"),
    )
    most = (targets.agg(F.max("documents")).first()[0] or 0) // BLOCK_ROWS + 1
    decided, rows = [], start
    while True:
        last = most <= 1
        rows = work.saved(rows.groupBy("source", "block").applyInArrow(_flight(last), start.schema))
        if last:
            decided.append(rows)
            break
        decided.append(rows.filter("chance IN (0, 1) AND NOT carried"))
        rows = rows.filter("chance NOT IN (0, 1) OR carried").withColumn("block", F.floor(F.col("block") / FAN_IN).cast("long"))
        most = -(-most // FAN_IN)
    every = decided[0]
    for more in decided[1:]:
        every = every.unionByName(more)
    return every.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """`balanced_mix` of whole documents with the default weights."""
    sizes = WorkFolder(docs.sparkSession, "mixing-sizes").saved(document_sizes(docs, id_col, text_col, source_col))
    targets = WorkFolder(docs.sparkSession, "mixing-targets").saved(source_targets(sizes))
    return balanced_mix(sizes, targets)
