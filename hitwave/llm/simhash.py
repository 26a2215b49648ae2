"""Near-duplicate documents by SimHash fingerprints in a Gray-ordered hierarchical index.

A fingerprint has 64 bits; documents whose fingerprints differ in a few bits are linked.
Fingerprints are sorted by Gray rank, which puts values with few differences side by side.
Over each run of neighbours stands a node with the bits that all of them share, and over
runs of nodes stand further nodes.  Two nodes whose shared bits already differ too often
are given up with everything below them.

Differences are accumulated over the four quarters of a fingerprint, read in a circle.  If
two fingerprints differ in three bits at most, one can start at a quarter so that they agree
in it, differ once at most up to the end of the next, and twice at most up to the end of the
third.  So there are four indexes, one for each start, and each is split into regions that
agree in the first quarter: all links are found within regions, which Spark deals out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitwave.llm.components import connected_components
from hitwave.llm.storage import WorkFolder, small_side

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Bits in which linked fingerprints may differ, and the quarters that this takes.
DIFFERENCES = 3
QUARTERS = DIFFERENCES + 1
QUARTER_BITS = 64 // QUARTERS
#: Fingerprints that one task compares with as many others; a denser region is many tasks.
PART_NODES = 1 << 17
#: Neighbours under one node of the index.
FAN_OUT = 8
#: Pairs of nodes that are opened at a time.
OPEN_PAIRS = 1 << 14

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text, repeats included, as an unsigned number.

    Words lie between spaces and controls from tab to carriage return, with A-Z lower-cased.
    A text of fewer words is one shingle; without any, the fingerprint is 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    ends = np.cumsum([len(word) + 1 for word in words])
    line = b" ".join(words)
    size = min(size, len(words))
    begins, stops = np.append(0, ends[:-size]).tolist(), (ends[size - 1 :] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(begins), _HASHES_AT_ONCE):
        part = slice(at, at + _HASHES_AT_ONCE)
        hashes = [xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(begins[part], stops[part], strict=True)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(begins)).tobytes(), "big")


def _fingerprints(size: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), size) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "node"])

    return compute


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each unsigned 64-bit value in the Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def few_differences(differ: np.ndarray) -> np.ndarray:
    """Whether the set bits are few enough, accumulated by quarters from the highest bit on."""
    kept = np.bitwise_count(differ >> np.uint64(2 * QUARTER_BITS)) <= 1
    at = np.nonzero(kept)
    rest = differ[at]
    kept[at] = (np.bitwise_count(rest >> np.uint64(QUARTER_BITS)) <= 2) & (np.bitwise_count(rest) <= DIFFERENCES)
    return kept


class GrayIndex:
    """Fingerprints of some regions in Gray order and, above them, levels of nodes.

    Each level has rows of FAN_OUT siblings, the last ones of a region padded: the bits set
    in all members of a node, those not shared by all, whether the node is real, and its row
    in the level below.
    """

    def __init__(self, values: np.ndarray, region: np.ndarray):
        order = np.lexsort((gray_rank(values), region))
        every, some, region = values[order], values[order], region[order]
        self.levels: list[tuple[np.ndarray, ...]] = []
        while not self.levels or (region[1:] == region[:-1]).any():
            first = np.flatnonzero(np.append(True, region[1:] != region[:-1]))
            counts = np.diff(np.append(first, len(region)))
            rows = -(-counts // FAN_OUT)
            begin = np.append(0, np.cumsum(rows)[:-1]) * FAN_OUT
            slots = np.arange(len(region)) + np.repeat(begin - first, counts)
            total = int(rows.sum()) * FAN_OUT
            all_set, any_set, real = np.full(total, ~np.uint64(0)), np.zeros(total, np.uint64), np.zeros(total, bool)
            all_set[slots], any_set[slots], real[slots] = every, some, True
            if not self.levels:
                self.values, self.region = np.zeros(total, np.uint64), np.zeros(total, np.int64)
                self.values[slots], self.region[slots] = every, region
            below = np.zeros(total, np.int64)
            below[slots] = np.arange(len(region))
            self.levels.append((*(x.reshape(-1, FAN_OUT) for x in (all_set, all_set ^ any_set, real)), below))
            every = np.bitwise_and.reduce(all_set.reshape(-1, FAN_OUT), axis=1)
            some = np.bitwise_or.reduce(any_set.reshape(-1, FAN_OUT), axis=1)
            region = np.repeat(region[first], rows)
        self.tops = np.arange(len(region))

    def linked(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places in `values` with few differences."""
        yield from self._open(len(self.levels) - 1, self.tops, self.tops)

    def _open(self, level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Compare the members of node a with those of node b, for all given pairs."""
        every, unshared, real, below = self.levels[level]
        for at in range(0, len(a), OPEN_PAIRS):
            own, other = a[at : at + OPEN_PAIRS], b[at : at + OPEN_PAIRS]
            differ = every[own][:, :, None] ^ every[other][:, None, :]
            if level:
                differ &= ~(unshared[own][:, :, None] | unshared[other][:, None, :])
            pair, i, j = np.nonzero(few_differences(differ))
            left, right = own[pair] * FAN_OUT + i, other[pair] * FAN_OUT + j
            kept = (left < right + (level > 0)) & real.ravel()[left] & real.ravel()[right]
            if level:
                yield from self._open(level - 1, below[left[kept]], below[right[kept]])
            else:
                yield left[kept], right[kept]


def merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots of a forest after joining the trees of each pair."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def turned(value: Column, quarters: Column) -> Column:
    """A 64-bit value read from a later quarter on, in a circle."""
    bits = F.lit(QUARTER_BITS) * quarters
    return F.call_function("shiftleft", value, bits).bitwiseOR(F.call_function("shiftrightunsigned", value, 64 - bits))


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join what is near within each region, one for each joined fingerprint."""
    for batch in batches:
        if not batch.num_rows:
            continue
        nodes = batch.column("nodes")
        region = np.repeat(np.arange(len(nodes)), np.diff(nodes.offsets.to_numpy()))
        index = GrayIndex(nodes.flatten().to_numpy().view(np.uint64), region)
        root = np.arange(len(index.values))
        for a, b in index.linked():
            root = merged(root, a, b)
        joined = np.flatnonzero(root != np.arange(len(root)))
        found = index.values.view(np.int64)
        start = batch.column("start").take(pa.array(index.region[joined]))
        yield pa.RecordBatch.from_arrays([start, pa.array(found[joined]), pa.array(found[root[joined]])], ["start", "a", "b"])


def near_links(nodes: DataFrame, work: WorkFolder) -> DataFrame:
    """Links (`a`, `b`) that join all fingerprints (`node`) with few differences.

    A region with more fingerprints than one task compares is dealt into parts, and every
    two parts meet in a task.
    """
    placed = nodes.select(F.explode(F.sequence(F.lit(0), F.lit(QUARTERS - 1))).alias("start"), "node")
    placed = placed.select("start", turned(F.col("node"), F.col("start")).alias("node"))
    placed = placed.withColumn("region", F.shiftrightunsigned("node", 64 - QUARTER_BITS))
    # There are at most 4 * 65,536 regions, so their sizes are always small enough to broadcast.
    sizes = work.saved(placed.groupBy("start", "region").count().filter("count > 1"))
    parts = placed.join(F.broadcast(sizes), ["start", "region"]).withColumn("parts", F.ceil(F.col("count") / PART_NODES))
    met = parts.withColumn("own", F.pmod(F.xxhash64("node"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    together = met.groupBy("start", "region", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    lists = together.agg(F.collect_list("node").alias("nodes")).filter(F.size("nodes") > 1)
    links = lists.select("start", "nodes").mapInArrow(_link, "start int, a long, b long")
    back = F.lit(QUARTERS) - F.col("start")
    return links.select(turned(F.col("a"), back).alias("a"), turned(F.col("b"), back).alias("b"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents that similar fingerprints link, directly or through others.

    Returns `doc_id`, `fingerprint` (16 hexadecimal digits) and `component_id` (smallest id
    of the group).  Texts without words, NULL ones too, have fingerprint 0 and are linked
    like any other.  Repeated rows return as often as they come in.  Rows without an id are
    grouped but never give a group its id, unless it has no other.
    """
    work = WorkFolder(docs.sparkSession, "simhash")
    picked = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    marked = work.saved(picked.mapInArrow(_fingerprints(shingle_words), f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, node long"))
    nodes = work.saved(marked.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")))
    roots = connected_components(near_links(nodes.select("node"), work), work)
    placed = work.saved(nodes.join(roots, "node", "left").select("node", "first_id", "n", F.coalesce("root", "node").alias("root")))
    groups = work.saved(placed.groupBy("root").agg(F.min("first_id").alias("component_id"), F.sum("n").alias("n")).filter("n > 1").drop("n"))
    # A document that is alone with its fingerprint and has no links needs no join.
    named = work.saved(placed.select("node", "root").join(small_side(groups), "root").select("node", "component_id"))
    joined = marked.join(small_side(named), "node", "left")
    return joined.select("doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id"))
