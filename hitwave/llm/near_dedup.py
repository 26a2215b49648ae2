"""Near-duplicate documents with an LSH forest over MinHash signatures.

A text is its set of word shingles.  Equal sets are one node.  Each node's 64 MinHash
values are read in 16 different orders, one for each tree of the forest; nodes whose
orders begin alike are neighbours in that tree.  A region, the nodes that share a prefix
of four values, is compared as a whole if one task can do so.  All pairs are confirmed on
their full shingle sets, and confirmed links are joined to components.

A denser region goes deeper: its nodes are sorted by their whole order and cut into runs,
so that each node meets those with which it shares the longest prefixes.  That links most
of a large group of copies.  Then all its nodes that are still in different components are
compared wherever they can be similar: two such sets have one of their rarest shingles in
common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwave.llm.bitmaps import holds, key_bitmap
from hitwave.llm.components import connected_components
from hitwave.llm.storage import WorkFolder, small_side
from hitwave.llm.words import SPACED, TextBlock, Words, mix, text_blocks

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
HASHES = 64
TREES = 16
PREFIX = 4
#: Nodes that one task compares with each other; a denser region is many tasks.
REGION_NODES = 1000
#: Bits of a shingle by which its frequency is looked up.
FREQUENCY_BITS = 20

_FACTORS = np.random.default_rng(11).integers(1 << 62, (1 << 63) - 1, HASHES, dtype=np.uint64) | np.uint64(1)
#: Bits of a shingle's hash that sets are compared by.
_SET_BITS = 48


def shingle_sets(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit shingle hashes (sorted) of each document, and where each begins.

    A text of fewer words is one shingle, a text without words has none.
    """
    words = Words(block, SPACED, lower=True)
    whole = {n: words.ngrams(n) for n in range(1, size + 1)}
    sets = [np.unique(whole[min(n, size)][at : at + max(n - size, 0) + 1]) if n else np.zeros(0, np.uint64) for at, n in zip(words.bounds[:-1].tolist(), words.counts.tolist(), strict=True)]
    return np.concatenate(sets), np.append(0, np.cumsum([len(own) for own in sets]))


def pack(hashes: np.ndarray) -> bytes:
    """A sorted set of hashes, shortened to the bits that sets are compared by."""
    short = np.unique(hashes & np.uint64((1 << _SET_BITS) - 1))
    return short.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : _SET_BITS // 8].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The values of one or more packed sets."""
    size = _SET_BITS // 8
    values = np.zeros((len(packed) // size, 8), np.uint8)
    values[:, :size] = np.frombuffer(packed, np.uint8).reshape(-1, size)
    return values.view("<u8").ravel()


def set_identities(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """64-bit identity of each set, 0 for an empty one."""
    total = np.add.reduceat(np.append(mix(shingles), np.uint64(0)), bounds[:-1])
    return np.where(np.diff(bounds) > 0, mix(total ^ np.diff(bounds).astype(np.uint64)), np.uint64(0))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values of each set, as 16-bit names of the winning shingles: (sets, HASHES)."""
    spread, ranks = mix(shingles), np.full(len(shingles) + 1, ~np.uint64(0))
    least = np.empty((HASHES, len(bounds) - 1), np.uint16)
    for k, factor in enumerate(_FACTORS):
        np.multiply(spread, factor, out=ranks[:-1])
        least[k] = mix(np.minimum.reduceat(ranks, bounds[:-1])) >> np.uint64(48)
    return np.ascontiguousarray(least.T)


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
            for block in text_blocks(batch.column("text")):
                shingles, bounds = shingle_sets(block, size)
                counts.append(np.diff(bounds))
                ids.append(set_identities(shingles, bounds).view(np.int64))
                values += [row.tobytes() for row in signatures(shingles, bounds)]
            n = np.concatenate(counts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(np.concatenate(ids), mask=n == 0), pa.array(values, pa.binary())], ["doc_id", "n_shingles", "node", "signature"])

    return sketch


def forest_regions(nodes: DataFrame, work: WorkFolder) -> tuple[DataFrame, DataFrame]:
    """Regions of the forest with two nodes at least, and the nodes of dense regions.

    The regions (`region`, `node`) have the dense ones in sorted runs, from half of the
    trees.  Of regions with the same nodes, as most pairs of copies have in many trees, one
    stays.
    """
    twice = F.concat("signature", "signature")  # each tree reads the values from another one on
    placed = nodes.select("node", twice.alias("values"), F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    begin = F.col("tree") * (2 * HASHES // TREES) + 1
    read = F.substring("values", begin, F.lit(2 * HASHES))
    rows = placed.select("node", "tree", F.xxhash64("tree", F.substring("values", begin, F.lit(2 * PREFIX))).alias("region"), read.alias("order"))
    sizes = work.saved(rows.groupBy("region").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who")).filter("n > 1"))
    small = sizes.filter(F.col("n") <= REGION_NODES).groupBy("n", "who").agg(F.min("region").alias("region"))
    whole = rows.select("region", "node").join(small.select("region"), "region")
    crowd = rows.join(small_side(sizes.filter(F.col("n") > REGION_NODES).select("region")), "region")
    crowded = work.saved(crowd.select("node").distinct())
    if crowded.isEmpty():
        return work.saved(whole), crowded
    # Sorted rows are numbered from 0 within each partition, so a quotient names a run.
    place = F.monotonically_increasing_id()
    ordered = crowd.filter(F.col("tree") % 2 == 0).orderBy("tree", "order", "node").select("node", F.floor(place / REGION_NODES).alias("run"))
    runs = ordered.select(F.xxhash64(F.lit("run"), "run").alias("region"), "node")
    return work.saved(whole.unionByName(work.saved(runs))), crowded


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set: (`node`, `root`, `shingle`).

    They are so many that two sets of the wanted similarity have one of them in common.
    That holds for any order of the shingles, so frequencies may be rough.
    """
    shift = np.uint64(_SET_BITS - FREQUENCY_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            values = unpack(b"".join(batch.column("shingles").to_pylist()))
            total += np.bincount((values >> shift).astype(np.int64), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["slot", "n"])

    counted = sets.select("shingles").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(1 << FREQUENCY_BITS, np.int64)
    frequency[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(frequency)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rarest = [np.zeros(0, np.uint64)]
            for value in batch.column("shingles").to_pylist():
                own = unpack(value)
                rarest.append(own[np.lexsort((own, shared.value[own >> shift]))][: len(own) + 1 + -percent * len(own) // 100])
            times = [len(own) for own in rarest[1:]]
            columns = [pa.array(np.repeat(batch.column(c).to_numpy(), times)) for c in ("node", "root")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(rarest).astype(np.int64))], ["node", "root", "shingle"])

    return sets.select("node", "root", "shingles").mapInArrow(pick, "node long, root long, shingle long")


def regions_between(rare: DataFrame, work: WorkFolder) -> DataFrame:
    """Regions in which nodes with a rare shingle in common meet those of other components.

    Where more nodes than one task compares have a shingle, they are dealt into parts, and
    those outside the largest component are also sent to every part.
    """
    of_root = rare.groupBy("shingle", "root").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who"))
    largest = F.max(F.struct("n", "root"))
    mixed = of_root.groupBy("shingle").agg(F.sum("n").alias("n"), F.bit_xor("who").alias("who"), largest.alias("largest"), F.count("*").alias("roots")).filter("roots > 1")
    once = mixed.groupBy("n", "who").agg(F.min(F.struct("shingle", "largest")).alias("key"))
    keys = work.saved(once.select(
        "key.shingle", F.col("key.largest.root").alias("home"),
        F.ceil(F.col("n") / REGION_NODES).alias("parts"),
        F.ceil((F.col("n") - F.col("key.largest.n")) / REGION_NODES).alias("guests"),
    ))
    rows = rare.join(small_side(keys), "shingle")
    part, guest = F.pmod(F.xxhash64("node", F.lit(1)), "parts"), F.pmod(F.xxhash64("node", F.lit(2)), "guests")
    own = rows.select("node", "shingle", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("guests") - 1)).alias("guest"))
    sent = rows.filter("parts > 1 AND root <> home").select("node", "shingle", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), guest.alias("guest"))
    return own.unionByName(sent).select(F.xxhash64("shingle", "part", "guest").alias("region"), "node")


def similar_pairs(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of sorted sets whose intersection is `percent` of their union at least."""
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2)
    else:
        owner = np.repeat(np.arange(len(sets)), size)
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        new = np.append(True, values[1:] != values[:-1])
        row = np.cumsum(new) - 1
        shared = np.bincount(row)[row] > 1
        row, owner = row[shared], owner[shared]
        row = np.cumsum(np.append(True, row[1:] != row[:-1])) - 1 if len(row) else row
        common = np.zeros((len(sets), len(sets)), np.float32)
        step = max(1, (1 << 23) // len(sets))  # 32 MB of the incidence matrix at a time
        for begin in range(0, int(row[-1]) + 1 if len(row) else 0, step):
            part = slice(*np.searchsorted(row, [begin, begin + step]))
            seen = np.zeros((int(row[part][-1]) - begin + 1, len(sets)), np.float32)
            seen[row[part] - begin, owner[part]] = 1
            common += seen.T @ seen
    common = np.triu(common, 1).astype(np.int64)
    alike = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    yield from zip(*(x.tolist() for x in np.nonzero(alike & (common > 0))), strict=True)


def _confirm(percent: int):
    def confirm(group: pa.Table) -> pa.Table:
        nodes, first = np.unique(group["node"].to_numpy(), return_index=True)
        column = group["shingles"].combine_chunks()
        sets = [unpack(column[int(i)].as_py()) for i in first]
        root = list(range(len(nodes)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for a, b in similar_pairs(sets, percent) if len(sets) > 1 else ():
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        joined = [i for i in range(len(nodes)) if find(i) != i]
        return pa.table({"a": nodes[joined], "b": nodes[[find(i) for i in joined]]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return confirm


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents that similar texts link, directly or through others.

    Words are split at spaces and controls from tab to carriage return, with A-Z
    lower-cased.  Returns `doc_id`, `n_shingles`, `component_id` (smallest id of the group)
    and `kept` (whether the document is that one).  A NULL or empty text is linked with
    nothing.  Repeated rows share a group and, having the same id, the value of `kept`.
    Rows without an id are grouped but never give a group its id, unless it has no other.
    """
    work = WorkFolder(docs.sparkSession, "near-dedup")
    picked = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    sketched = work.saved(picked.mapInArrow(_sketch(shingle_words), f"doc_id {kind}, n_shingles long, node long, signature binary"))
    nodes = work.saved(sketched.filter("node IS NOT NULL").groupBy("node", "signature").agg(F.min("doc_id").alias("doc_id")))
    regions, crowded = forest_regions(nodes, work)

    def shingles_of(compared: DataFrame) -> DataFrame:
        """Full sets of the given nodes, and of some others: (`node`, `shingles`)."""
        keys = nodes.join(compared, "node", "left_semi").select(F.xxhash64("doc_id").alias("key"))
        wanted = docs.sparkSession.sparkContext.broadcast(key_bitmap(keys, "key"))

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("text").filter(pa.array(holds(wanted.value, batch.column("key").to_numpy().view(np.uint64))))
                for block in text_blocks(texts):
                    shingles, bounds = shingle_sets(block, shingle_words)
                    sets = [pack(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(set_identities(shingles, bounds).view(np.int64)), pa.array(sets, pa.binary())], ["node", "shingles"])

        return picked.select(F.xxhash64("doc_id").alias("key"), "text").mapInArrow(gather, "node long, shingles binary")

    def confirmed(regions: DataFrame, sets: DataFrame) -> DataFrame:
        return regions.join(sets, "node").groupBy("region").applyInArrow(_confirm(percent), "a long, b long")

    roots = connected_components(confirmed(regions, shingles_of(regions.select("node").distinct())), work)
    if not crowded.isEmpty():
        sets = shingles_of(crowded).join(crowded, "node", "left_semi").dropDuplicates(["node"])
        sets = work.saved(sets.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "shingles"))
        between = regions_between(work.saved(rare_shingles(sets, percent)), work)
        more = confirmed(between, sets.select("node", "shingles"))
        roots = connected_components(roots.toDF("a", "b").unionByName(more), work)
    placed = work.saved(sketched.select("doc_id", "n_shingles", "node").join(roots, "node", "left").select("doc_id", "n_shingles", F.coalesce("root", "node").alias("root")))
    groups = placed.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")).filter("n > 1")
    # Written first, so that Spark can split the rows of one very large group in the join.
    joined = placed.join(small_side(work.saved(groups.drop("n"))), "root", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))
