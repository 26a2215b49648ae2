"""Exact duplicates of whole texts, found with two Bloom filters.

The first filter remembers every text digest, the second one those met again.  Only rows
whose digest the second filter may hold are shuffled to be grouped; all others are known
to be unique and pass straight through.  False positives cost a little shuffle, never a
wrong answer.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwave.llm.storage import WorkFolder, small_side

#: Filter bits for each row, and the largest filter (32 MB) that is sent to executors.
BITS_PER_ROW = 16
MAX_FILTER_BITS = 1 << 28
MIN_FILTER_BITS = 1 << 15

NORMALISED = r"[\x20\x09-\x0D]+"


def _positions(digests: pa.Array, bits: int) -> np.ndarray:
    """Two filter positions for each 32-byte digest, shaped (rows, 2)."""
    values = np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(len(digests), 4)
    return (values[:, :2] % np.uint64(bits)).astype(np.int64)


def _mark(filter_bits: np.ndarray, positions: np.ndarray) -> None:
    np.bitwise_or.at(filter_bits, positions >> 3, (1 << (positions & 7)).astype(np.uint8))


def _holds(filter_bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return ((filter_bits[positions >> 3] >> (positions & 7).astype(np.uint8)) & 1).astype(bool).all(axis=1)


def _merge(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> tuple[bytes, bytes]:
    """Union of two (seen, repeated) pairs; what both have seen is repeated."""
    seen_a, twice_a, seen_b, twice_b = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (*a, *b))
    both = twice_a | twice_b | (seen_a & seen_b)
    return zlib.compress((seen_a | seen_b).tobytes(), 1), zlib.compress(both.tobytes(), 1)


def repeated_filter(digests: DataFrame, bits: int) -> np.ndarray:
    """Filter of the digests that occur more than once, merged in a tree on the executors."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            at = _positions(batch.column(0), bits)
            _, first, inverse, count = np.unique(at, axis=0, return_index=True, return_inverse=True, return_counts=True)
            again = _holds(seen, at[first]) | (count > 1)
            _mark(twice, at[first][again].ravel())
            _mark(seen, at[first].ravel())
        yield pa.RecordBatch.from_pydict({"seen": [zlib.compress(seen.tobytes(), 1)], "twice": [zlib.compress(twice.tobytes(), 1)]})

    parts = digests.select("digest").mapInArrow(build, "seen binary, twice binary")
    merged = parts.rdd.map(lambda r: (bytes(r.seen), bytes(r.twice))).treeReduce(_merge, depth=4)
    return np.frombuffer(zlib.decompress(merged[1]), np.uint8)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts; one row per document, the dropped ones too.

    Texts are equal when identical after replacing each run of spaces and controls from
    tab to carriage return by one space; NULL counts as empty.  Returns `doc_id`, `keep_id`
    (smallest id of the group), `group_size`, `kept` and `text_sha256`.  Of repeated rows
    with the same id and text exactly one is kept.  A row without an id sorts behind all
    ids.  Other columns are ignored, an empty table gives an empty result.
    """
    work = WorkFolder(docs.sparkSession, "exact-dedup")
    text = F.regexp_replace(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), NORMALISED, " ")
    digests = work.saved(
        docs.select(
            F.col(f"`{id_col}`").alias("doc_id"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    rows = digests.count()
    if not rows:
        twice = np.zeros(MIN_FILTER_BITS // 8, np.uint8)
    else:
        bits = 1 << max(MIN_FILTER_BITS, min(MAX_FILTER_BITS, rows * BITS_PER_ROW)).bit_length() - 1
        twice = repeated_filter(digests, bits)
    shared = docs.sparkSession.sparkContext.broadcast(twice)

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _holds(shared.value, _positions(batch.column("digest"), len(shared.value) * 8))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "maybe"])

    flagged = work.saved(digests.mapInArrow(flag, "doc_id " + digests.schema["doc_id"].dataType.simpleString() + ", digest binary, row long, maybe boolean"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    groups = flagged.filter("maybe").groupBy("digest").agg(first, F.count("*").alias("group_size"))
    # Written first, so that Spark can split the rows of one very large group in the join.
    groups = small_side(work.saved(groups.filter("group_size > 1")))
    grouped = (
        flagged.filter("maybe")
        .join(groups, "digest", "left")
        .select("doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"), "digest")
    )
    single = flagged.filter("NOT maybe").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    return single.unionByName(grouped).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
