"""Fixed-size bitmaps of 64-bit keys: a first test that spares rows a shuffle.

A bitmap never misses a key that was put in.  Keys that it holds by chance only cost some
work, because an exact join or grouping always follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**27 bits are 16 MB, whatever the number of keys.
BITS = 27
_PART_BITS = 15  # Spark's bitmap functions work on parts of 32,768 bits


def key_bitmap(keys: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """Bitmap of a column of well-mixed 64-bit keys, put together by Spark."""
    place = F.col(column).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("held"))
    held = np.zeros((1 << (bits - _PART_BITS), 1 << (_PART_BITS - 3)), np.uint8)
    for row in parts.toArrow().to_pylist():
        held[row["part"] - 1] = np.frombuffer(row["held"], np.uint8)
    return held.ravel()


def holds(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key (unsigned 64-bit) may be in the bitmap."""
    place = (keys & np.uint64(len(bitmap) * 8 - 1)).astype(np.int64)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
