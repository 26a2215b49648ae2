"""Words and n-grams of whole texts as NumPy arrays, a few hundred kilobytes at a time.

Spark hands a task its rows as Arrow batches.  `text_blocks` cuts a batch into blocks of
whole documents, and `Words` finds every word of a block and its 64-bit hash with a fixed
number of array operations, so memory is bounded by the block (or by one long document).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

#: Odd multiplier of the polynomial word hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1 << 62, (1 << 63) - 1, 256, dtype=np.uint64)
_PLACES = np.random.default_rng(20240301).integers(1 << 62, (1 << 63) - 1, 64, dtype=np.uint64) | np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd number modulo 2**64."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every output bit depends on all input bits."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def byte_table(separators: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words are what lies between spaces and the controls from tab to carriage return.
SPACED = byte_table(b" \t\n\v\f\r")
#: Words are runs of digits, ASCII letters and all characters beyond ASCII.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


class TextBlock:
    """Some whole documents: their bytes in one array, and where each one begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut an Arrow string array into blocks of about `size` bytes; a NULL text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield TextBlock(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at)
        at = to


class Words:
    """The words of a block: `start` and `end` in its bytes, `doc` within the block, `hash`."""

    def __init__(self, block: TextBlock, table: np.ndarray = SPACED, lower: bool = False):
        self.block, self._lower = block, lower
        inside = table[block.data]
        edges = block.offsets[(block.offsets > 0) & (block.offsets < len(inside))]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[edges] = inside[edges]
        last = inside
        cut = inside[edges - 1]
        last[:-1] = inside[:-1] & ~inside[1:]
        last[edges - 1] = cut
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        #: Index of each document's first word, and the number of words at the end.
        self.bounds = np.searchsorted(self.start, block.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.block)), self.counts)

    @cached_property
    def _sums(self) -> np.ndarray:
        codes = _BYTE_CODES
        if self._lower:
            codes = codes.copy()
            codes[65:91] = codes[97:123]
        sums = np.zeros(len(self.block.data) + 1, np.uint64)
        np.cumsum(codes[self.block.data] * _powers_of(_BASE, len(self.block.data)), out=sums[1:])
        return sums

    @cached_property
    def hash(self) -> np.ndarray:
        return self.prefix_hash(len(self.block.data))

    def prefix_hash(self, width: int) -> np.ndarray:
        """Hash of the first `width` bytes of each word, or of the word if it is shorter."""
        inverse = _powers_of(_INVERSE, len(self._sums))[self.start]
        return mix((self._sums[np.minimum(self.start + width, self.end)] - self._sums[self.start]) * inverse)

    def ngrams(self, n: int) -> np.ndarray:
        """Hash of the n words from each word on; wrong where `starts(n)` is False."""
        return ngrams(self.hash, n)

    def starts(self, n: int) -> np.ndarray:
        """Whether n words of the same document begin at each word."""
        return np.arange(len(self.start)) + n <= self.bounds[1:][self.doc]


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive values; the last n - 1 values see zeros behind the end."""
    padded = np.concatenate([hashes, np.zeros(n - 1, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(n):
        total += padded[k : k + len(hashes)] * _PLACES[k % 64] if k < 64 else mix(padded[k : k + len(hashes)] + np.uint64(k))
    return mix(total)
