"""Words and word shingles of whole texts as 64-bit hashes, in NumPy.

A word is a maximal run of characters outside the ASCII white space (space and
tab to carriage return). The functions take an Arrow string column, work on its
UTF-8 buffer and never build Python strings, so a batch costs a few passes over
its bytes. Equal words have equal hashes on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_WRAP = 1 << 64


def _letters(seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(0, _WRAP - 1, 256, np.uint64)


BYTE_VALUES = _letters(20_240_501)
#: The same values with A to Z read as a to z.
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
_PLACES = _letters(7)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; the longest table so far is kept."""
    table = _powers.get(base)
    if table is None or len(table) < count:
        table = np.full(max(count, 1 << 16), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return table[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes; a bijection, applied in place."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values ^= values >> np.uint64(33)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(33)
    return values


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts (one more at the end); null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, places, data = column.buffers()
    starts = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(starts):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def word_bounds(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each text (one more at the end)."""
    filled = np.zeros(len(data) + 1, bool)
    np.logical_not(_IS_SPACE[data], out=filled[:-1])
    breaks = np.zeros(len(data) + 1, bool)
    breaks[texts] = True
    first = filled.copy()
    first[1:] &= ~filled[:-1] | breaks[1:]
    last = filled[:-1] & (~filled[1:] | breaks[1:])
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, texts)


def hash_words(column: pa.Array, values: np.ndarray = LOWER_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a string column, and the number of the first word of each text (one more at the end)."""
    data, texts = utf8(column)
    starts, ends, firsts = word_bounds(data, texts)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(values[data], powers(_BASE, len(data)), out=sums[1:])
    np.cumsum(sums, out=sums)
    hashes = sums[ends] - sums[starts]
    hashes *= powers(pow(_BASE, -1, _WRAP), len(data))[starts]
    return mix(hashes), firsts


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of `size` words; runs start at each word and end within the array."""
    count = max(len(words) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out += words[k : k + count] * (_PLACES[k] | np.uint64(1))
    return mix(out)


def small_batches(batches: Iterable[pa.RecordBatch], limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the strings of each hold at most `limit` bytes, or one row.

    NumPy work on a batch then needs a bounded multiple of that, however long
    the texts are.
    """
    for batch in batches:
        sizes = np.zeros(len(batch) + 1, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
                sizes[1:] += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        sizes = np.cumsum(sizes)
        start = 0
        while start < len(batch):
            end = max(int(np.searchsorted(sizes, sizes[start] + limit, "right")) - 1, start + 1)
            yield batch.slice(start, end - start)
            start = end
