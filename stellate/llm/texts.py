"""Arrow string columns as byte arrays, cut into blocks and words.

Python workers see a few megabytes of text at a time, whatever the size of
Spark's batches, so that numpy's temporary arrays stay small.  Only a single
document longer than the limit makes a block larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 2 << 20
_LONG_WORD = 48
_PRIME = np.uint64(0x9E3779B185EBCA87)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and where each text begins (one more entry: the end)."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` for runs of rows of about ``limit`` bytes."""
    data, offsets = utf8(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        end = min(end, len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


@lru_cache(1)
def _word_bytes() -> np.ndarray:
    """Lower-case form of bytes inside words, 0 for the others.  Words consist
    of ASCII letters and digits and of everything beyond ASCII."""
    table = np.zeros(256, np.uint8)
    for b in range(256):
        if b >= 0x80 or chr(b).isalnum():
            table[b] = ord(chr(b).lower()) if b < 0x80 else b
    return table


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block: ``(lower-cased bytes, starts, ends, first word of each text)``.

    The last array has one more entry than there are texts.
    """
    low = _word_bytes()[data]
    inside = low != 0
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return low, starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def word_hashes(low: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    lengths = ends - starts
    h = lengths.astype(np.uint64)
    live = np.flatnonzero(lengths <= _LONG_WORD)
    at, left, value = starts[live], lengths[live], h[live]
    while len(live):
        value = value * _PRIME + low[at]
        over = left == 1
        if over.any():
            h[live[over]] = value[over]
            stay = ~over
            live, at, left, value = live[stay], at[stay], left[stay], value[stay]
        at = at + 1
        left = left - 1
    for i in np.flatnonzero(lengths > _LONG_WORD):
        h[i] = xxhash.xxh64_intdigest(low[starts[i]:ends[i]].tobytes())
    return mix(h)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` of each range, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
