"""Cut texts into segments so that equal strings of a given length meet.

The fingerprint of a string is the smallest hash of its ``GRAM``-byte substrings.
Neighbouring start positions mostly share it, so a text falls into segments of start
positions with one fingerprint, about two for each ``length - GRAM`` bytes.  Equal
strings have equal fingerprints, wherever they stand.
"""

from __future__ import annotations

import numpy as np

from stellate.llm.texts import mix

GRAM = 16
_PRIME = 0x9E3779B97F4A7C15


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position; the last positions have none."""
    h, factor, width = mix(data.astype(np.uint64) + np.uint64(1)), _PRIME, 1
    while width < GRAM:
        h = h[:-width] * np.uint64(factor) + h[width:]
        factor = factor * factor % (1 << 64)
        width *= 2
    return mix(h)


def sliding_minimum(h: np.ndarray, window: int) -> np.ndarray:
    """The smallest of each ``window`` neighbours."""
    width = 1
    while width * 2 <= window:
        h = np.minimum(h[:-width], h[width:])
        width *= 2
    return np.minimum(h[:len(h) - (window - width)], h[window - width:]) if window > width else h


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(first start, number of starts, fingerprint, periodic)`` for the strings of
    ``length`` bytes within the texts of a block.

    Only a periodic segment can hold a string twice: its smallest hash comes back.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    grams = gram_hashes(data)
    least = sliding_minimum(grams, length - GRAM + 1)
    new = np.ones(len(least), bool)
    new[1:] = least[1:] != least[:-1]
    back = ~new
    back[1:] &= grams[:len(least) - 1] == least[:-1]
    cuts = offsets[1:-1]
    new[cuts[cuts < len(least)]] = True
    ends = np.minimum(cuts - length + 1, len(least))  # strings that begin later reach into the next text
    new[np.maximum(ends, offsets[:-2])[np.maximum(ends, offsets[:-2]) < len(least)]] = True
    first = np.flatnonzero(new)
    text = np.searchsorted(offsets, first, "right") - 1
    inside = first + length <= offsets[text + 1]
    starts = np.diff(np.append(first, len(least)))
    back = np.append(0, np.cumsum(back))
    periodic = back[first + starts] > back[first]
    return first[inside], starts[inside], least[first[inside]], periodic[inside]
