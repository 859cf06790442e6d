"""Sort suffixes in two stages, and find strings that occur more than once.

Only suffixes that are smaller than their successors are compared with each other.  The
order of the rest follows from them: a scan over the buckets of first bytes, in
ascending order, appends to its bucket each larger suffix whose successor it passes.
"""

from __future__ import annotations

import numpy as np


def rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its successor; the last one is not."""
    differs = text[:-1] != text[1:]
    step = np.flatnonzero(differs)  # equal bytes are as the next step
    up = np.append(text[step] < text[step + 1], False)
    return up[np.append(0, np.cumsum(differs))]


def sort_suffixes(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted suffixes, and those that their order depends on, in the order of their
    first ``depth`` bytes.

    The text ends with ``depth`` zero bytes, which occur in the strings of interest
    nowhere else; ``wanted`` marks positions before them.
    """
    small = rising(text)
    # A suffix that is not smaller than its successor needs that one in the order, too.
    needed = wanted.copy()
    at = np.flatnonzero(wanted & ~small)
    while len(at := at[at + 1 < len(text) - depth] + 1):
        at = at[~needed[at]]
        needed[at] = True
        at = at[~small[at]]
    windows = np.lib.stride_tricks.sliding_window_view(text, depth)
    direct = np.flatnonzero(needed & small)
    direct = direct[np.argsort(np.ascontiguousarray(windows[direct]).view(f"S{depth}").reshape(-1), kind="stable")]
    edges = np.searchsorted(text[direct], np.arange(257))

    induced = needed & ~small
    before = np.append(text[-1:], text[:-1])  # the byte in front of each suffix
    has_induced = np.append(False, induced[:-1])  # whether the suffix in front is one to induce
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    final = np.flatnonzero(induced & (np.arange(len(text)) + 1 >= len(text) - depth))
    for byte in np.unique(text[final]):  # followed by the closing zeros, the smallest of all
        waiting[byte].append(final[text[final] == byte])
    order = []
    for byte in np.unique(text[needed]):
        now = np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        bucket = []
        while len(now):
            bucket.append(now)
            now = now[has_induced[now] & (before[now] == byte)] - 1
        bucket = np.concatenate([*bucket, direct[edges[byte]:edges[byte + 1]]])
        order.append(bucket)
        source = bucket[has_induced[bucket] & (before[bucket] > byte)]
        source = source[np.argsort(before[source], kind="stable")]
        first = before[source]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        for part in np.split(source, cuts):
            if len(part):
                waiting[before[part[0]]].append(part - 1)
    return np.concatenate(order) if order else direct


def same_prefix(text: np.ndarray, order: np.ndarray, depth: int, step: int = 1 << 16) -> np.ndarray:
    """Whether each suffix shares its first ``depth`` bytes with the one before it in the order."""
    windows = np.lib.stride_tricks.sliding_window_view(text, depth)
    result = np.zeros(len(order), bool)
    for at in range(1, len(order), step):
        part = windows[order[at - 1:at + step]]
        result[at:at + step] = (part[1:] == part[:-1]).all(axis=1)
    return result


def repeats(parts: list[bytes] | np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int) -> list[np.ndarray]:
    """For each part of a text, which of its first ``starts`` positions begin a string of
    ``depth`` bytes that also begins earlier.

    ``ranks`` orders the parts.  Parts are UTF-8, whose bytes stay below 255, so they
    are shifted by one and zero separates them.
    """
    sizes = np.array([len(p) for p in parts]) + 1
    text = np.frombuffer(b"\xff".join(parts) + b"\xff" * (depth + 1), np.uint8) + np.uint8(1)
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(parts)), starts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
    position = begins[owner] + offset
    wanted = np.zeros(len(text), bool)
    wanted[position] = True
    order = sort_suffixes(text, wanted, depth)
    order = order[wanted[order]]
    rank = np.zeros(len(text), np.int64)
    rank[position] = (ranks[owner] << 32) + offset
    new = np.flatnonzero(~same_prefix(text, order, depth))
    earliest = np.minimum.reduceat(rank[order], new)
    later = np.zeros(len(text), bool)
    later[order] = rank[order] > np.repeat(earliest, np.diff(np.append(new, len(order))))
    return np.split(later[position], np.cumsum(starts)[:-1])
