"""A full-text index of a sequence of symbols that answers many searches at once.

The index is the Burrows-Wheeler transform of the sequence in a wavelet matrix,
whose ranks narrow the range of suffixes that begin with a phrase, one symbol at a
time from its end.  Every ``SAMPLE``-th position is stored; the others are found by
stepping back through the sequence to a stored one.
"""

from __future__ import annotations

import numpy as np

from stellate.llm.texts import ranges

SAMPLE = 8


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in their order, by doubling the compared length."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.zeros(n, np.int64)
    ordered = symbols[order]
    rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
    step = 1
    while n and rank[order[-1]] < n - 1:
        follow = np.zeros(n, np.int64)
        follow[:-step] = rank[step:] + 1
        key = rank * (n + 1) + follow
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        step *= 2
    return order


class FMIndex:
    """``symbols`` are positive integers; 0 ends the sequence and is added here."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0)
        order = sort_suffixes(text)
        self.last = text[order - 1]  # the symbol before each suffix
        self.stored = order % SAMPLE == 0
        self.stored_rank = np.cumsum(self.stored) - 1
        self.positions = order[self.stored]
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.levels = []
        row = self.last
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = row >> bit & 1
            rank = np.concatenate(([0], np.cumsum(ones)))
            self.levels.append((bit, rank, len(text) - int(rank[-1])))
            row = np.concatenate((row[ones == 0], row[ones == 1]))

    def step(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the suffixes that begin with each symbol, followed by one of the
        first ``places`` suffixes, end in the order."""
        at, first = places, np.zeros_like(places)
        for bit, rank, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            at = np.where(one, zeros + rank[at], at - rank[at])
            first = np.where(one, zeros + rank[first], first - rank[first])
        return self.smaller[symbols] + at - first

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of phrases of one length, a row each: ``(phrase, position)``."""
        found = np.flatnonzero((phrases < len(self.smaller) - 1).all(axis=1))
        low, high = np.zeros(len(found), np.int64), np.full(len(found), len(self.last))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[found, column]
            low, high = self.step(symbols, low), self.step(symbols, high)
            some = low < high
            found, low, high = found[some], low[some], high[some]
        return np.repeat(found, high - low), self.locate(ranges(low, high - low))

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Positions in the sequence of suffixes given by their places in the order."""
        result, walking, steps = np.zeros(len(places), np.int64), np.arange(len(places)), 0
        while len(walking):
            known = self.stored[places]
            result[walking[known]] = self.positions[self.stored_rank[places[known]]] + steps
            walking, places = walking[~known], places[~known]
            places = self.step(self.last[places], places)
            steps += 1
        return result
