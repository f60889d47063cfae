"""An FM-index over a sequence of small integers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    size, step = len(symbols), 1
    while True:
        later = np.zeros(size, np.int64)
        later[: max(0, size - step)] = rank[step:] + 1
        key = rank * (size + 1) + later
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.append(0, np.cumsum(key[1:] != key[:-1]))[:size]
        if step >= size or rank[order[-1]] == size - 1:
            return order
        step *= 2


class WaveletTree:
    """Counts of each symbol before any position, from one bit vector per binary digit."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.levels = []
        for digit in reversed(range(digits)):
            bit = (symbols >> digit) & 1
            ones = np.append(0, np.cumsum(bit))
            self.levels.append((digit, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many of each ``symbol`` come before position ``at``."""
        low = np.zeros_like(at)
        for digit, ones, zeros in self.levels:
            one = (symbol >> digit) & 1 == 1
            at = np.where(one, zeros + ones[at], at - ones[at])
            low = np.where(one, zeros + ones[low], low - ones[low])
        return at - low

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbol at each position."""
        found = np.zeros_like(at)
        for digit, ones, zeros in self.levels:
            one = ones[at + 1] > ones[at]
            found |= one.astype(at.dtype) << digit
            at = np.where(one, zeros + ones[at], at - ones[at])
        return found


class FMIndex:
    """Finds phrases by backward search and places them by sampled suffix positions.

    ``symbols`` are positive integers up to ``most``; zeros part the texts and match
    nothing.
    """

    SAMPLE = 8

    def __init__(self, symbols: np.ndarray, most: int):
        # A last, smallest symbol ends the sequence, so that its suffixes differ.
        text = np.append(np.asarray(symbols, np.int64) + 1, 0)
        order = suffix_order(text)
        last = text[order - 1]
        self.tree = WaveletTree(last, int(most + 1).bit_length())
        self.before = np.append(0, np.cumsum(np.bincount(last, minlength=most + 2)))
        self.sampled = order % self.SAMPLE == 0
        self.place = order[self.sampled]
        self.nth_sample = np.cumsum(self.sampled) - 1

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of each row of ``phrases`` (its first ``lengths`` symbols).

        Returns the phrase number and the position of every occurrence.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.sampled), np.int64)
        for column in reversed(range(phrases.shape[1])):
            on = np.flatnonzero((lengths > column) & (low < high))
            symbol = phrases[on, column].astype(np.int64) + 1
            low[on] = self.before[symbol] + self.tree.rank(symbol, low[on])
            high[on] = self.before[symbol] + self.tree.rank(symbol, high[on])
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        rows = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return phrase, self._positions(rows)

    def _positions(self, rows: np.ndarray) -> np.ndarray:
        """Walk each row back to a sampled suffix, counting the steps."""
        found, left, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(left):
            known = self.sampled[rows]
            found[left[known]] = self.place[self.nth_sample[rows[known]]] + steps
            left, rows = left[~known], rows[~known]
            symbol = self.tree.symbol(rows)
            rows = self.before[symbol] + self.tree.rank(symbol, rows)
            steps += 1
        return found
