"""An FM-index over word numbers: finds every place of many phrases at once.

Built per block of text inside a task. ``PhraseIndex`` sorts the suffixes of a
sequence of small whole numbers, keeps the Burrows-Wheeler transform in a wavelet
matrix, and keeps the position of every ``SAMPLE``-th place only.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The sorted order of all suffixes, by doubling the compared length."""
    count, step = len(symbols), 1
    _, rank = np.unique(symbols, return_inverse=True)
    rank = rank.astype(np.int64)
    while True:
        after = np.zeros(count, dtype=np.int64)
        after[:-step] = rank[step:] + 1
        pairs = rank * (count + 1) + after
        order = np.argsort(pairs)
        ordered = pairs[order]
        new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank[order] = new
        step *= 2
        if new[-1] == count - 1 or step >= count:
            return order


class _WaveletMatrix:
    """Counts of a symbol before a position, one bit plane at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.planes = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.planes.append((bit, ones.astype(bool), before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its end."""
        starts = np.zeros_like(ends)
        for bit, _, before, zeros in self.planes:
            one = ((symbols >> bit) & 1).astype(bool)
            starts, ends = (np.where(one, zeros + before[x], x - before[x]) for x in (starts, ends))
        return ends - starts

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbol at each position."""
        out = np.zeros_like(at)
        for bit, ones, before, zeros in self.planes:
            one = ones[at]
            out |= one.astype(at.dtype) << bit
            at = np.where(one, zeros + before[at], at - before[at])
        return out


class PhraseIndex:
    """All places of phrases in ``symbols``, whole numbers from 1 to ``highest``."""

    def __init__(self, symbols: np.ndarray, highest: int):
        symbols = np.append(symbols, 0).astype(np.int64)
        order = _suffix_order(symbols)
        self.count = len(symbols)
        self.turned = _WaveletMatrix(symbols[order - 1], max(1, int(highest).bit_length()))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=highest + 1))])
        self.sampled = order % SAMPLE == 0
        self.samples = order[self.sampled]
        self.sample_at = np.cumsum(self.sampled) - 1

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and start of every occurrence; ``phrases`` is a matrix with one phrase per row."""
        rows = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.count, np.int64)
        for column in phrases.T[::-1]:  # backward search
            symbols = column[rows]
            low, high = (self.smaller[symbols] + self.turned.rank(symbols, x) for x in (low, high))
            found = low < high
            rows, low, high = rows[found], low[found], high[found]
        times = high - low
        ends = np.cumsum(times)
        at = np.repeat(low - ends + times, times) + np.arange(ends[-1] if len(ends) else 0)
        return np.repeat(rows, times), self._locate(at)

    def _locate(self, at: np.ndarray) -> np.ndarray:
        """Step back through the text until a sampled position is reached."""
        out = np.zeros(len(at), np.int64)
        left, steps = np.arange(len(at)), 0
        while len(left):
            here = self.sampled[at]
            out[left[here]] = self.samples[self.sample_at[at[here]]] + steps
            left, at = left[~here], at[~here]
            symbols = self.turned.symbol(at)
            at = self.smaller[symbols] + self.turned.rank(symbols, at)
            steps += 1
        return out
