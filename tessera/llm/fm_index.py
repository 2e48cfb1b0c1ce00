"""An FM-index over a sequence of symbols: many patterns searched backwards at once with numpy.

The Burrows-Wheeler transform is kept in a wavelet matrix of packed bits, one level per bit of a symbol, so that
counting a symbol in a prefix takes one step per level. Suffixes are sorted by their first ``depth`` symbols only,
which is all that patterns of up to ``depth`` symbols can tell apart.
"""

from __future__ import annotations

import numpy as np


class FmIndex:
    """Index of ``symbols``, non-negative integers without large gaps, for patterns of at most ``depth``."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.symbols = np.append(symbols.astype(np.int64) + 1, 0)  # the end is smaller than any symbol
        rank, known = self.symbols, 1
        while known < depth:
            following = np.zeros_like(rank)
            following[:-known] = rank[known:] + 1
            rank = np.unique(rank * (rank.max(initial=0) + 2) + following, return_inverse=True)[1]
            known *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(self.symbols))])
        self._levels = []
        column = self.symbols[self.suffixes - 1]
        for bit in reversed(range(int(self.symbols.max(initial=0)).bit_length())):
            ones = (column >> bit) & 1
            packed = np.zeros(len(ones) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: -(-len(ones) // 8)] = np.packbits(ones.astype(np.uint8), bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self._levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        every = np.arange(len(self.starts) - 1)
        self._first = self._descend(every, np.zeros_like(every))

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where ``places`` of the transform end up on the way down to ``symbols``."""
        for bit, packed, before, zeros in self._levels:
            word, offset = places >> 6, (places & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << offset) - np.uint64(1)))
            places = np.where((symbols >> bit) & 1, zeros + ones, places - ones)
        return places

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of patterns after putting one symbol before each."""
        base = self.starts[symbols] - self._first[symbols]
        return base + self._descend(symbols, low), base + self._descend(symbols, high)

    def first_places(self, starts: np.ndarray, length: int) -> np.ndarray:
        """For each window of ``length`` symbols beginning at ``starts``, where its sequence first begins.

        A search ends early once a single suffix is left, which is the window itself.
        """
        found = starts.copy()
        last = self.symbols[starts + length - 1]
        active, low, high = np.arange(len(starts)), self.starts[last], self.starts[last + 1]
        for back in range(length - 2, -1, -1):
            several = high - low > 1
            active, low, high = active[several], low[several], high[several]
            low, high = self.extend(self.symbols[starts[active] + back], low, high)
        if len(active):
            ranges, which = np.unique(np.column_stack((low, high)), axis=0, return_inverse=True)
            padded = np.append(self.suffixes, len(self.suffixes))
            found[active] = np.minimum.reduceat(padded, ranges.ravel())[::2][which.ravel()]
        return found
