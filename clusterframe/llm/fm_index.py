"""FM-index over sequences of numbers: a wavelet matrix searched backwards."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of a symbol in front of a place, from one bitmap per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]).astype(np.int32)
            self._levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        # Equal symbols now lie together: where each begins.
        self._begin = np.full(1 << bits, -1, np.int64)
        firsts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._begin[symbols[firsts]] = firsts

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each symbol how often it occurs in front of its place."""
        places = places.astype(np.int64)
        for bit, packed, before, zeros in self._levels:
            word, rest = places >> 6, (places & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places - self._begin[symbols]


class FmIndex:
    """Index of a text of numbers from 1 on, in which 0 separates sequences.

    ``width`` is the length of the windows it is asked for; suffixes are sorted by
    one symbol more than that, which is as far as a search looks.
    """

    def __init__(self, text: np.ndarray, width: int):
        self.width = width
        ranks, sorted_by = text.astype(np.int64), 1
        while sorted_by < width:
            step = min(sorted_by, width - sorted_by)
            ranks, sorted_by = _pairs(ranks, step), sorted_by + step
        finer = _pairs(ranks, 1)
        self.suffixes = np.argsort(finer, kind="stable")
        self._wavelet = WaveletMatrix(text[self.suffixes - 1], max(1, int(text.max()).bit_length()))
        self._smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        starts = np.flatnonzero(np.diff(ranks[self.suffixes], prepend=-1))
        sizes = np.diff(np.append(starts, len(text)))
        #: Rows of all suffixes that begin with the same window as that of a row.
        self._low, self._high = np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of suffixes that begin with the symbol and then as those of rows ``low`` to ``high``."""
        first = self._smaller[symbols]
        return first + self._wavelet.rank(symbols, low), first + self._wavelet.rank(symbols, high)

    def shorten(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that share the first ``width`` symbols with rows ``low`` to ``high``."""
        return self._low[low], self._high[high - 1]


def _pairs(ranks: np.ndarray, step: int) -> np.ndarray:
    """Ranks of every place by its own rank and then that of the place ``step`` on."""
    after = np.append(ranks[step:] + 1, np.zeros(min(step, len(ranks)), np.int64))
    return np.unique(ranks * (int(ranks.max()) + 2) + after, return_inverse=True)[1]


def repeated_windows(sequences: list[np.ndarray], times: np.ndarray, width: int) -> np.ndarray:
    """Which windows of each sequence occur more than once, as bits: the lowest for its first window.

    ``sequences`` hold any numbers, at least ``width`` and less than ``width`` + 64
    of them, and stand for ``times`` equal ones each.  All are streamed through the
    index together, one symbol a step from their ends.
    """
    sizes = np.array([len(s) for s in sequences])
    _, numbers = np.unique(np.concatenate(sequences), return_inverse=True)
    ends = np.cumsum(sizes + 1) - 1
    text = np.zeros(int(ends[-1]) + 1, np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    text[np.delete(np.arange(len(text)), ends)] = numbers + 1
    index = FmIndex(text, width)
    seen = np.concatenate([[0], np.cumsum(times[owner[index.suffixes]])])
    found = np.zeros(len(sizes), np.uint64)
    low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(text))
    for step in range(1, int(sizes.max()) + 1):
        active = np.flatnonzero(sizes >= step)
        some_low, some_high = index.extend(text[ends[active] - step], low[active], high[active])
        if step >= width:
            some_low, some_high = index.shorten(some_low, some_high)
            repeated = (seen[some_high] - seen[some_low] > 1).astype(np.uint64)
            found[active] |= repeated << (sizes[active] - step).astype(np.uint64)
        low[active], high[active] = some_low, some_high
    return found
