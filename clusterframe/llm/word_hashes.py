"""Words as 64-bit numbers."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash


class WordHashes(dict):
    """Numbers of words, remembered; all are forgotten when ``keep`` are held."""

    def __init__(self, keep: int = 500_000):
        super().__init__()
        self._keep = keep

    def __missing__(self, word: str | bytes) -> int:
        number = xxhash.xxh3_64_intdigest(word)
        if len(self) >= self._keep:
            self.clear()
        self[word] = number
        return number

    def of(self, words: list[str] | list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


#: A number for every byte, 0 for ASCII white space, and the odd factor between neighbours.
_BYTES = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64)
_BYTES[list(b" \t\n\x0b\x0c\r")] = 0
_FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the factor, and of its inverse."""
    up, down = np.full(size, _FACTOR, np.uint64), np.full(size, pow(_FACTOR, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_numbers(text: str | None) -> np.ndarray:
    """A number for every word of a text, where words are what stands between ASCII white space.

    All bytes are taken at once: a word's number is the sum of its bytes' numbers,
    each times a power for its place in the word.
    """
    values = _BYTES[np.frombuffer((text or "").encode(), np.uint8)]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1])[: len(inside)])
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(1 << max(17, len(values).bit_length()))
    values *= up[: len(values)]
    return mix(np.add.reduceat(values, starts) * down[starts])


def mix(numbers: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from others, one to one."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def windows(numbers: np.ndarray, width: int) -> np.ndarray:
    """A number for every ``width`` consecutive ones, depending on their order; none if there are fewer."""
    if len(numbers) < width:
        return np.empty(0, np.uint64)
    base, out = np.uint64(0x9E3779B97F4A7C15), np.zeros(len(numbers) - width + 1, np.uint64)
    for i in range(width):
        out = out * base + numbers[i : i + len(out)]
    return mix(out)
