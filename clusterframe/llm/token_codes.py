"""Directly addressable codes for token ids.

An id is cut into 8-bit chunks, lowest first.  Level 0 holds the first chunk of
every id and a bit that says whether the id goes on; level 1 holds the next
chunk of those that do, and so on.  A directory of counts before every 512 bits
finds an id's place in the next level, so any id is read without decoding others.

Layout, little-endian: count and number of levels (uint32 each), the number of
chunks of every level (uint32), then per level its chunks, its bitmap and its
directory (uint32).
"""

from __future__ import annotations

import numpy as np

_BLOCK = 512
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def encode(ids: np.ndarray) -> bytes:
    """Code an array of ids below 2**32."""
    rest = np.asarray(ids, np.uint32)
    sizes, parts = [], []
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(_ONES[bits], np.arange(0, len(bits), _BLOCK // 8), dtype=np.uint32) if len(bits) else []
        directory = np.concatenate([[0], np.cumsum(blocks)[:-1]]) if len(bits) else np.empty(0)
        sizes.append(len(rest))
        parts += [(rest & 255).astype(np.uint8).tobytes(), bits.tobytes(), directory.astype("<u4").tobytes()]
        rest = rest[more] >> 8
        if not len(rest):
            break
    return np.array([sizes[0], len(sizes), *sizes], "<u4").tobytes() + b"".join(parts)


class TokenCodes:
    """Reads ids from the bytes that ``encode`` returns."""

    def __init__(self, data: bytes):
        self._length, levels = (int(x) for x in np.frombuffer(data, "<u4", 2))
        sizes = np.frombuffer(data, "<u4", levels, 8)
        at, self._levels = 8 + 4 * levels, []
        for size in map(int, sizes):
            n_bytes = -(-size // 8)
            n_blocks = -(-size // _BLOCK)
            chunks = np.frombuffer(data, np.uint8, size, at)
            bits = np.frombuffer(data, np.uint8, n_bytes, at + size)
            directory = np.frombuffer(data, "<u4", n_blocks, at + size + n_bytes)
            self._levels.append((chunks, bits, directory))
            at += size + n_bytes + 4 * n_blocks

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, place: int) -> int:
        """One id, found through the directories."""
        if not 0 <= place < self._length:
            raise IndexError(place)
        value = 0
        for shift, (chunks, bits, directory) in enumerate(self._levels):
            value |= int(chunks[place]) << 8 * shift
            if not bits[place >> 3] >> (place & 7) & 1:
                break
            place = self._rank(bits, directory, place)
        return value

    @staticmethod
    def _rank(bits: np.ndarray, directory: np.ndarray, place: int) -> int:
        """Ones in front of ``place``."""
        block = place // _BLOCK
        whole = int(_ONES[bits[block * _BLOCK // 8 : place >> 3]].sum())
        return int(directory[block]) + whole + bin(int(bits[place >> 3]) & (1 << (place & 7)) - 1).count("1")

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` up to ``stop``, as little-endian uint32."""
        out = np.zeros(stop - start, "<u4")
        places = np.arange(stop - start)
        for shift, (chunks, bits, directory) in enumerate(self._levels):
            if stop <= start:
                break
            out[places] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * shift)
            first = start & ~7
            more = np.unpackbits(bits[first >> 3 : -(-stop // 8)], bitorder="little")[start - first : stop - first] > 0
            if not more.any():
                break
            places = places[more]
            start = self._rank(bits, directory, start)
            stop = start + len(places)
        return out
