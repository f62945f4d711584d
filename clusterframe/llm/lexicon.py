"""A minimal acyclic transducer from words to token ids.

Words that share beginnings share states, and so do words that share endings.
Every edge knows how many words sort before those behind it, so the edges of a
word add up to its place in the list of id outputs.

Layout, little-endian uint32: number of edges, of states and of words, the first state; per edge
its character, its target and the words before it; per state its first edge and
whether a word ends there; per word where its ids start; all ids.
"""

from __future__ import annotations

import mmap
import tempfile
from bisect import bisect_left
from collections.abc import Mapping

import numpy as np


def compile_lexicon(words: Mapping[str, list[int]]) -> bytes:
    """Compile words with their ids.  States are made minimal while words are added in order."""
    ordered = sorted(words)
    register: dict[tuple, int] = {}
    edges: list[tuple[tuple[int, int], ...]] = []
    sizes: list[int] = []

    def freeze(node: list) -> int:
        """Number of the one state that has the edges and ending of ``node``."""
        key = (node[0], tuple(node[1]))
        if key not in register:
            register[key] = len(edges)
            edges.append(key)
            sizes.append(node[0] + sum(sizes[target] for _, target in node[1]))
        return register[key]

    path: list[list] = [[False, []]]  # does a word end here, edges so far
    last = ""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            node = path.pop()
            path[-1][1].append((ord(last[len(path) - 1]), freeze(node)))

    for word in ordered:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(shared)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        last = word
    close(0)
    root = freeze(path[0])

    chars, targets, before, first = [], [], [], []
    for ends, own in edges:
        first.append(len(chars))
        seen = int(ends)
        for char, target in own:
            chars.append(char)
            targets.append(target)
            before.append(seen)
            seen += sizes[target]
    ids = [words[w] for w in ordered]
    starts = np.cumsum([0, *map(len, ids)])
    head = [len(chars), len(edges), len(ordered), root]
    outputs = [token for own in ids for token in own]
    parts = [head, chars, targets, before, [*first, len(chars)], [int(e) for e, _ in edges], starts, outputs]
    return b"".join(np.asarray(p, "<u4").tobytes() for p in parts)


class Lexicon:
    """Looks words up in a compiled lexicon, memory-mapped from a file that vanishes with it."""

    def __init__(self, data: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(data)
            file.flush()
            whole = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)).cast("I")
        n_edges, n_states, n_words, self._root = whole[:4]
        at, cuts = 4, []
        for size in (n_edges, n_edges, n_edges, n_states + 1, n_states, n_words + 1):
            cuts.append(whole[at : at + size])
            at += size
        self._chars, self._targets, self._before, self._first, self._ends, self._starts = cuts
        self._ids = whole[at:]

    def find(self, word: str) -> bytes | None:
        """Ids of a word as little-endian uint32, or None if it is not in the lexicon."""
        state, place = self._root, 0
        for char in map(ord, word):
            stop = self._first[state + 1]
            edge = bisect_left(self._chars, char, self._first[state], stop)
            if edge == stop or self._chars[edge] != char:
                return None
            place += self._before[edge]
            state = self._targets[edge]
        return self._ids[self._starts[place] : self._starts[place + 1]].tobytes() if self._ends[state] else None
