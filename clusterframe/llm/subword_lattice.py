"""Subword lattice of a unigram vocabulary: the chance of a word, summed over all ways to write it in pieces."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from sentencepiece import SentencePieceProcessor

#: Stands for the space in front of a word.
SPACE = "▁"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Vocabulary:
    """Pieces (empty where one stands for no text), their chances by the file's scores, and the number of byte 0's."""

    pieces: list[str]
    chances: np.ndarray
    first_byte: int


def read_vocabulary(piece_model: str) -> Vocabulary:
    """Read a sentencepiece model.

    Scores of a unigram vocabulary are log chances.  Those of a byte-pair vocabulary
    are ranks, to which chances are taken to be in inverse proportion.  Pieces that
    reach over a space are left out.
    """
    model = SentencePieceProcessor(model_file=piece_model)
    size = model.vocab_size()
    scores = np.array([model.get_score(i) for i in range(size)])
    pieces = []
    for i in range(size):
        odd = model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        piece = "" if odd else model.id_to_piece(i)
        pieces.append("" if SPACE in piece[1:] else piece)
    held = np.array([bool(p) for p in pieces])
    ranked = (scores == np.round(scores)).all()
    chances = np.where(held, 1 / (10 - np.minimum(scores, 0)) if ranked else np.exp(scores), 0.0)
    first_byte = next(i for i in range(size) if model.is_byte(i))
    chances[first_byte : first_byte + 256] = chances[held].min()
    return Vocabulary(pieces, chances / chances.sum(), first_byte)


class Trie:
    """Steps from a beginning of pieces to a longer one, in a hash table that takes all places of a text at once."""

    def __init__(self, pieces: list[str]):
        nodes, steps = {"": 0}, []
        ends = [-1]
        for number, piece in enumerate(pieces):
            for stop in range(1, len(piece) + 1):
                if piece[:stop] not in nodes:
                    nodes[piece[:stop]] = len(nodes)
                    ends.append(-1)
                    steps.append((nodes[piece[: stop - 1]] << 21 | ord(piece[stop - 1]), len(nodes) - 1))
            if piece:
                ends[nodes[piece]] = number
        #: Piece that a node completes, or -1.
        self.ends = np.array(ends)
        bits = max(8, (8 * len(steps)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._keys, self._nodes = np.full(1 << bits, -1), np.zeros(1 << bits, np.int64)
        for key, node in steps:
            slot = (key * int(_FACTOR) & 2**64 - 1) >> 64 - bits
            while self._keys[slot] >= 0:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._nodes[slot] = key, node

    def step(self, nodes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Where each node leads with its character; 0 for nowhere."""
        keys = nodes << 21 | chars
        slots = (keys.astype(np.uint64) * _FACTOR >> self._shift).astype(np.int64)
        out, open_ = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        while len(open_):
            held = self._keys[slots]
            found = held == keys
            out[open_[found]] = self._nodes[slots[found]]
            more = ~found & (held >= 0)
            open_, keys, slots = open_[more], keys[more], (slots[more] + 1) % len(self._keys)
        return out


class Lattices:
    """Lattices of many words at once, each under several sets of chances.

    ``chances`` has a row for every piece and a column for every set.  Each column
    adds up to 1, so the chances of all possible words do too.  A character that is
    no piece is written as its bytes.
    """

    def __init__(self, vocabulary: Vocabulary, chances: np.ndarray, trie: Trie | None = None):
        self._vocabulary = vocabulary
        self._trie = trie or Trie(vocabulary.pieces)
        self._logs = np.log(np.maximum(chances, 1e-300))

    def _lay_out(self, words: list[str]) -> None:
        """Find all edges of the words' lattices, by the place where they end."""
        text = "".join([SPACE + w for w in words])
        chars = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        sizes = np.array([len(w) + 1 for w in words])
        lasts = np.repeat(np.cumsum(sizes), sizes)
        places, nodes, length = np.arange(len(chars)), np.zeros(len(chars), np.int64), 0
        single = np.zeros(len(chars), bool)
        starts, stops, pieces = [], [], []
        while len(places):
            nodes = self._trie.step(nodes, chars[places + length])
            length += 1
            ends = self._trie.ends[nodes]
            whole = (nodes > 0) & (ends >= 0)
            if length == 1:
                single = whole
            starts.append(places[whole])
            stops.append(places[whole] + length)
            pieces.append(ends[whole])
            on = (nodes > 0) & (places + length < lasts[places])
            places, nodes = places[on], nodes[on]
        # Characters without a piece of their own: the chances of their bytes.
        spelled = np.flatnonzero(~single)
        codes, numbers = np.unique(chars[spelled], return_inverse=True)
        self._spelling = [np.frombuffer(chr(c).encode(), np.uint8) + self._vocabulary.first_byte for c in codes]
        logs = np.array([self._logs[b].sum(0) for b in self._spelling]).reshape(-1, self._logs.shape[1])
        # Every word has a node more than characters: the one in front of it.
        shift = np.repeat(np.arange(len(words)), sizes)
        starts, stops = np.concatenate([*starts, spelled]), np.concatenate([*stops, spelled + 1])
        self._pieces = np.concatenate([*pieces, -1 - numbers])
        self._starts, self._stops = starts + shift[starts], stops + shift[starts]
        self._edge_logs = np.concatenate([self._logs[self._pieces[: len(self._pieces) - len(spelled)]], logs[numbers]])
        self._firsts = np.cumsum(sizes + 1) - sizes - 1
        self._lasts = self._firsts + sizes
        self._depths = np.arange(int(sizes.sum()) + len(words)) - np.repeat(self._firsts, sizes + 1)

    def _summed(self, from_: np.ndarray, to: np.ndarray, begin: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Log-space recursion: what reaches each node from ``begin`` over all edges, nodes by depth."""
        reached = np.full((len(depths), self._logs.shape[1]), -np.inf)
        reached[begin] = 0.0
        order = np.lexsort((to, depths[to]))
        cuts = np.flatnonzero(np.diff(depths[to[order]], prepend=-1))
        for first, stop in zip(cuts, [*cuts[1:], len(order)]):
            edges = order[first:stop]
            logs = reached[from_[edges]] + self._edge_logs[edges]
            own = np.flatnonzero(np.diff(to[edges], prepend=-1))
            if len(own) < len(edges):
                top = np.maximum.reduceat(logs, own)
                shifted = np.exp(logs - np.repeat(top, np.diff(own, append=len(edges)), 0))
                logs = top + np.log(np.add.reduceat(shifted, own))
            reached[to[edges[own]]] = logs
        return reached

    def log_chances(self, words: list[str]) -> np.ndarray:
        """Natural logarithm of every word's chance over all its segmentations, a column for every set."""
        self._lay_out(words)
        return self._summed(self._starts, self._stops, self._firsts, self._depths)[self._lasts]

    def expected(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often every piece is expected in the words under a single set of chances.

        ``weights`` counts the words in several ways, a column for each, and so does
        the result count pieces.
        """
        self._lay_out(words)
        before = self._summed(self._starts, self._stops, self._firsts, self._depths)
        sizes = self._lasts - self._firsts + 1
        behind = np.repeat(sizes - 1, sizes) - self._depths
        after = self._summed(self._stops, self._starts, self._lasts, behind)
        word = np.repeat(np.arange(len(words)), sizes)[self._starts]
        shares = np.exp(before[self._starts] + self._edge_logs + after[self._stops] - before[self._lasts][word])[:, 0]
        held, n_pieces = self._pieces >= 0, len(self._logs)
        columns = []
        for weight in weights.T:
            own = shares * weight[word]
            columns.append(np.bincount(self._pieces[held], own[held], n_pieces))
            spelled = np.bincount(-1 - self._pieces[~held], own[~held], len(self._spelling))
            for spelling, count in zip(self._spelling, spelled):
                np.add.at(columns[-1], spelling, count)
        return np.stack(columns, 1)
