"""Subword-bag embeddings under a linear softmax, trained in numpy.

A word is the mean of the vectors of its character n-grams (and of itself), all
hashed into one table, so misspelled and unseen words share what their parts
have learned.  A span of words is the mean of its words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_EDGES = ".,;:!?\"'()[]{}<>|*#&%$-_/\\=+~`"
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: Longer runs without white space are divided: at punctuation, then into overlapping parts of ``PART`` characters.
LONGEST, PART = 40, 12
_BREAKS = re.compile(f"[{re.escape(_EDGES)}。、，．！？；：・「」『』（）《》…]+")


def words(text: str | None) -> list[str]:
    """Words between white space; a run longer than ``LONGEST`` gives several.

    So text without spaces counts in full, and a telling passage is not averaged
    away in a long run.  A part has a space where its run goes on.
    """
    found = text.split() if text else []
    if max(map(len, found), default=0) <= LONGEST:
        return found
    return [part for word in found for part in (_divided(word) if len(word) > LONGEST else (word,))]


def _divided(run: str) -> Iterator[str]:
    for piece in _BREAKS.split(run):
        if len(piece) <= LONGEST:
            yield from [piece] if piece else []
            continue
        for i in range(0, len(piece) - PART // 2, PART // 2):
            yield " " * (i > 0) + piece[i : i + PART] + " " * (i + PART < len(piece))


def ngrams(found: list[str], sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of every word in lower case, and of the word, one word after another.

    Returns the buckets and how many each word has: none if it has no letter.
    """
    plain = [w.strip(_EDGES).lower() for w in found]
    plain = [w if w.isalpha() or any(map(str.isalpha, w)) else "" for w in plain]
    lengths = np.array([len(w) + 2 if w else 0 for w in plain], np.int64)
    codes = "".join([f"<{w}>" for w in plain if w]).encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(codes, "<u4").astype(np.uint64)
    ends = np.repeat(np.cumsum(lengths), lengths)
    places = np.arange(len(codes))
    owner = np.repeat(np.arange(len(found)), lengths)
    hashed, ids, owners = codes.copy(), [], []
    for n in range(2, max(sizes) + 1):
        hashed = hashed * _BASE
        hashed[: max(0, len(codes) - n + 1)] += codes[n - 1 :]
        if n in sizes:
            whole = places + n <= ends
            ids.append(hashed[whole] ^ np.uint64(n))
            owners.append(owner[whole])
    own = np.flatnonzero(lengths)
    ids.append(np.array([zlib.crc32(plain[i].encode("utf-8", "replace")) for i in own], np.uint64) * _BASE)
    owners.append(own)
    ids, owners = np.concatenate(ids), np.concatenate(owners)
    ids = (ids ^ ids >> np.uint64(29)) * _BASE >> np.uint64(33)
    order = np.argsort(owners, kind="stable")
    return (ids % np.uint64(buckets)).astype(np.int64)[order], np.bincount(owners, minlength=len(found))


@dataclass
class SubwordModel:
    """``table`` holds every bucket's logits: its embedding times the softmax weights."""

    classes: list
    sizes: tuple[int, ...]
    table: np.ndarray
    bias: np.ndarray


class WordLogits:
    """Logits of the words of texts.  Distinct words are looked up once, until ``keep`` are held."""

    def __init__(self, model: SubwordModel, keep: int = 300_000):
        self.model, self._keep = model, keep
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._logits = np.empty((self._keep, len(self.model.classes)))

    def _looked_up(self, new: list[str]) -> np.ndarray:
        grams, counts = ngrams(new, self.model.sizes, len(self.model.table))
        held = counts > 0
        logits = np.full((len(new), len(self.model.classes)), np.nan)
        if held.any():
            starts = (np.cumsum(counts) - counts)[held]
            logits[held] = np.add.reduceat(self.model.table[grams], starts) / counts[held, None]
        return logits

    def of(self, texts: list[str | None], distinct: bool = False) -> Iterator[np.ndarray]:
        """For each text a row of logits for each of its (distinct) words that has a letter."""
        for i in range(0, len(texts), 200):
            found = [set(words(t)) if distinct else words(t) for t in texts[i : i + 200]]
            new = list(set().union(*found).difference(self._rows))
            if len(self._rows) + len(new) > self._keep:
                self._forget()
                new = list(set().union(*found))
            if new:
                # Some words at a time, which bounds the memory that hashing takes.
                logits = np.concatenate([self._looked_up(new[j : j + 20_000]) for j in range(0, len(new), 20_000)])
                first = len(self._rows)
                if first + len(new) > len(self._logits):
                    self._logits = np.empty((len(new), len(self.model.classes)))
                self._logits[first : first + len(new)] = logits
                self._rows.update(zip(new, range(first, first + len(new))))
            for own in found:
                rows = self._logits[np.fromiter(map(self._rows.__getitem__, own), np.int64, len(own))]
                yield rows[~np.isnan(rows).any(1)]


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(-1, keepdims=True))
    return shifted / shifted.sum(-1, keepdims=True)


class Corpus:
    """Training texts as numbers: n-grams by distinct word, and each text's words that have a letter."""

    def __init__(self, texts: list[str | None], sizes: tuple[int, ...], buckets: int, distinct: bool = False):
        self.sizes, self.buckets = sizes, buckets
        known: dict[str, int] = {}
        tokens = []
        for text in texts:
            own = dict.fromkeys(words(text)) if distinct else words(text)
            tokens.append(np.fromiter((known.setdefault(w, len(known)) for w in own), np.int32))
        # Some words at a time, which bounds the memory that hashing takes.
        listed = list(known)
        parts = [ngrams(listed[i : i + 20_000], sizes, buckets) for i in range(0, len(listed), 20_000)]
        self.grams = np.concatenate([np.empty(0, np.int32), *(g.astype(np.int32) for g, _ in parts)])
        self.gram_counts = np.concatenate([np.empty(0, np.int64), *(c for _, c in parts)])
        self.gram_starts = np.cumsum(self.gram_counts) - self.gram_counts
        tokens = [own[self.gram_counts[own] > 0] for own in tokens]
        self.counts = np.array([len(own) for own in tokens], np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.tokens = np.concatenate([np.empty(0, np.int32), *tokens])

    def word_means(self, values: np.ndarray) -> np.ndarray:
        """Mean over the n-grams of every known word of a value by bucket; 0 for words without any."""
        means = np.zeros(len(self.gram_counts))
        held = np.flatnonzero(self.gram_counts)
        for some in np.array_split(held, len(held) // 50_000 + 1) if len(held) else ():
            first = self.gram_starts[some[0]]
            grams = self.grams[first : self.gram_starts[some[-1]] + self.gram_counts[some[-1]]]
            means[some] = np.add.reduceat(values[grams], self.gram_starts[some] - first) / self.gram_counts[some]
        return means

    def bucket_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum by bucket of a value of every known word whose n-grams it holds."""
        sums = np.zeros(self.buckets)
        for i in range(0, len(values), 50_000):
            counts = self.gram_counts[i : i + 50_000]
            first = self.gram_starts[i]
            grams = self.grams[first : first + counts.sum()]
            sums += np.bincount(grams, np.repeat(values[i : i + 50_000], counts), self.buckets)
        return sums


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All of range(start, start + count), one after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Trainer:
    """Stochastic gradient descent on embeddings and softmax together."""

    def __init__(self, corpus: Corpus, classes: list, size: int = 8, seed: int = 1):
        random = np.random.default_rng(seed)
        self.corpus, self.classes = corpus, classes
        self.embeddings = random.normal(0, 0.1, (corpus.buckets, size))
        self.weights = random.normal(0, 0.5, (size, len(classes)))
        self.bias = np.zeros(len(classes))

    def step(self, tokens: np.ndarray, counts: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One update from bags of words: all their words, words by bag and class numbers."""
        c = self.corpus
        grams = c.gram_counts[tokens]
        ids = c.grams[ranges(c.gram_starts[tokens], grams)]
        owner = np.repeat(np.repeat(np.arange(len(counts)), counts), grams)
        share = 1 / np.repeat(grams * np.repeat(counts, counts), grams)
        held = self.embeddings[ids] * share[:, None]
        means = np.add.reduceat(held, np.flatnonzero(np.diff(owner, prepend=-1)))
        error = softmax(means @ self.weights + self.bias)
        error[np.arange(len(counts)), labels] -= 1
        back = error @ self.weights.T
        self.weights -= rate * means.T @ error / len(counts)
        self.bias -= rate * error.mean(0)
        order = np.argsort(ids, kind="stable")
        first = np.flatnonzero(np.diff(ids[order], prepend=-1))
        change = np.add.reduceat((back[owner] * share[:, None])[order], first)
        self.embeddings[ids[order][first]] -= rate * change

    def model(self) -> SubwordModel:
        return SubwordModel(self.classes, self.corpus.sizes, self.embeddings @ self.weights, self.bias.copy())

    def word_logits(self) -> np.ndarray:
        """Logits of every known word under the present parameters, without the bias."""
        table = self.embeddings @ self.weights
        return np.stack([self.corpus.word_means(column) for column in table.T], 1)
