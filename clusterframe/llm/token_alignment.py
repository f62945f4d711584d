"""Alignment of two tokenizers' tokens over the same bytes of text."""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clusterframe.llm.encoding import PRINTABLE_BYTES, PieceEncoder
from clusterframe.llm.lookups import item_parts, item_schema, row_key, split_common, sum_over_items
from clusterframe.session import scratch_path, stage

#: More than any id: a pair of ids is one number, ``first * IDS + second``.
IDS = 1 << 31

Run = tuple[bool, int, int, int, int]


def aligned_runs(a: np.ndarray, b: np.ndarray) -> Iterator[Run]:
    """Where tokens of two sequences end together, from the places where their tokens end.

    Both ascend to the same last value.  Yields runs (single, i, j, i_stop, j_stop)
    that cover both: ``single`` ones are groups of one token on each side, any other
    is one group of several.

    While tokens match one to one, the ends agree at a fixed shift between the
    indexes.  Stretches of 1, 2, 4, ... tokens are compared at that shift at once;
    where one disagrees, halves of it find the last match.  The next common end is
    then searched token by token, which sets the shift anew.
    """
    first, second = a.astype("<u8").tobytes(), b.astype("<u8").tobytes()
    a, b = a.tolist(), b.tolist()
    i, j, n = 0, 0, len(a)
    while i < n:
        start, size = i, 2
        if a[i] == b[j]:
            i, j = i + 1, j + 1
            while i + size <= n and first[8 * i : 8 * (i + size)] == second[8 * j : 8 * (j + size)]:
                i, j, size = i + size, j + size, 2 * size
            while size > 1:
                size //= 2
                if i + size <= n and first[8 * i : 8 * (i + size)] == second[8 * j : 8 * (j + size)]:
                    i, j = i + size, j + size
            yield True, start, j - i + start, i, j
        if i < n:
            from_i, from_j = i, j
            x, y = a[i], b[j]
            while x != y:
                if x < y:
                    i += 1
                    x = a[i]
                else:
                    j += 1
                    y = b[j]
            i, j = i + 1, j + 1
            yield False, from_i, from_j, i, j


def links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of all tokens whose bytes overlap, from the places where tokens end.

    Two tokens overlap in one stretch without an end inside, so there is one link
    for every place where any token ends.
    """
    ends = np.union1d(a, b)
    return np.searchsorted(a, ends), np.searchsorted(b, ends)


class TokenPairs:
    """Both tokenizers over the same texts: a byte-level vocabulary file, and a sentencepiece model.

    The second one puts a space in front of a text, so the first gets it with one.
    """

    def __init__(self, byte_vocabulary: str, piece_model: str, keep: int = 400_000):
        self._first = PieceEncoder(byte_vocabulary, keep, plain=True)
        byte_of = {c: b for b, c in PRINTABLE_BYTES.items()}
        tokens = Tokenizer.from_file(byte_vocabulary).get_vocab(with_added_tokens=False)
        #: Bytes of every token of either side.
        self.first_sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        for token, i in tokens.items():
            self.first_sizes[i] = sum(c in byte_of for c in token)
        self._model = SentencePieceProcessor(model_file=piece_model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.vocab_size())]
        self._bytes = [
            bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.second_sizes = np.array([len(x) for x in self._bytes], np.int64)
        self._known: dict[str, bytes | None] = {}
        self._keep = keep

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of every text by both; None for an empty text and one that either doesn't return byte by byte.

        Pieces between lone spaces are encoded once: no token of either side reaches
        into the space behind one.
        """
        cut = [t.split(" ") if t and not (t[0] == " " or t[-1] == " " or "  " in t) else [t or ""] for t in texts]
        new = set().union(*cut).difference(self._known)
        if len(self._known) + len(new) > self._keep:
            self._known = {}
            new = set().union(*cut)
        listed = list(new)
        for piece, ids in zip(listed, self._model.encode(listed, num_threads=1) if listed else ()):
            same = b"".join(map(self._bytes.__getitem__, ids)) == b" " + piece.encode()
            self._known[piece] = array("I", ids).tobytes() if same else None
        out: list[tuple[np.ndarray, np.ndarray] | None] = []
        for text, pieces in zip(texts, cut):
            second = list(map(self._known.__getitem__, pieces))
            out.append(None)
            if text and None not in second:
                first = self._first.encode_words(pieces) if len(pieces) > 1 else self._first.encode(" " + text)
                pair = np.frombuffer(first, "<u4"), np.frombuffer(b"".join(second), "<u4")
                if self.first_sizes[pair[0]].sum() == self.second_sizes[pair[1]].sum():
                    out[-1] = pair
        return out

    def ends(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the tokens of both sides end, in bytes."""
        return np.cumsum(self.first_sizes[first]), np.cumsum(self.second_sizes[second])


_pairs: dict[tuple[str, str], TokenPairs] = {}


def _tokenizers(byte_vocabulary: str, piece_model: str) -> TokenPairs:
    """This process's tokenizers, shared by the tasks it runs."""
    key = byte_vocabulary, piece_model
    if key not in _pairs:
        _pairs[key] = TokenPairs(*key)
    return _pairs[key]


class _Texts(dict):
    """Text of a group by its two ids.  Few pairs make up most groups, so the rest is forgotten now and then."""

    def __missing__(self, pair: tuple[int, int]) -> str:
        if len(self) > 300_000:
            self.clear()
        self[pair] = text = f"{pair[0]}|{pair[1]}"
        return text


def groups_text(first: np.ndarray, second: np.ndarray, runs: Iterable[Run], texts: dict) -> tuple[int, str]:
    """Number of groups, and ids by group: ``a1,a2|b1;a3|b2,b3``."""
    a, b, out = first.tolist(), second.tolist(), []
    for single, i, j, i_stop, j_stop in runs:
        if single:
            out += map(texts.__getitem__, zip(a[i:i_stop], b[j:j_stop]))
        else:
            out.append(f"{','.join(map(str, a[i:i_stop]))}|{','.join(map(str, b[j:j_stop]))}")
    return len(out), ";".join(out)


def _pair_numbers(tokens: TokenPairs, first: bytes, second: bytes) -> np.ndarray:
    """The linked ids of a document, one number for every link."""
    a, b = np.frombuffer(first, "<u4").astype(np.int64), np.frombuffer(second, "<u4").astype(np.int64)
    at_a, at_b = links(*tokens.ends(a, b))
    return a[at_a] * IDS + b[at_b]


def _encoded(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    """Each row's ids by both tokenizers, and its groups."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, none, texts = _tokenizers(*files), np.empty(0, "<u4"), _Texts()
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                rows = []
                for pair in tokens.encode(part["text"].to_pylist()):
                    first, second = pair or (none, none)
                    count, text = groups_text(first, second, aligned_runs(*tokens.ends(first, second)), texts)
                    digest = hashlib.sha256(text.encode()).hexdigest() if count else ""
                    rows.append((len(first), len(second), count, digest, first.tobytes(), second.tobytes()))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                names = ["n_a", "n_b", "n_groups", "groups_sha256", "first", "second"]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_hash"], *columns], ["doc_id", "text_hash", *names])

    schema = "doc_id bigint, text_hash bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, first binary, second binary"
    return docs.select(*row_key(), "text").mapInArrow(aligned, schema)


def _pair_counts(encoded: DataFrame, files: tuple[str, str]) -> DataFrame:
    """How many links hold each pair of ids, and whether no other pair of its second id has more."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokenizers(*files)
        for batch in batches:
            for at in range(0, len(batch), 2000):
                rows = batch.slice(at, 2000).to_pydict()
                found = [_pair_numbers(tokens, a, b) for a, b in zip(rows["first"], rows["second"])]
                pairs, times = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "times"])

    pairs = encoded.select("first", "second").mapInArrow(counted, "pair bigint, times bigint")
    pairs = stage(pairs.groupBy("pair").agg(F.sum("times").alias("times")), "token-pairs")
    second = (F.col("pair") % IDS).alias("second")
    most = pairs.groupBy(second).agg(F.max("times").alias("most"))  # no more rows than the vocabulary has
    best = (F.col("times") == F.col("most")).cast("bigint").alias("n_best")
    return pairs.withColumn("second", second).join(F.broadcast(most), "second").select("pair", best, F.col("times").alias("count_sum"))


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, common: int = 1_000_000) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) with two tokenizers and align their tokens.

    Tokens of both sides are cut into groups wherever tokens of both end at the same
    byte, and two tokens are linked if their bytes overlap.  One row per input row:
    doc_id; n_a, n_b, n_groups and n_links; groups_sha256 of the groups as text
    (``a1,a2|b1;a3|b2,b3``); count_sum, the sum over its links of how many links of
    the whole table join the same two ids; and n_best, the links of which no other
    first id is joined more often to the second.  A text that is null, empty or not
    returned byte by byte by both has no tokens: zeros and an empty digest.

    Counts of the ``common`` most frequent pairs at most are sent to all tasks; those
    of others are joined.
    """
    files = byte_vocabulary, piece_model
    path = scratch_path(docs.sparkSession, "token-ids")
    _encoded(docs, files).write.option("compression", "zstd").parquet(path)
    encoded = docs.sparkSession.read.parquet(path)
    counts = stage(_pair_counts(encoded, files), "pair-counts")
    known, rest = split_common(counts, "count_sum", common)
    known = known.toArrow().combine_chunks().sort_by("pair")
    keys, best, times = (known[c].to_numpy() for c in ("pair", "n_best", "count_sum"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokenizers(*files)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                n_links, totals, rare = [], [], []
                for i, (first, second) in enumerate(zip(part["first"].to_pylist(), part["second"].to_pylist())):
                    pairs = _pair_numbers(tokens, first, second)
                    places = np.searchsorted(keys[:-1], pairs)
                    held = keys[places] == pairs if len(keys) else np.zeros(len(pairs), bool)
                    places = places[held]
                    n_links.append(len(pairs))
                    totals.append((int(best[places].sum()), int(times[places].sum())))
                    if len(places) < len(pairs):
                        found, counts = np.unique(pairs[~held], return_counts=True)
                        rare += zip([i] * len(found), found.tolist(), counts.tolist())
                head = {c: part[c] for c in ("n_a", "n_b", "n_groups", "groups_sha256")} | {"n_links": pa.array(n_links)}
                own = [-1 - abs(x) // 2 for x in part["text_hash"].to_pylist()]  # no pair is negative
                yield item_parts(part, head, own, totals, rare, parts_schema)

    parts_schema = item_schema(
        "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, n_links bigint", "pair bigint", "n_best bigint, count_sum bigint"
    )
    return sum_over_items(encoded.mapInArrow(summed, parts_schema), rest, "pair", ["n_best", "count_sum"])
