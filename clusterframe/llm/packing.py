"""Best-two-fit packing of tokenised documents into sequences of bounded length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterframe.llm.encoding import encoder

#: Pieces of text whose ids a task remembers while it packs.  Its documents lie in memory too, so these are few.
KEPT_PIECES = 150_000


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every length (1 to ``capacity``).

    A bin takes the longest document left, then again and again the longest
    that fits.  If room is left, its smallest document is given back for the two
    unpacked ones that fill the widened gap best, if they fill it better.
    """
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    stock = np.concatenate([[0], np.cumsum(left)])
    sizes = np.arange(capacity + 1)
    fits = np.maximum.accumulate(np.where(left > 0, sizes, 0))  # longest document left of at most that length

    def take(size: int) -> None:
        left[size] -= 1
        if not left[size]:
            above = size + int(np.argmax(fits[size:] > size)) if fits[-1] > size else capacity + 1
            fits[size:above] = fits[size - 1]

    def give_back(size: int) -> None:
        left[size] += 1
        np.maximum(fits[size:], size, out=fits[size:])

    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    n_bins = 0
    while fits[-1]:
        held, gap = [], capacity
        while fits[gap]:
            held.append(int(fits[gap]))
            take(held[-1])
            gap -= held[-1]
        if gap and len(held) > 1:
            wide = gap + held[-1]
            first = np.flatnonzero(left[: wide // 2 + 1])
            second = fits[wide - first]
            pair = np.where((second > first) | (left[first] > 1), first + second, 0) * (second > 0)
            if len(first) and pair.max() > held[-1]:
                best = int(np.argmax(pair))
                a, b = int(first[best]), int(second[best])
                give_back(held.pop())
                held += [b, a]
                take(b)
                take(a)
        at = 0
        for size in held:
            document = order[stock[size]]
            stock[size] += 1
            bins[document], offsets[document] = n_bins, at
            at += size
        n_bins += 1
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = 2048,
    batch_tokens: int = 12_000_000,
    part_bytes: int = 16_000_000,
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text), close each with ``end_id`` and pack them.

    Returns one row per piece: doc_id, piece (from 0), start (ids of its document
    before it), length, ids (little-endian uint32), sequence_id and offset.  Only
    documents longer than ``capacity`` are cut, into full pieces and a rest.  A
    null text is an empty one and gives its end id alone; an empty table gives no
    row.

    Documents are first dealt evenly over parts of about ``part_bytes`` of text, so
    that every part has the whole table's mix of lengths however it is stored.
    Each part packs its own, about ``batch_tokens`` ids at a time; that leaves at
    most a few unfilled sequences per part.  Parts are sorted by a hash of their
    rows, so one that is computed again gives the same sequences.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary, KEPT_PIECES).encode, np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 36
        doc_ids, pieces, ids, size = [], [], [], 0

        def sequences() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            bins, offsets = best_two_fit(lengths, capacity)
            columns = {"doc_id": pa.array(doc_ids, pa.int64()), "piece": pa.array(pieces, pa.int32())}
            columns |= {"start": pa.array(np.array(pieces, np.int64) * capacity), "length": pa.array(lengths)}
            columns |= {"ids": pa.array(ids, pa.binary())}
            columns |= {"sequence_id": pa.array(bins + next_id), "offset": pa.array(offsets)}
            next_id += int(bins.max()) + 1
            yield from pa.table(columns).to_batches(max_chunksize=5000)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                whole = encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(whole), 4 * capacity)):
                    doc_ids.append(doc_id)
                    pieces.append(piece)
                    ids.append(whole[at : at + 4 * capacity])
                size += len(whole) // 4
                if size >= batch_tokens:
                    yield from sequences()
                    doc_ids, pieces, ids, size = [], [], [], 0
        if ids:
            yield from sequences()

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"
    docs = docs.select("doc_id", "text")
    total = docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    dealt = docs.repartition(total // part_bytes + 1).sortWithinPartitions(F.xxhash64("doc_id", "text"))
    return dealt.mapInArrow(packed, schema)
