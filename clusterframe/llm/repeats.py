"""Passages that repeat word for word anywhere in a corpus, found with FM-indexes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clusterframe.llm.fm_index import repeated_windows
from clusterframe.llm.row_filters import part_likely
from clusterframe.llm.word_hashes import windows, word_numbers
from clusterframe.session import stage

#: Words of an anchor, more for windows of over 68 words: a piece has 64 windows at most.
_ANCHOR = 8


def words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8: what stands between ASCII white space."""
    return text.encode().split() if text else []


def lowest_places(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of every ``width`` consecutive values stands, the first of equal ones."""
    places, seen = np.arange(len(values)), 1
    while seen < width:
        step = min(seen, width - seen)
        later = values[step:] < values[:-step]
        places = np.where(later, places[step:], places[:-step])
        values = np.minimum(values[step:], values[:-step])
        seen += step
    return places


def pieces(numbers: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut a text into pieces whose windows of ``width`` words share an anchor.

    The anchor of a window is its 8-gram with the smallest hash (for narrow
    windows, a shorter one), so equal windows have equal anchors wherever they
    stand.  Returns the anchor, the first window and the number of windows of each
    piece, at most as many as a window has n-grams.
    """
    size = min(max(_ANCHOR, width - 60), width)
    grams = windows(numbers, size)
    if len(numbers) < width:
        return grams[:0], np.empty(0, np.int64), np.empty(0, np.int64)
    places = lowest_places(grams, width - size + 1)
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    return grams[places[starts]], starts, np.diff(np.append(starts, len(places)))


def _same_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on doc_id and text_hash, which together tell rows apart even where ids repeat."""
    right = right.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    same = left["doc_id"].eqNullSafe(right["_doc_id"]) & (left["text_hash"] == right["_text_hash"])
    return left.join(right, same, "left").drop("_doc_id", "_text_hash")


def repeated_passages(docs: DataFrame, width: int = 35, crowd: int = 20_000, shard_words: int = 400_000) -> DataFrame:
    """Windows of ``width`` words whose word sequence also starts anywhere else in ``docs`` (doc_id, text).

    Returns doc_id, text_hash (xxhash64 of the text) and passages, only for texts
    that have any: ``start``, the place of a word, and ``found``, whose bits say
    which of the windows from there on are such, the lowest for ``start`` itself.

    Equal windows share an anchor.  Anchors seen once are dropped; the pieces of
    text around the others are dealt by anchor into shards of about
    ``shard_words`` words, equal pieces as one.  Each shard builds an FM-index and
    streams its pieces through it.  Behind an anchor seen more than ``crowd``
    times, windows are dealt one by one instead, by their words.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pieces(word_numbers(t.as_py()), width)[0].view(np.int64) for t in batch["text"]]
            columns = [batch["doc_id"], batch["text_hash"], pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "anchors"])

    anchors = stage(texts.mapInArrow(anchored, "doc_id bigint, text_hash bigint, anchors array<bigint>"), "anchors")
    times = anchors.select(F.explode("anchors").alias("anchor")).groupBy("anchor").agg(F.count(F.lit(1)).alias("times"))
    # Written first: Spark splits a very common anchor in a join of two tables, not in one with an aggregate.
    times = stage(times.where("times > 1"), "anchor-counts")
    anchors = anchors.select("doc_id", "text_hash", F.explode(F.array_distinct("anchors")).alias("anchor"))
    seen = anchors.join(times, "anchor").groupBy("doc_id", "text_hash")
    crowded = F.collect_set(F.when(F.col("times") > crowd, F.col("anchor"))).alias("crowded")
    seen = stage(seen.agg(F.collect_set("anchor").alias("anchors"), crowded), "shared-anchors")
    likely, _ = part_likely(texts, [F.col("doc_id"), F.col("text_hash")], seen.select("doc_id", "text_hash"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_hash", "start", "anchor", "piece", "words"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for i in range(0, len(batch), 500):
                out: list[tuple] = []
                for row in batch.slice(i, 500).to_pylist():
                    numbers = word_numbers(row["text"])
                    anchor, starts, counts = pieces(numbers, width)
                    anchor = anchor.view(np.int64)
                    crowded = np.isin(anchor, row["crowded"])
                    for j in np.flatnonzero(np.isin(anchor, row["anchors"])):
                        single = bool(crowded[j])
                        for start in range(starts[j], starts[j] + counts[j]) if single else (starts[j],):
                            held = numbers[start : start + width + (0 if single else counts[j] - 1)].tobytes()
                            piece = xxhash.xxh3_64_intdigest(held) - 2**63
                            key = piece if single else int(anchor[j])
                            out.append((row["doc_id"], row["text_hash"], int(start), key, piece, held))
                columns = zip(*out) if out else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = "doc_id bigint, text_hash bigint, start bigint, anchor bigint, piece bigint, words binary"
    held = stage(_same_row(likely, seen).where("anchors is not null").mapInArrow(cut, schema), "pieces")
    distinct = held.groupBy("anchor", "piece").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("times"))
    total = held.agg(F.sum(F.length("words")) / 8).head()[0] or 0

    def searched(shard: pd.DataFrame) -> pd.DataFrame:
        sequences = [np.frombuffer(w, np.uint64) for w in shard["words"]]
        found = repeated_windows(sequences, shard["times"].to_numpy(), width)
        return pd.DataFrame({"anchor": shard["anchor"], "piece": shard["piece"], "found": found.view(np.int64)})

    shard = F.pmod(F.xxhash64("anchor"), F.lit(int(total / shard_words) + 1)).alias("shard")
    found = distinct.groupBy(shard).applyInPandas(searched, "anchor bigint, piece bigint, found bigint").where("found != 0")
    found = held.select("doc_id", "text_hash", "start", "anchor", "piece").join(found, ["anchor", "piece"])
    return found.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "found")).alias("passages"))


def covered(passages: list[dict] | None, n_words: int, width: int) -> np.ndarray:
    """Which of a text's words stand in a repeated window."""
    change = np.zeros(n_words + 1, np.int64)
    for passage in passages or ():
        bits = np.unpackbits(np.array([passage["found"]], np.int64).view(np.uint8), bitorder="little")
        starts = passage["start"] + np.flatnonzero(bits)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0


def _without_repeats(docs: DataFrame, width: int) -> DataFrame:
    """Every row of ``docs`` as ``row``, with n_words, n_removed and kept."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, passages in zip(batch["row"].field("text"), batch["passages"]):
                own = words(text.as_py())
                counts.append(len(own))
                removed.append(0)
                if passages.is_valid:
                    gone = covered(passages.as_py(), len(own), width)
                    removed[-1] = int(gone.sum())
                    own = [w for w, g in zip(own, gone) if not g]
                kept.append(b" ".join(own).decode())
            columns = [batch["row"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "n_removed", "kept"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    found = stage(repeated_passages(docs, width), "passages")
    likely, rest = part_likely(rows, [F.col("doc_id"), F.col("text_hash")], found.select("doc_id", "text_hash"))
    none = F.lit(None).cast(found.schema["passages"].dataType).alias("passages")
    joined = _same_row(likely, found).select("row", "passages").union(rest.select("row", none))
    schema = StructType().add("row", docs.schema).add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return joined.mapInArrow(cut, schema)


def remove_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """Cut every word of ``docs`` (doc_id, text) that stands in a repeated window of ``width`` words.

    All occurrences go, the first one too.  Returns one row per input row: doc_id,
    n_words, n_removed and kept, the other words joined by single spaces.  A null
    text has no words; a text shorter than a window loses none.
    """
    return _without_repeats(docs.select("doc_id", "text"), width).select("row.doc_id", "n_words", "n_removed", "kept")


def strip_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """``docs`` with the same columns and rows; texts with repeated windows lose them as in ``remove_repeats``."""
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text"))
    columns = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    return _without_repeats(docs, width).select(*columns)
