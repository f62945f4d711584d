"""Similarity join on word n-grams by chosen paths.

Texts are sets of word n-grams.  From every set each run draws a few n-grams by a
hash that all sets share, and again a few for each of these, and so on: paths.
Similar sets draw alike, so they meet at the end of a path; sets that share only
a common passage part on the way.  Sets that meet are compared in full.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterframe.llm.components import connected_components
from clusterframe.llm.row_filters import part_likely
from clusterframe.llm.word_hashes import WordHashes, mix, windows
from clusterframe.session import stage

_WORDS = re.compile(r"\w+")
#: Draws for each n-gram of a path, and steps of a full path.
BRANCHES, DEPTH = 2.0, 3


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which a pair of that similarity has met on a full path with probability ``recall``.

    Sets share the fewest draws if one contains the other, which is assumed here.
    """
    shared, apart = BRANCHES * similarity, 0.0
    for _ in range(DEPTH):
        apart = math.exp(shared * (apart - 1))
    return math.ceil(math.log(1 - recall) / math.log(apart))


def ngram_set(text: str | None, hashes: WordHashes, n: int) -> np.ndarray:
    """Distinct n-grams of a text's words in lower case; a shorter text is one n-gram, one without words none."""
    found = hashes.of(_WORDS.findall(text.lower())) if text else np.empty(0, np.uint64)
    return np.unique(windows(found, min(n, len(found)))) if len(found) else found


def _draw(grams: np.ndarray, path: np.uint64) -> np.ndarray:
    """Paths one step longer than ``path``."""
    drawn = mix(grams ^ path)
    return mix(drawn[drawn < np.uint64(min(2.0**64 - 2048, BRANCHES / len(grams) * 2.0**64))] + np.uint64(1))


def chosen_paths(grams: np.ndarray, runs: int) -> list[tuple[int, list[int]]]:
    """First steps of every run, each with the full paths that begin with it."""
    out = []
    for run in range(runs):
        for first in _draw(grams, mix(np.array([run + 1], np.uint64))[0]):
            ends = [first]
            for _ in range(DEPTH - 1):
                ends = [x for path in ends for x in _draw(grams, path)]
            out.append((int(first.astype(np.int64)), [int(x.astype(np.int64)) for x in ends]))
    return out


def _key(grams: np.ndarray) -> bytes | None:
    """The same for equal sets only, up to chances of 2**-128; None for an empty one."""
    return np.array([grams.sum(), mix(grams ^ np.uint64(77)).sum()]).tobytes() if len(grams) else None


def _sets(docs: DataFrame, n: int, runs: int) -> DataFrame:
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        step = pa.struct([("first", pa.int64()), ("ends", pa.list_(pa.int64()))])
        for batch in batches:
            keys, paths = [], []
            for text in batch["text"]:
                grams = ngram_set(text.as_py(), hashes, n)
                keys.append(_key(grams))
                found = chosen_paths(grams, runs) if len(grams) else []
                paths.append([{"first": a, "ends": b} for a, b in found])
            columns = [batch["doc_id"], pa.array(keys, pa.binary()), pa.array(paths, pa.list_(step))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "paths"])

    schema = "doc_id bigint, key binary, paths array<struct<first: bigint, ends: array<bigint>>>"
    return docs.select("doc_id", "text").mapInArrow(described, schema)


def _compare(rows: list[dict], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each member of a bucket the number of its links, and the first member they lead to.

    A pair counts as a link only in the first of all buckets that both are in, so
    that sums over buckets are right, and only between the two blocks compared.
    """
    bucket, left, right = rows[0]["bucket"], rows[0]["low"], rows[0]["high"]
    grams = [np.frombuffer(r["grams"], np.uint32) for r in rows]
    sizes = np.array([len(g) for g in grams])
    common = _products(np.concatenate(grams), sizes)
    alike = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(alike, False)
    if left != right:
        block = np.array([r["block"] for r in rows])
        alike &= block[:, None] != block
    roots, before = np.arange(len(rows)), None
    while not np.array_equal(roots, before):
        before = roots
        roots = np.minimum(roots, np.where(alike, roots, len(rows)).min(1))
    if alike.any():
        earlier = [np.array([b for b in r["buckets"] if b < bucket], np.int64) for r in rows]
        alike &= _products(np.concatenate(earlier), np.array([len(e) for e in earlier])) == 0
    return alike @ np.array([r["copies"] for r in rows]), roots


def _products(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many values each two of the sets have in common; sets lie one after another."""
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    _, numbers, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts[numbers] > 1
    owner = np.repeat(np.arange(len(sizes)), sizes)[shared]
    numbers = (np.cumsum(counts > 1) - 1)[numbers[shared]]
    order = np.argsort(numbers, kind="stable")
    owner, numbers = owner[order], numbers[order]
    for start in range(0, int(numbers[-1]) + 1 if len(numbers) else 0, 2000):
        part = slice(*np.searchsorted(numbers, [start, start + 2000]))
        held = np.zeros((len(sizes), min(2000, int(numbers[-1]) + 1 - start)), np.float32)
        held[owner[part], numbers[part] - start] = 1
        common += held @ held.T
    return common


def distinct_buckets(members: DataFrame) -> DataFrame:
    """Buckets of ``members`` (mark, bucket; no row twice) with two texts or more: bucket, size.

    Similar texts meet in many buckets.  Of those that hold the same texts one is
    returned, since comparing them again finds nothing new; others are taken for
    the same with a chance of 2**-128.
    """
    held = [F.bit_xor(F.xxhash64("mark", F.lit(i))).alias(f"held{i}") for i in range(2)]
    buckets = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), *held).where("size > 1")
    return buckets.groupBy("size", "held0", "held1").agg(F.min("bucket").alias("bucket")).select("bucket", "size")


_MEMBER = "bucket bigint, low int, high int, block int, text_id bigint, copies bigint, buckets array<bigint>, grams binary"


def similar_documents(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.995,
    small: int = 100,
    block: int = 1000,
) -> DataFrame:
    """Join ``docs`` (doc_id, text) with itself on the Jaccard similarity of word ``n``-grams.

    One row per document: doc_id, class_id (the smallest doc_id that links lead
    to) and n_links, the number of other documents of similarity ``threshold`` or
    more.  Runs are repeated until a pair at the threshold is found with
    probability ``recall``; pairs more alike are missed less.  A text that is null
    or has no word has no link and is its own class, as is a null doc_id.

    Texts with equal n-grams are compared as one and counted as many.  A first
    step shared by at most ``small`` texts is a bucket; behind others the full
    paths are.  Buckets larger than ``block`` are compared block by block, each
    pair of blocks in a group of its own, and only counts and one link per text
    leave a bucket, never all pairs.
    """
    sets = stage(_sets(docs, n, runs_for(recall, threshold)), "ngram-sets")
    known = sets.where("key is not null and doc_id is not null").groupBy("key")
    texts = known.agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies"), F.first("paths").alias("paths"))

    # Two texts that share a mark would only be compared in some buckets too many.
    mark = F.xxhash64("key").alias("mark")
    steps = texts.select(mark, F.inline("paths"))
    # Counts are written before they are joined: Spark splits a common key between two tables, not beside an aggregate.
    crowds = stage(steps.groupBy("first").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "crowds")
    ends = F.when(F.col("size") <= small, F.array("first")).otherwise(F.col("ends"))
    ends = stage(steps.join(crowds, "first").select("mark", F.explode(ends).alias("bucket")).distinct(), "buckets")
    sizes = stage(distinct_buckets(ends), "bucket-sizes")
    meetings = F.collect_list(F.struct("bucket", "size")).alias("meetings")
    routes = ends.join(sizes, "bucket").groupBy("mark").agg(meetings)
    routes = stage(texts.select(mark, "text_id", "key", "copies").join(routes, "mark").drop("mark"), "routes")

    def with_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            grams = [ngram_set(t.as_py(), hashes, n) for t in batch["text"]]
            same = pa.array([_key(g) == k.as_py() for g, k in zip(grams, batch["key"])])
            grams = pa.array([(g >> np.uint64(32)).astype(np.uint32).tobytes() for g in grams], pa.binary())
            columns = [batch["text_id"], batch["copies"], batch["meetings"], grams]
            table = pa.RecordBatch.from_arrays(columns, ["text_id", "copies", "meetings", "grams"])
            yield table.filter(same)

    schema = "text_id bigint, copies bigint, meetings array<struct<bucket: bigint, size: bigint>>, grams binary"
    met, _ = part_likely(docs.select("doc_id", "text"), [F.col("doc_id")], routes.select("text_id"))
    met = met.join(routes, F.col("doc_id") == F.col("text_id"))
    met = met.select("text_id", "text", "key", "copies", "meetings").mapInArrow(with_grams, schema)
    met = met.select("*", F.col("meetings.bucket").alias("buckets"), F.inline("meetings"))
    blocks = F.ceil(F.col("size") / block).cast("int")
    met = met.withColumn("block", F.pmod(F.hash("text_id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    met = met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    met = met.selectExpr(*(c.split()[0] for c in _MEMBER.split(", ")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current, out = [], None, ([], [], [])

        def close() -> None:
            if len(held) > 1:
                links, roots = _compare(held, threshold)
                for i in np.flatnonzero((links > 0) | (roots != np.arange(len(held)))):
                    for column, value in zip(out, (held[i]["text_id"], held[roots[i]]["text_id"], int(links[i]))):
                        column.append(value)

        for batch in batches:
            for i in range(0, len(batch), 500):
                for row in batch.slice(i, 500).to_pylist():
                    key = (row["bucket"], row["low"], row["high"])
                    if key != current:
                        close()
                        held, current = [], key
                    if not held or held[-1]["text_id"] != row["text_id"]:
                        held.append(row)
            if len(out[0]) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], ["a", "b", "links"])
                out = ([], [], [])
        close()
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], ["a", "b", "links"])

    met = met.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "text_id")
    links = stage(met.mapInArrow(compared, "a bigint, b bigint, links bigint"), "ngram-links")
    counts = links.groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("links"))
    roots = connected_components(links.select("a", "b")).toDF("text_id", "root")
    classes = texts.select("key", "text_id", "copies").join(counts, "text_id", "left").join(roots, "text_id", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    class_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "text_id", "doc_id"))
    return (
        sets.select("doc_id", "key")
        .join(classes, "key", "left")
        .select("doc_id", class_id.alias("class_id"), F.when(F.col("doc_id").isNull(), 0).otherwise(n_links).alias("n_links"))
    )


def has_places(docs: DataFrame) -> bool:
    """Whether the rows of ``docs`` still know their place in the files they come from."""
    try:
        return bool(docs.select("_metadata.file_path", "_metadata.row_index").columns)
    except AnalysisException:
        return False


def _numbered(docs: DataFrame) -> DataFrame:
    """Every row of a written table as ``row``, with a number by file and place as ``row_id``: the same whenever it is read."""
    file = F.col("_metadata.file_path")
    files = sorted(r[0] for r in docs.select(file.alias("file")).distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "number bigint, file string")
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), file.alias("file"), F.col("_metadata.row_index").alias("place"))
    return rows.join(F.broadcast(numbers), "file").select("row", F.expr("shiftleft(number, 38) + place").alias("row_id"))


def drop_similar(docs: DataFrame, written: bool = False, **how: float) -> DataFrame:
    """``docs`` with one document of every class of ``similar_documents``, the smallest doc_id; all columns kept.

    Rows are told apart by their place in the files, since a doc_id may be null (such
    a row stays only if its whole class has none) or repeated.  ``written`` says that
    ``docs`` is a Parquet table as it was read; anything else is written first.
    """
    rows = _numbered(docs if written else stage(docs, "rows"))
    classes = similar_documents(rows.select(F.col("row_id").alias("doc_id"), "row.text"), **how).where("n_links > 0")
    classes = stage(classes.select(F.col("doc_id").alias("row_id"), "class_id"), "classes")
    linked = stage(rows.select("row_id", "row.doc_id").join(classes, "row_id"), "linked-rows")
    first = F.min_by("row_id", F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("row_id")
    others = linked.join(linked.groupBy("class_id").agg(first), "row_id", "left_anti").select("row_id")
    others = stage(others, "similar-rows")
    likely, rest = part_likely(rows, [F.col("row_id")], others)
    return likely.join(others, "row_id", "left_anti").select("row").union(rest.select("row")).select("row.*")
