"""Token files: a corpus as addressable token ids in ascending document order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterframe.llm import token_codes
from clusterframe.llm.encoding import encoder

_SEGMENT = (
    "part int, part_start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, codes binary"
)


def write_token_files(
    docs: DataFrame, vocabulary: str, path: str, end_id: int, segment_tokens: int = 1 << 20
) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids to ``path``, a new folder.

    Documents lie in ascending ``doc_id`` order (null first), each followed by
    ``end_id``; a null text is an empty one, and an empty table gives no segment.
    A row of the files is a segment: whole documents of about ``segment_tokens``
    ids together, coded by ``token_codes``.  Texts are dealt by ranges of
    ``doc_id`` before they are encoded, so encoding runs once per document.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).encode, np.array([end_id], "<u4").tobytes()
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, lengths, held, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            codes = token_codes.encode(np.frombuffer(b"".join(held), "<u4"))
            columns = ([part], [start], [size], [doc_ids], [lengths], [codes])
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            names = ["part", "part_start", "n_tokens", "doc_ids", "lengths", "codes"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                doc_ids.append(doc_id)
                lengths.append(len(ids) // 4)
                held.append(ids)
                size += lengths[-1]
                if size >= segment_tokens:
                    yield segment()
                    start, size = start + size, 0
                    doc_ids, lengths, held = [], [], []
        if doc_ids:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, _SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Segments of token files, each with ``start``, the ids of the corpus before it."""
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before.alias("before"))
    return segments.join(parts, "part").withColumn("start", F.col("before") + F.col("part_start")).drop("before")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start, n_tokens and ids (little-endian uint32)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = token_codes.TokenCodes(row["codes"])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                for i in range(0, len(ends), 1000):
                    cut = slice(i, i + 1000)
                    ids = [codes.slice(int(a), int(b)).tobytes() for a, b in zip(starts[cut], ends[cut])]
                    columns = (row["doc_ids"][cut], starts[cut] + row["start"], row["lengths"][cut])
                    arrays = [pa.array(c, pa.int64()) for c in columns] + [pa.array(ids, pa.binary())]
                    yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "n_tokens", "ids"])

    segments = read_token_files(spark, path).select("start", "doc_ids", "lengths", "codes")
    return segments.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
