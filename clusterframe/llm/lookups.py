"""Sums over the items of rows, where the common items are known to all tasks and rare ones are joined."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def row_key() -> list[Column]:
    """Columns that tell rows apart whose texts differ, even where ids repeat."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def split_common(counts: DataFrame, count: str, most: int) -> tuple[DataFrame, DataFrame]:
    """``counts`` in two: the most frequent items, ``most`` at the most, and all others.

    They are parted at a count, found from the number of items by its order of
    magnitude in steps of a twentieth, so nothing is sorted.
    """
    step = F.floor(F.log2(count) * 14)
    sizes = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    held, least = 0, 2**31 - 1
    for row in sizes:
        held += row["count"]
        if held > most:
            break
        least = row["step"]
    return counts.where(step >= least), counts.where(step < least)


def item_schema(head: str, item: str, totals: str) -> StructType:
    """Schema of the rows that ``item_parts`` makes."""
    rows = StructType.fromDDL("doc_id bigint, text_hash bigint").add("head", StructType.fromDDL(head))
    return StructType([*rows, *StructType.fromDDL(f"{item}, times bigint, {totals}")])


def item_parts(rows: pa.RecordBatch, head: dict, own: list, totals: list[tuple], rare: list[tuple], schema: StructType) -> pa.RecordBatch:
    """A first part for each row, then one for each of ``rare``: the place of its row, the item and how often it occurs there.

    ``head`` and ``totals`` hold what is known of every row; ``own`` its item, which is
    no real one and differs between rows, so that a join deals them evenly.
    """
    kinds = to_arrow_schema(schema)
    owners, items, times = map(list, zip(*rare)) if rare else ([], [], [])
    chosen = pa.array([*range(len(rows)), *owners], pa.int64())
    firsts = pa.array([*range(len(rows)), *[None] * len(rare)], pa.int64())
    kind = kinds.field("head").type
    fields = [head[f.name].take(firsts).cast(f.type) for f in kind]
    empty = pa.array([*[False] * len(rows), *[True] * len(rare)])
    columns = [
        rows["doc_id"].take(chosen),
        rows["text_hash"].take(chosen),
        pa.StructArray.from_arrays(fields, fields=list(kind), mask=empty),
        pa.array(own + items, kinds.field(3).type),
        pa.array([0] * len(rows) + times, pa.int64()),
    ]
    for i, field in enumerate(list(kinds)[5:]):
        columns.append(pa.array([t[i] for t in totals] + [0] * len(rare), field.type))
    return pa.RecordBatch.from_arrays(columns, kinds.names)


def sum_over_items(parts: DataFrame, values: DataFrame, item: str, totals: list[str]) -> DataFrame:
    """Complete the totals of rows by what each of their rare items adds.

    ``parts`` holds the rows of ``item_parts``.  ``values`` has one row per rare item:
    what a single occurrence adds to each of ``totals``.  Returns doc_id, the columns
    of ``head`` and the totals, once per row; equal rows are added up together and
    shared out again.
    """
    joined = parts.join(values.select(item, *[F.col(t).alias(f"_{t}") for t in totals]), item, "left")
    sums = [F.sum(F.col(t) + F.col("times") * F.coalesce(f"_{t}", F.lit(0))).alias(t) for t in totals]
    rows = joined.groupBy("doc_id", "text_hash").agg(
        F.first("head", ignorenulls=True).alias("head"), F.count("head").alias("copies"), *sums
    )
    kinds = dict(parts.dtypes)
    shares = [(F.col(t) / F.col("copies")).cast(kinds[t]).alias(t) for t in totals]
    return rows.select("doc_id", "head.*", *shares, F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy")
