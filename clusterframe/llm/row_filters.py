"""Parting of rows by whether a key may be wanted, so that the others need no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterframe.session import stage

#: Bits that stand for all wanted keys; every task gets them, as at most 1,048,576 numbers.
BITS = 1 << 26


def part_likely(rows: DataFrame, keys: list[Column], wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two: those whose ``keys`` may be in ``wanted`` (the same keys as columns), and those whose are not.

    A key is known by one bit, so some rows of the first part are not wanted after
    all: few while there are far fewer wanted keys than bits, more beyond.  The second
    part never holds a wanted row.
    """

    def place(own: list[Column]) -> Column:
        return F.pmod(F.xxhash64(*own), F.lit(BITS))

    spot = place([F.col(c) for c in wanted.columns])
    bit = F.expr("shiftleft(1L, cast(spot % 64 as int))")
    bits = wanted.select(spot.alias("spot")).groupBy(F.expr("spot div 64").alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    bits = F.broadcast(stage(bits, "wanted-rows"))
    marked = rows.withColumn("_spot", place(keys)).withColumn("_word", F.expr("_spot div 64")).join(bits, "_word", "left")
    likely = F.coalesce(F.expr("bit_get(_bits, cast(_spot % 64 as int)) = 1"), F.lit(False))
    return tuple(marked.where(test).select(*[F.col(f"`{c}`") for c in rows.columns]) for test in (likely, ~likely))
