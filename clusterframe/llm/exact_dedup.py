"""Exact de-duplication by sorting whole normalised texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = " \t\n\x0b\x0c\r"


def normalised(text: str | Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _SPACES, "")


def find_copies(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose normalised texts are equal.

    One row per input row: doc_id, keep_id (the row to keep: most characters in
    the original text, then the smallest doc_id), group_size, kept and
    text_sha256 of the normalised text.  Empty and null texts are one group; an
    empty table gives no row.

    Normalised texts are dealt by sampled ranges of (beginning, doc_id), so even a text
    that fills a third of the table is spread over many tasks, and only short
    beginnings are sampled.  Each task sorts
    its range, which puts equal texts next to each other, and reduces neighbours
    that are equal in full to one row; only those rows are shuffled again, to join
    groups that ranges have split.  The result returns to the rows by hash, a
    join whose large keys Spark splits.
    """
    text = normalised("text")
    digest = F.sha2(text.cast("binary"), 256).alias("text_sha256")
    length = F.char_length(F.coalesce("text", F.lit("")))
    ranged = docs.select("doc_id", text.alias("norm"), length.alias("length"))
    ranged = ranged.repartitionByRange(F.substring("norm", 1, 40), "doc_id")
    best = F.max(F.struct("length", (-F.col("doc_id")).alias("last"))).alias("best")
    groups = ranged.groupBy("norm").agg(best, F.count(F.lit(1)).alias("group_size"))
    groups = groups.select(
        F.sha2(F.col("norm").cast("binary"), 256).alias("text_sha256"),
        (-F.col("best.last")).alias("keep_id"),
        "group_size",
    )
    return (
        docs.select("doc_id", digest)
        .join(groups, "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns kept.

    The row with most characters stays, then the one with the smallest doc_id.  It
    is carried through the grouping whole, not found again by its doc_id, which
    may be null or repeated.  Rows are dealt by ranges and compared as in
    ``find_copies``: every task first reduces its own rows to one per text.
    """
    rank = F.struct(F.char_length(F.coalesce("text", F.lit(""))), -F.col("doc_id"))
    ranged = docs.repartitionByRange(F.substring(normalised("text"), 1, 40), "doc_id")
    groups = ranged.groupBy(normalised("text").alias("norm")).agg(F.max_by(F.struct("*"), rank).alias("best"))
    return groups.select("best.*")
