"""Naming clusters by class lists and checking known labels.

Cluster i is *assumed* to stand for the class at position i of a class list.
Nothing aligns clusters with classes, so the checks here measure agreement by
position, not accuracy; ``operators.evaluate`` has alignment-free measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterframe.functions.labels import label_key
from clusterframe.session import stage


def class_list(classes: DataFrame, scheme: str) -> list[str | None]:
    """Class names of ``scheme`` by position; gaps are None.

    The class table holds one row per (scheme, position), so this collects one
    short list.
    """
    rows = (
        classes.where(F.col("scheme") == F.lit(scheme))
        .select("position", "class_name")
        .distinct()
        .orderBy("position")
        .collect()
    )
    if not rows:
        return []
    out: list[str | None] = [None] * (max(r["position"] for r in rows) + 1)
    for r in rows:
        out[r["position"]] = r["class_name"]
    return out


def _literal_list(values: Sequence[str | None]) -> Column:
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v).cast("string") for v in values])


def predicted_label(cluster: Column, classes: Sequence[str | None]) -> Column:
    """The class named for ``cluster`` by position, null beyond the list."""
    return F.get(_literal_list(classes), cluster)


def name_clusters(assigned: DataFrame, classes: Sequence[str | None]) -> DataFrame:
    """Adds ``predicted_label``: the class at position ``cluster``."""
    return assigned.withColumn("predicted_label", predicted_label(F.col("cluster"), classes))


def correct_label(species_key: Column, predicted: Column) -> Column:
    """True when the cleaned species equals the predicted class ignoring case; null is false."""
    return F.coalesce(species_key == F.lower(predicted), F.lit(False))


def check_labels(named: DataFrame, label_col: str = "species") -> DataFrame:
    """Adds ``correct`` by comparing the cleaned label with ``predicted_label``."""
    return named.withColumn("correct", correct_label(label_key(F.col(label_col)), F.col("predicted_label")))


def with_label_key(df: DataFrame, label_col: str = "species", out: str = "species_key",
                   max_labels: int = 100_000) -> DataFrame:
    """Adds ``out``: the cleaned, lower-cased ``label_col``.

    Labels repeat heavily, so the distinct raw labels are cleaned once, kept as a
    small table and joined back with a broadcast; the broadcast is used only when the count of
    distinct labels is at most ``max_labels``, otherwise every row is cleaned.
    """
    labels = stage(df.select(label_col).where(F.col(label_col).isNotNull()).distinct(), "raw-labels")
    if labels.count() > max_labels:
        return df.withColumn(out, label_key(F.col(label_col)))
    mapping = stage(labels.select(label_col, label_key(F.col(label_col)).alias(out)), "labels")
    return df.join(F.broadcast(mapping), label_col, "left")


def class_of(species_key: Column, classes: Sequence[str | None]) -> Column:
    """The class name a cleaned, lower-cased species matches, or null."""
    expr = F.lit(None).cast("string")
    for name in reversed([c for c in classes if c is not None]):
        expr = F.when(species_key == F.lit(name.lower()), F.lit(name)).otherwise(expr)
    return expr


def class_position(species_key: Column, classes: Sequence[str | None]) -> Column:
    """Position of the class a cleaned, lower-cased species matches, or null."""
    expr = F.lit(None).cast("int")
    for pos in reversed(range(len(classes))):
        if classes[pos] is not None:
            expr = F.when(species_key == F.lit(classes[pos].lower()), F.lit(pos)).otherwise(expr)
    return expr

