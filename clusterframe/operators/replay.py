"""Assignments of all points under every snapshot of a fit, from one scan.

The snapshots are a small table, one row each with its centers as plain columns,
which is broadcast and combined with every point.  So the distance arithmetic is
compiled once, whatever the number of snapshots, nothing is shuffled, and a filter
on ``iteration`` leaves only the work of the iterations it keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterframe.functions.vectors import UNROLL_LIMIT, center_columns, nearest_center, nearest_in, with_nearest


def replay(
    points: DataFrame,
    history: Sequence[Sequence[Sequence[float]]],
    keep: Sequence[str] = ("reading_id",),
    features_col: str = "features",
    first_iteration: int = 0,
) -> DataFrame:
    """``iteration, <keep>, cluster, sq_dist``: n rows per snapshot.

    Snapshot t's grouping is the one that produced snapshot t+1, so the last
    replay can differ from the grouping behind the final centers.
    """
    return assign_each(points, dict(enumerate(history, first_iteration)), "iteration", keep, features_col)


def assign_each(points: DataFrame, models: dict[int, Sequence[Sequence[float]]], key: str,
                keep: Sequence[str] = (), features_col: str = "features") -> DataFrame:
    """``<key>, <keep>, cluster, sq_dist``: every point under each of several models, numbered by ``key``.

    Models may differ in their number of centers.
    """
    spark = points.sparkSession
    k, d = max(map(len, models.values())), len(next(iter(models.values()))[0])
    if k * d > UNROLL_LIMIT:
        table = spark.createDataFrame(
            [(i, [[float(v) for v in c] for c in centers]) for i, centers in models.items()],
            f"`{key}` int, _centers array<array<double>>",
        )
        near = nearest_in(F.col("_features"), F.col("_centers")).alias("_near")
        rows = points.select(*keep, F.col(features_col).alias("_features")).crossJoin(F.broadcast(table))
        return rows.select(key, *keep, near).select(key, *keep, "_near.cluster", "_near.sq_dist")
    names, rows = center_columns(models, k, d)
    table = spark.createDataFrame(rows, f"`{key}` int, " + ", ".join(f"{n} double" for n in names))
    values = [F.col(features_col)[j].alias(f"_x{j}") for j in range(d)]
    return with_nearest(points.select(*keep, *values).crossJoin(F.broadcast(table)), [key, *keep], k, d)


def assign_final(points: DataFrame, centers: Sequence[Sequence[float]], features_col: str = "features") -> DataFrame:
    """Adds ``cluster`` and ``sq_dist`` for the nearest of ``centers``."""
    near = nearest_center(features_col, centers)
    return points.withColumn("_near", near).select(
        "*", F.col("_near.cluster").cast("int").alias("cluster"), F.col("_near.sq_dist").alias("sq_dist")
    ).drop("_near")
