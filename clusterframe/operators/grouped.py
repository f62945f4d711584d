"""Many independent k-means fits, one per group, advanced together.

Each iteration is one job over the points of the groups still running: the
points are joined with their group's current centers and the per-(group,
cluster) sums are combined map-side, so a group holding a third of all rows
adds no hot spot to the shuffle.  The centers table has one row per group;
it is broadcast when its row count is at most ``broadcast_limit`` and joined
by shuffle otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterframe.functions.vectors import nearest_in, seed_order_key
from clusterframe.operators.kmeans import KMeansFit, step


def group_seeds(points: DataFrame, group_col: str, k: int, seed: int = 1, id_col: str = "reading_id",
                features_col: str = "features") -> dict:
    """The first ``k`` points of each group in seeded MD5 order; groups with fewer are left out.

    ``row_number() <= k`` is planned with a per-partition limit before the
    shuffle, so at most k rows per group and task move.
    """
    w = Window.partitionBy(group_col).orderBy(seed_order_key(seed, F.col(id_col)), F.col(id_col))
    top = points.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    seeds: dict = {}
    for r in top.select(group_col, "_rn", features_col).collect():
        seeds.setdefault(r[group_col], {})[r["_rn"] - 1] = list(r[features_col])
    return {g: [s[i] for i in range(k)] for g, s in seeds.items() if len(s) == k}


@dataclass
class GroupedFit:
    group_col: str
    group_type: T.DataType
    fits: dict


def _centers_frame(spark, group_col: str, group_type: T.DataType, centers: dict) -> DataFrame:
    schema = T.StructType(
        [T.StructField(group_col, group_type), T.StructField("_centers", T.ArrayType(T.ArrayType(T.DoubleType())))]
    )
    return spark.createDataFrame([(g, c) for g, c in centers.items()], schema)


def _join_centers(points: DataFrame, centers: DataFrame, group_col: str, n: int, broadcast_limit: int) -> DataFrame:
    side = F.broadcast(centers) if n <= broadcast_limit else centers
    return points.join(side, group_col)


def fit_grouped(points: DataFrame, group_col: str, inits: dict, tol: float = 0.01, max_iter: int = 100,
                features_col: str = "features", broadcast_limit: int = 100_000) -> GroupedFit:
    """Lloyd's k-means within each group, from ``inits = {group: centers}``."""
    spark = points.sparkSession
    group_type = points.schema[group_col].dataType
    history = {g: [c] for g, c in inits.items()}
    shifts: dict = {g: [] for g in inits}
    active = list(inits)
    data = points.select(group_col, features_col).persist(StorageLevel.MEMORY_AND_DISK)
    while active:
        cur = {g: history[g][-1] for g in active}
        cdf = _centers_frame(spark, group_col, group_type, cur)
        joined = _join_centers(data, cdf, group_col, len(cur), broadcast_limit)
        x = F.col(features_col)
        d = max(len(c[0]) for c in cur.values())
        tagged = joined.select(group_col, nearest_in(x, F.col("_centers")).cluster.alias("cluster"), x.alias("x"))
        agg = tagged.groupBy(group_col, "cluster").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(d)]
        )
        stats: dict = {g: {} for g in active}
        for r in agg.collect():
            stats[r[group_col]][r["cluster"]] = (r["n"], [r[f"s{i}"] for i in range(d)])
        still = []
        for g in active:
            new, shift = step(cur[g], stats[g])
            history[g].append(new)
            shifts[g].append(shift)
            if not (shift <= tol or len(shifts[g]) >= max_iter):
                still.append(g)
        active = still
    data.unpersist()
    fits = {g: KMeansFit(tol=tol, max_iter=max_iter, history=history[g], shifts=shifts[g]) for g in inits}
    return GroupedFit(group_col, group_type, fits)


def grouped_result(points: DataFrame, gf: GroupedFit, features_col: str = "features",
                   broadcast_limit: int = 100_000) -> DataFrame:
    """``group, cluster, center, n_points, n_iter`` for every group and cluster 0..k-1."""
    spark = points.sparkSession
    g = gf.group_col
    final = {key: f.centers for key, f in gf.fits.items()}
    cdf = _centers_frame(spark, g, gf.group_type, final)
    joined = _join_centers(points, cdf, g, len(final), broadcast_limit)
    counts = joined.select(g, nearest_in(F.col(features_col), F.col("_centers")).cluster.alias("cluster")).groupBy(
        g, "cluster"
    ).agg(F.count(F.lit(1)).alias("n_points"))
    schema = T.StructType(
        [
            T.StructField(g, gf.group_type),
            T.StructField("cluster", T.IntegerType()),
            T.StructField("center", T.ArrayType(T.DoubleType())),
            T.StructField("n_iter", T.IntegerType()),
        ]
    )
    rows = [(key, i, c, f.n_iter) for key, f in gf.fits.items() for i, c in enumerate(f.centers)]
    table = spark.createDataFrame(rows, schema)
    return table.join(counts, [g, "cluster"], "left").select(
        g, "cluster", "center", F.coalesce(F.col("n_points"), F.lit(0)).cast("bigint").alias("n_points"), "n_iter"
    )
