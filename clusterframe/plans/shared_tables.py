"""Jobs over the shared benchmark tables: the embeddings and lineitem."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.operators import kmeans as km
from clusterframe.operators.points import assemble
from clusterframe.operators.replay import assign_final
from clusterframe.session import stage
from clusterframe.sources.tables import read_table

LINEITEM_FEATURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
RETURN_FLAGS = ("A", "N", "R")


def embeddings_cluster_entry(spark: SparkSession, base: str, k: int = 3, tol: float = 0.01,
                             seed: int = 1, max_iter: int = 100) -> DataFrame:
    """Split the embeddings into k clusters; size, tightness and label agreement of each.

    Every row must be a valid vector: a null, NaN or ragged embedding fails the job.
    """
    raw = read_table(spark, base, "embeddings").select(
        F.col("vec_id"), F.col("embedding"), F.concat(F.lit("class_"), F.col("label").cast("string")).alias("label")
    )
    pts = stage(assemble(raw, "embedding", on_invalid="error").drop("embedding"), "embeddings")
    f = km.fit(pts, k, tol, seed, max_iter, id_col="vec_id", staged=True)
    assigned = assign_final(pts, f.centers)
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("sq_dist").alias("sum_sq_dist"),
        F.count(F.when(F.col("label") == F.concat(F.lit("class_"), F.col("cluster").cast("string")), 1)).alias(
            "n_label_match"
        ),
    )


def lineitem_points(spark: SparkSession, base: str) -> DataFrame:
    """Every lineitem row with four finite numeric features, as a point."""
    li = read_table(spark, base, "lineitem").select("l_orderkey", "l_linenumber", *LINEITEM_FEATURES, "l_returnflag")
    return assemble(li, list(LINEITEM_FEATURES), on_invalid="drop")


def lineitem_start_centers(points: DataFrame, k: int = 3) -> list[list[float]]:
    """The first k distinct feature vectors by (l_orderkey, l_linenumber, features).

    Each attempt is a top-k over the points (one pass, no full sort); if the
    first ``limit`` rows hold fewer than k distinct vectors the limit grows
    fourfold and the search repeats, until k are found or the points run out.
    """
    order = ["l_orderkey", "l_linenumber", *[F.col("features")[i] for i in range(len(LINEITEM_FEATURES))]]
    limit = k
    while True:
        rows = points.orderBy(*order).limit(limit).select("features").collect()
        seen: list[list[float]] = []
        for r in rows:
            v = list(r[0])
            if v not in seen:
                seen.append(v)
            if len(seen) == k:
                return seen
        if len(rows) < limit:
            raise ValueError(f"fewer than {k} distinct vectors")
        limit *= 4


def lineitem_kmeans_bench(spark: SparkSession, base: str, k: int = 3, tol: float = 0.01,
                          max_iter: int = 100) -> DataFrame:
    """Cluster lineitem's four numeric columns; compare clusters with the return flag (A, N, R)."""
    pts = stage(lineitem_points(spark, base).select("features", "l_returnflag", "l_orderkey", "l_linenumber"),
                "lineitem")
    init = lineitem_start_centers(pts, k)
    f = km.fit(pts, k, tol, max_iter=max_iter, init=init, id_col=None, staged=True)
    flags = F.array(*[F.lit(c) for c in RETURN_FLAGS])
    assigned = assign_final(pts, f.centers)
    stats = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("l_returnflag") == F.get(flags, F.col("cluster")), 1)).alias("n_match"),
    )
    return f.centers_df(spark).join(stats, "cluster", "left").select(
        "cluster",
        "center",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_match", F.lit(0)).cast("bigint").alias("n_match"),
        F.lit(f.n_iter).cast("int").alias("n_iter"),
    )
