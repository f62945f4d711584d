"""Measures of a finished clustering: against known classes and by shape.

Everything here starts from per-cluster or per-(cluster, class) aggregates,
which are combined map-side, so a cluster holding most rows is no hot spot.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def confusion(assigned: DataFrame, class_col: str = "class_name") -> DataFrame:
    """``cluster, class_name, n`` for every pair that occurs (class null for unlabelled)."""
    return assigned.groupBy("cluster", class_col).agg(F.count(F.lit(1)).alias("n"))


def majority_naming(conf: DataFrame, classes: Sequence[str | None]) -> DataFrame:
    """Name each cluster after its most frequent non-null class (ties to the lower position)."""
    pos = F.lit(None).cast("int")
    for i in reversed(range(len(classes))):
        if classes[i] is not None:
            pos = F.when(F.col("class_name") == F.lit(classes[i]), F.lit(i)).otherwise(pos)
    labelled = F.col("class_name").isNotNull()
    rank = F.struct(F.col("n"), (-pos).alias("p"))
    return conf.groupBy("cluster").agg(
        F.max_by(F.when(labelled, F.col("class_name")), F.when(labelled, rank)).alias("class_name"),
        F.sum("n").alias("n_points"),
        F.coalesce(F.max(F.when(labelled, F.col("n"))), F.lit(0)).cast("bigint").alias("n_majority"),
    )


def best_permutation(conf: DataFrame, classes: Sequence[str], k: int) -> DataFrame:
    """One-to-one naming of clusters 0..k-1 by ``classes`` that maximises correct points.

    Ties go to the map whose list of class positions (for clusters 0, 1, ...)
    is lexically smallest.  The candidate maps form a small table (one row per
    map and cluster) joined to the k-by-classes confusion counts.
    """
    spark = conf.sparkSession
    maps = [
        (m, c, p)
        for m, perm in enumerate(itertools.permutations(range(len(classes)), k))
        for c, p in enumerate(perm)
    ]
    schema = "map_id int, cluster int, position int"
    cand = spark.createDataFrame(maps, schema)
    names = spark.createDataFrame([(i, n) for i, n in enumerate(classes)], "position int, class_name string")
    hits = cand.join(names, "position").join(conf, ["cluster", "class_name"], "left").select(
        "map_id", "cluster", "position", "class_name", F.coalesce(F.col("n"), F.lit(0)).alias("n_correct")
    )
    per_map = hits.groupBy("map_id").agg(
        F.sum("n_correct").alias("total"),
        F.transform(F.array_sort(F.collect_list(F.struct("cluster", "position"))), lambda s: s["position"]).alias(
            "positions"
        ),
    )
    best = per_map.orderBy(F.desc("total"), F.asc("positions")).limit(1).select("map_id")
    return hits.join(best, "map_id").select("cluster", "class_name", F.col("n_correct").cast("bigint"))


def adjusted_rand_index(conf: DataFrame, class_col: str = "class_name") -> DataFrame:
    """``n_points, ari`` from contingency counts (Hubert and Arabie form); null when undefined.

    Row and column totals come from window sums over the small contingency
    table; each total is counted once, on the first cell of its row or column.
    """
    used = conf.where(F.col(class_col).isNotNull())

    def pairs(c):
        c = c.cast("double")
        return c * (c - F.lit(1.0)) / F.lit(2.0)

    by_cluster = Window.partitionBy("cluster")
    by_class = Window.partitionBy(class_col)
    cells = (
        used.withColumn("a", F.sum("n").over(by_cluster))
        .withColumn("b", F.sum("n").over(by_class))
        .withColumn("first_a", F.row_number().over(by_cluster.orderBy(class_col)) == 1)
        .withColumn("first_b", F.row_number().over(by_class.orderBy("cluster")) == 1)
    )
    t = cells.agg(
        F.sum(pairs(F.col("n"))).alias("sum_ij"),
        F.sum("n").alias("n_points"),
        F.sum(F.when(F.col("first_a"), pairs(F.col("a")))).alias("sum_a"),
        F.sum(F.when(F.col("first_b"), pairs(F.col("b")))).alias("sum_b"),
    )
    expected = F.try_divide(F.col("sum_a") * F.col("sum_b"), pairs(F.col("n_points")))
    maximum = (F.col("sum_a") + F.col("sum_b")) / F.lit(2.0)
    ari = F.when(maximum != expected, (F.col("sum_ij") - expected) / (maximum - expected))
    return t.select(F.coalesce(F.col("n_points"), F.lit(0)).cast("bigint").alias("n_points"), ari.alias("ari"))


def center_pairs(spark: SparkSession, centers: Sequence[Sequence[float]]) -> DataFrame:
    """Squared distance between every pair of centers a < b."""
    rows = []
    for a, b in itertools.combinations(range(len(centers)), 2):
        d = 0.0
        for x, y in zip(centers[a], centers[b], strict=True):
            d += (x - y) * (x - y)
        rows.append((a, b, d))
    return spark.createDataFrame(rows, "cluster_a int, cluster_b int, sq_dist double")


def tightness(assigned: DataFrame) -> DataFrame:
    """Size and spread of each non-empty cluster."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum("sq_dist").alias("sum_sq_dist"),
        F.avg("sq_dist").alias("mean_sq_dist"),
        F.max("sq_dist").alias("max_sq_dist"),
    )


def feature_ranges(assigned: DataFrame, names: Sequence[str], features_col: str = "features") -> DataFrame:
    """Per (cluster, feature): min, max and mean, from one aggregation pass."""
    x = F.col(features_col)
    aggs = []
    for i in range(len(names)):
        aggs += [F.min(x[i]).alias(f"mn{i}"), F.max(x[i]).alias(f"mx{i}"), F.avg(x[i]).alias(f"av{i}")]
    wide = assigned.groupBy("cluster").agg(*aggs)
    rows = [
        F.struct(
            F.lit(n).alias("feature"),
            F.col(f"mn{i}").alias("min_value"),
            F.col(f"mx{i}").alias("max_value"),
            F.col(f"av{i}").alias("mean_value"),
        )
        for i, n in enumerate(names)
    ]
    return wide.select("cluster", F.inline(F.array(*rows)))


def farthest(assigned: DataFrame, m: int = 10, id_col: str = "reading_id") -> DataFrame:
    """Top ``m`` points per cluster by distance to the center (ties by id).

    Spark plans ``row_number() <= m`` with a partial per-partition limit before
    the shuffle, so each task sends at most m rows per cluster.
    """
    w = Window.partitionBy("cluster").orderBy(F.desc("sq_dist"), F.asc(id_col))
    return (
        assigned.select("cluster", id_col, "sq_dist")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= m)
        .select("cluster", F.col("rank").cast("int"), id_col, "sq_dist")
    )


def medians(assigned: DataFrame, names: Sequence[str], accuracy: int = 10000, features_col: str = "features") -> DataFrame:
    """Approximate per-cluster median of each feature (rank error at most n/accuracy)."""
    x = F.col(features_col)
    wide = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_points"),
        *[F.percentile_approx(x[i], 0.5, accuracy).alias(f"m{i}") for i in range(len(names))],
    )
    rows = [F.struct(F.lit(n).alias("feature"), F.col(f"m{i}").alias("median")) for i, n in enumerate(names)]
    return wide.select("cluster", F.inline(F.array(*rows)), "n_points").select(
        "cluster", "feature", "n_points", "median"
    )


def quantiles(points: DataFrame, names: Sequence[str], qs: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
              accuracy: int = 10000, features_col: str = "features") -> DataFrame:
    """Approximate quantiles of every feature from one pass of mergeable sketches."""
    x = F.col(features_col)
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    wide = points.agg(*[F.percentile_approx(x[i], qarr, accuracy).alias(f"q{i}") for i in range(len(names))])
    rows = [
        F.struct(F.lit(n).alias("feature"), F.lit(float(q)).alias("q"), F.col(f"q{i}")[j].alias("value"))
        for i, n in enumerate(names)
        for j, q in enumerate(qs)
    ]
    return wide.select(F.inline(F.array(*rows)))


def distinct_vectors(points: DataFrame, rsd: float = 0.01, features_col: str = "features") -> DataFrame:
    """Exact point count and a HyperLogLog estimate of the distinct vectors.

    -0.0 is folded into 0.0 first so that equal doubles hash alike.
    """
    norm = F.transform(F.col(features_col), lambda v: v + F.lit(0.0))
    return points.agg(
        F.count(F.lit(1)).alias("n_points"), F.approx_count_distinct(norm, rsd).alias("approx_distinct")
    )


SILHOUETTE_SCHEMA = T.StructType([T.StructField("n_points", T.LongType()), T.StructField("mean_silhouette", T.DoubleType())])
