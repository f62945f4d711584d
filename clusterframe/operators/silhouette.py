"""Silhouette of a clustering, exact and sampled.

Distance is Euclidean.  For point i in cluster c with ``n_c`` members:
a = (sum of distances to the other members of c) / (n_c - 1), b = the
smallest mean distance to the members of another non-empty cluster, and
s = (b - a) / max(a, b); s = 0 when i is alone in its cluster or a = b = 0.

Both forms first fold equal vectors into one weighted vector (a point at
distance 0 adds nothing to a sum), then need, for each query vector, the
weighted distance sum to every cluster.

* Exact: the weighted vectors are hashed into B blocks of bounded size and
  every (query block, reference block) pair is one ``cogroup`` task that
  computes its sums with NumPy.  Work is all pairs of distinct vectors, but no
  pair is ever materialised as a row and no task holds more than two blocks.
* Sampled: a fixed-size, hash-chosen sample of points is broadcast and each
  partition of weighted vectors adds its share to the sample's sums, so one
  pass over the data gives exact silhouettes for the sampled points.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def weighted_vectors(assigned: DataFrame, dim: int, features_col: str = "features") -> DataFrame:
    """``vid, x0..x{dim-1}, c, w``: each distinct (vector, cluster) with its number of points.

    Vectors travel as plain double columns, the Arrow fast path into NumPy.
    """
    x = F.col(features_col)
    grouped = assigned.groupBy(*[x[j].alias(f"x{j}") for j in range(dim)], F.col("cluster").alias("c")).agg(
        F.count(F.lit(1)).alias("w")
    )
    return grouped.withColumn("vid", F.xxhash64(*[F.col(f"x{j}") for j in range(dim)], F.col("c")))


def _distance_sums(q: np.ndarray, r: np.ndarray, rc: np.ndarray, rw: np.ndarray, k: int,
                   chunk: int = 1024) -> np.ndarray:
    """(len(q), k) matrix of sum over r in cluster c of w * ||q - r||.

    Squared distances use the BLAS form |q|^2 + |r|^2 - 2 q.r, clamped at 0;
    equal vectors were folded into weights beforehand, so no two rows here are
    at distance 0 and the cancellation error stays far below the spacing of
    the data.  Query rows are processed ``chunk`` at a time to bound memory.
    """
    onehot = np.zeros((r.shape[0], k))
    onehot[np.arange(r.shape[0]), rc] = rw
    rr = np.einsum("ij,ij->i", r, r)
    out = np.empty((q.shape[0], k))
    for start in range(0, q.shape[0], chunk):
        qb = q[start:start + chunk]
        qq = np.einsum("ij,ij->i", qb, qb)
        sq = qq[:, None] + rr[None, :] - 2.0 * (qb @ r.T)
        np.maximum(sq, 0.0, out=sq)
        out[start:start + chunk] = np.sqrt(sq) @ onehot
    return out


def _matrix(pdf: pd.DataFrame, dim: int) -> np.ndarray:
    return pdf[[f"x{j}" for j in range(dim)]].to_numpy(dtype=np.float64)


def silhouette_from_sums(sizes: dict[int, int]) -> Column:
    """Per-vector silhouette from its distance sums ``s`` and own cluster ``qc``."""
    k = max(sizes) + 1 if sizes else 0
    n_arr = F.array(*[F.lit(float(sizes.get(c, 0))) for c in range(k)])
    own_n = F.get(n_arr, F.col("qc"))
    a = F.get(F.col("s"), F.col("qc")) / (own_n - F.lit(1.0))
    means = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda c: F.when((c != F.col("qc")) & (F.get(n_arr, c) > 0), F.get(F.col("s"), c) / F.get(n_arr, c)),
    )
    b = F.array_min(F.filter(means, lambda m: m.isNotNull()))
    top = F.greatest(a, b)
    s = F.when((own_n <= F.lit(1.0)) | b.isNull() | (top == F.lit(0.0)), F.lit(0.0)).otherwise((b - a) / top)
    return s


def _mean(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.coalesce(F.sum("qw"), F.lit(0)).cast("bigint").alias("n_points"),
        (F.sum(F.col("sil") * F.col("qw")) / F.sum("qw")).alias("mean_silhouette"),
    )


def exact_silhouette(assigned: DataFrame, k: int, dim: int, block_rows: int = 8192,
                     features_col: str = "features") -> DataFrame:
    """``n_points, mean_silhouette`` over all points."""
    vecs = weighted_vectors(assigned, dim, features_col).cache()
    n_vec = vecs.count()
    # Enough blocks for every core to get block pairs, and none above block_rows.
    spread = math.ceil(math.sqrt(2 * assigned.sparkSession.sparkContext.defaultParallelism))
    blocks = max(1, min(spread, n_vec), math.ceil(n_vec / block_rows))
    sizes = {r["c"]: r["n"] for r in vecs.groupBy("c").agg(F.sum("w").alias("n")).collect()}
    keyed = vecs.withColumn("blk", F.pmod(F.col("vid"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    xs = [f"x{j}" for j in range(dim)]
    queries = keyed.select(F.col("blk").alias("qb"), every.alias("rb"), "vid", *xs, "c", "w")
    refs = keyed.select(every.alias("qb"), F.col("blk").alias("rb"), *xs, "c", "w")
    schema = "vid bigint, qc int, qw bigint, " + ", ".join(f"s{c} double" for c in range(k))

    def block_pair(qdf: pd.DataFrame, rdf: pd.DataFrame) -> pd.DataFrame:
        if qdf.empty or "vid" not in qdf.columns:
            return pd.DataFrame({"vid": [], "qc": [], "qw": [], **{f"s{c}": [] for c in range(k)}})
        if rdf.empty or "w" not in rdf.columns:
            sums = np.zeros((len(qdf), k))
        else:
            sums = _distance_sums(_matrix(qdf, dim), _matrix(rdf, dim), rdf["c"].to_numpy(), rdf["w"].to_numpy(), k)
        out = pd.DataFrame({"vid": qdf["vid"], "qc": qdf["c"], "qw": qdf["w"]})
        for c in range(k):
            out[f"s{c}"] = sums[:, c]
        return out

    partial = queries.groupBy("qb", "rb").cogroup(refs.groupBy("qb", "rb")).applyInPandas(block_pair, schema)
    totals = partial.groupBy("vid", "qc", "qw").agg(F.array(*[F.sum(f"s{c}") for c in range(k)]).alias("s"))
    return _mean(totals.withColumn("sil", silhouette_from_sums(sizes)))


def sampled_silhouette(assigned: DataFrame, k: int, dim: int, sample_size: int = 4000, seed: int = 1,
                       id_col: str = "reading_id", features_col: str = "features") -> DataFrame:
    """``n_points`` (exact) and the mean silhouette of a hash-chosen sample of points.

    The sample is a top-k by a seeded hash, so its size is bounded by
    ``sample_size`` whatever the input size; each sampled point's silhouette is
    exact, so the estimate's error is the sampling error of a mean.
    """
    spark = assigned.sparkSession
    sample = (
        assigned.orderBy(F.xxhash64(F.lit(seed), F.col(id_col)), F.col(id_col))
        .limit(sample_size)
        .select(F.col(features_col).alias("v"), F.col("cluster").alias("c"))
        .collect()
    )
    q = np.array([list(r["v"]) for r in sample], dtype=np.float64).reshape(len(sample), dim)
    qc = [int(r["c"]) for r in sample]
    shared = spark.sparkContext.broadcast(q)
    vecs = weighted_vectors(assigned, dim, features_col)
    sizes = {r["c"]: r["n"] for r in vecs.groupBy("c").agg(F.sum("w").alias("n")).collect()}

    def partition_sums(batches):
        qs = shared.value
        acc = np.zeros((qs.shape[0], k))
        for pdf in batches:
            if len(pdf):
                acc += _distance_sums(qs, _matrix(pdf, dim), pdf["c"].to_numpy(), pdf["w"].to_numpy(), k)
        yield pd.DataFrame({"i": np.arange(qs.shape[0], dtype=np.int64), "s": list(acc)})

    xs = [f"x{j}" for j in range(dim)]
    partial = vecs.select(*xs, "c", "w").mapInPandas(partition_sums, "i bigint, s array<double>")
    totals = partial.groupBy("i").agg(F.array(*[F.sum(F.col("s")[c]) for c in range(k)]).alias("s"))
    owners = spark.createDataFrame([(i, c) for i, c in enumerate(qc)], "i bigint, qc int")
    scored = totals.join(owners, "i").withColumn("qw", F.lit(1)).withColumn("sil", silhouette_from_sums(sizes))
    return scored.agg(
        F.lit(sum(sizes.values())).cast("bigint").alias("n_points"),
        (F.sum("sil") / F.count(F.lit(1))).alias("mean_silhouette"),
    )
