"""Lloyd's k-means with a full history of the centers.

The fit is a loop on the Spark driver.  Each iteration is one aggregation job
over the staged points: every point is tagged with its nearest current center
inside whole-stage generated code, and per-cluster counts and vector sums are
combined map-side, so the shuffle carries at most k rows per task whatever the
data size or skew.  Only those k rows reach the driver, where the update, the
shift and the stopping rule are applied.

Rules:

* distance is squared Euclidean on unscaled features; ties go to the lowest
  cluster number;
* all points are assigned against the same centers, then each cluster that got
  points moves to their unweighted mean; an empty cluster keeps its center;
* the shift of an iteration is the sum over clusters of the squared movement;
  the loop stops after the first iteration whose shift is at most ``tol``, or
  at ``max_iter``; at least one iteration runs;
* snapshot 0 is the seeds, snapshot t the centers after iteration t.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterframe.functions.vectors import UNROLL_LIMIT, nearest_center, nearest_rows, seed_order_key, sq_distance
from clusterframe.operators.points import join_features, split_features
from clusterframe.operators.replay import assign_each
from clusterframe.session import cached, stage

CENTERS_SCHEMA = T.StructType(
    [T.StructField("cluster", T.IntegerType(), False), T.StructField("center", T.ArrayType(T.DoubleType()), False)]
)
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("cluster", T.IntegerType(), False),
        T.StructField("center", T.ArrayType(T.DoubleType()), False),
    ]
)


# --------------------------------------------------------------------------- seeds


def seed_candidates(points: DataFrame, seed: int = 1, id_col: str | None = "reading_id",
                    features_col: str = "features") -> DataFrame:
    """Points in seeded draw order: by MD5 of ``'<seed>:<id>'``, ties by id.

    Without an id, the distinct vectors are drawn instead (equal vectors would
    otherwise be drawn together), hashing their JSON text.
    """
    if id_col is None:
        vecs = points.select(features_col).distinct()
        return vecs.withColumn("_draw", seed_order_key(seed, F.to_json(F.col(features_col)))).withColumn(
            "_tie", F.to_json(F.col(features_col))
        )
    return points.withColumn("_draw", seed_order_key(seed, F.col(id_col))).withColumn("_tie", F.col(id_col))


def sample_centers(points: DataFrame, k: int = 3, seed: int = 1, id_col: str | None = "reading_id",
                   features_col: str = "features") -> DataFrame:
    """Draw ``k`` seeds without replacement: ``cluster, [id], center``.

    Plans as a top-k (no full sort), so it costs one pass over the points.  The
    job fails when there are fewer than ``k`` points.
    """
    cand = seed_candidates(points, seed, id_col, features_col)
    top = cand.orderBy("_draw", "_tie").limit(k)
    w = Window.orderBy("_draw", "_tie")
    cols = [(F.row_number().over(w) - 1).cast("int").alias("cluster")]
    if id_col is not None:
        cols.append(F.col(id_col))
    cols.append(F.col(features_col).alias("center"))
    # A left join keeps a row to fail on when there is no point at all.
    drawn = top.agg(F.count(F.lit(1)).alias("_n")).join(top.select(*cols), F.lit(True), "left")
    few = F.raise_error(F.lit(f"fewer than {k} points to draw seeds from"))
    center = F.when(F.col("_n") >= F.lit(k), F.col("center")).otherwise(few).alias("center")
    return drawn.select("cluster", *([id_col] if id_col is not None else []), center)


def collect_seeds(points: DataFrame, k: int, seed: int = 1, id_col: str | None = "reading_id",
                  features_col: str = "features") -> list[list[float]]:
    """The ``k`` seed vectors, in cluster order, on the driver."""
    cand = seed_candidates(points, seed, id_col, features_col)
    rows = cand.orderBy("_draw", "_tie").limit(k).select(features_col).collect()
    if len(rows) < k:
        raise ValueError(f"fewer than {k} points to draw seeds from")
    return [list(r[0]) for r in rows]


# --------------------------------------------------------------- table operators


def assign(points: DataFrame, centers: Sequence[Sequence[float]], features_col: str = "features") -> DataFrame:
    """Tag every point with its nearest center: adds ``cluster`` and ``sq_dist``."""
    near = nearest_center(features_col, centers)
    return points.withColumn("_near", near).withColumns(
        {"cluster": F.col("_near.cluster"), "sq_dist": F.col("_near.sq_dist")}
    ).drop("_near")


def cluster_stats(assigned: DataFrame, dim: int | None = None, features_col: str = "features") -> DataFrame:
    """``cluster, n, vector_sum`` for each cluster with at least one point.

    With ``dim`` known the sums are plain column sums; otherwise the vectors are
    exploded by position, which also suits very wide vectors.
    """
    if dim is not None:
        return assigned.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(F.col(features_col)[i]) for i in range(dim)]).alias("vector_sum"),
        )
    per_pos = (
        assigned.select("cluster", F.posexplode(features_col).alias("pos", "x"))
        .groupBy("cluster", "pos")
        .agg(F.sum("x").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    return per_pos.groupBy("cluster").agg(
        F.max("n").alias("n"),
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "s"))), lambda e: e["s"]).alias("vector_sum"),
    )


def centroids(stats: DataFrame) -> DataFrame:
    """``cluster, center``: the element-wise mean ``vector_sum / n``."""
    return stats.select("cluster", F.transform("vector_sum", lambda s: s / F.col("n")).alias("center"))


def center_shift(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row ``shift``: summed squared movement of clusters that have a new center."""
    joined = old.alias("o").join(new.alias("n"), "cluster")
    return joined.agg(
        F.coalesce(F.sum(sq_distance(F.col("o.center"), F.col("n.center"))), F.lit(0.0)).alias("shift")
    )


def update_centers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Replace centers by cluster id; a cluster without a new center keeps its old one."""
    return (
        old.alias("o")
        .join(new.alias("n"), "cluster", "left")
        .select("cluster", F.coalesce(F.col("n.center"), F.col("o.center")).alias("center"))
    )


# ------------------------------------------------------------------------- fit


@dataclass
class KMeansFit:
    """Result of a fit: every snapshot of the centers and every shift."""

    tol: float
    max_iter: int
    history: list[list[list[float]]]
    shifts: list[float] = field(default_factory=list)

    @property
    def k(self) -> int:
        return len(self.history[0])

    @property
    def n_iter(self) -> int:
        return len(self.history) - 1

    @property
    def centers(self) -> list[list[float]]:
        return self.history[-1]

    @property
    def final_shift(self) -> float:
        return self.shifts[-1]

    @property
    def converged(self) -> bool:
        return self.final_shift <= self.tol

    def centers_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(i, c) for i, c in enumerate(self.centers)], CENTERS_SCHEMA)

    def history_df(self, spark: SparkSession) -> DataFrame:
        rows = [(t, i, c) for t, snap in enumerate(self.history) for i, c in enumerate(snap)]
        return spark.createDataFrame(rows, HISTORY_SCHEMA)

    def summary_df(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            CENTERS_SCHEMA.fields
            + [
                T.StructField("n_iter", T.IntegerType(), False),
                T.StructField("final_shift", T.DoubleType(), False),
                T.StructField("converged", T.BooleanType(), False),
            ]
        )
        rows = [(i, c, self.n_iter, float(self.final_shift), bool(self.converged)) for i, c in enumerate(self.centers)]
        return spark.createDataFrame(rows, schema)


def lloyd_pass(points: DataFrame, centers: Sequence[Sequence[float]], features_col: str = "features",
               where: Column | None = None) -> dict[int, tuple[int, list[float]]]:
    """One assignment + aggregation job: ``{cluster: (n, vector_sum)}`` for non-empty clusters."""
    d = len(centers[0])
    src = points if where is None else points.where(where)
    x = F.col(features_col)
    tagged = src.select(nearest_center(features_col, centers).cluster.alias("cluster"), x.alias("x"))
    agg = tagged.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(d)]
    )
    return {r["cluster"]: (r["n"], [r[f"s{i}"] for i in range(d)]) for r in agg.collect()}


def step(centers: list[list[float]], stats: dict[int, tuple[int, list[float]]]) -> tuple[list[list[float]], float]:
    """New centers and shift from one pass's statistics."""
    new, shift = [], 0.0
    for i, c in enumerate(centers):
        if i in stats:
            n, s = stats[i]
            m = [v / n for v in s]
            diff = 0.0
            for a, b in zip(c, m, strict=True):
                diff += (a - b) * (a - b)
            shift += diff
            new.append(m)
        else:
            new.append(list(c))
    return new, shift


def check_centers(centers: Sequence[Sequence[float]], dim: int | None = None) -> list[list[float]]:
    """Validate starting centers: same length, finite values."""
    out = [[float(v) for v in c] for c in centers]
    if not out:
        raise ValueError("no starting centers")
    d = len(out[0]) if dim is None else dim
    for c in out:
        if len(c) != d:
            raise ValueError("starting centers differ in length from the points")
        if any(v != v or v in (float("inf"), float("-inf")) for v in c):
            raise ValueError("starting centers must be finite")
    return out


def fit(
    points: DataFrame,
    k: int = 3,
    tol: float = 0.01,
    seed: int = 1,
    max_iter: int = 100,
    init: Sequence[Sequence[float]] | None = None,
    id_col: str | None = "reading_id",
    features_col: str = "features",
    staged: bool = False,
) -> KMeansFit:
    """Run Lloyd's k-means and keep every snapshot.

    ``points`` must hold validated vectors (see ``operators.points``).  Unless
    ``staged`` says the input is already a written table, the needed columns are
    staged to the shared folder first so that iterations re-read them instead of
    recomputing the input plan; during the loop the features are also kept in
    executor memory, as plain columns unless the vectors are wide.
    """
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    src = points if staged else stage(points.select(*([id_col] if id_col else []), features_col), "points")
    if init is None:
        centers = collect_seeds(src, k, seed, id_col, features_col)
    else:
        centers = check_centers(init)
    history = [centers]
    shifts: list[float] = []
    dim, data = len(centers[0]), src.select(features_col)
    plain = len(centers) * dim <= UNROLL_LIMIT
    with cached(split_features(data, dim, features_col) if plain else data) as data:
        if plain:
            data = join_features(data, [features_col], dim, features_col)
        while True:
            stats = lloyd_pass(data, centers, features_col)
            centers, shift = step(centers, stats)
            history.append(centers)
            shifts.append(shift)
            if shift <= tol or len(shifts) >= max_iter:
                break
    return KMeansFit(tol=tol, max_iter=max_iter, history=history, shifts=shifts)


def final_assignment_stats(assigned: DataFrame, k: int) -> DataFrame:
    """``cluster, n_points, cost`` for every cluster 0..k-1, zero where empty.

    The k-row frame of cluster ids is built locally and the per-cluster
    aggregate has at most k rows, so the join is between two tiny tables.
    """
    spark = assigned.sparkSession
    ids = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    agg = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_points"), F.sum("sq_dist").alias("cost"))
    return ids.join(F.broadcast(agg), "cluster", "left").select(
        "cluster",
        F.coalesce(F.col("n_points"), F.lit(0)).cast("bigint").alias("n_points"),
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
    )


# ------------------------------------------------------ several fits at once


@dataclass
class ModelSpec:
    """One fit in a batch of fits over the same points.

    ``dims`` picks feature positions (all when None); ``where`` is a SQL
    predicate restricting the rows the model sees.
    """

    init: list[list[float]]
    tol: float = 0.01
    max_iter: int = 100
    dims: list[int] | None = None
    where: str | None = None


def multi_assign(points: DataFrame, specs: dict, centers: dict, features_col: str = "features",
                 keep: Sequence[str] = ()) -> DataFrame:
    """``model, <keep>, cluster, sq_dist`` for every (model, point) the model sees.

    ``model`` is the model's position in ``specs``.  Models that see the same rows and
    positions share one scan of ``points``.
    """
    alike: dict = {}
    for j, (key, spec) in enumerate(specs.items()):
        alike.setdefault((spec.where, None if spec.dims is None else tuple(spec.dims)), {})[j] = centers[key]
    found = []
    for (where, dims), models in alike.items():
        x = F.col(features_col)
        x = x if dims is None else F.array(*[x[i] for i in dims])
        seen = points if where is None else points.where(F.expr(where))
        found.append(assign_each(seen.select(*keep, x.alias("_x")), models, "model", keep, "_x"))
    return reduce(DataFrame.union, found)


def final_costs(points: DataFrame, specs: dict, centers: dict, features_col: str = "features") -> dict:
    """``{key: {cluster: (n, cost)}}`` of every model's non-empty clusters, all from one pass."""
    stats = _arrow_stats(points, specs, centers, features_col, costs=True)
    return {key: {i: (n, cost) for i, (n, (cost,)) in own.items()} for key, own in stats.items()}


def _arrow_stats(points: DataFrame, specs: dict, centers: dict, features_col: str, costs: bool = False) -> dict:
    """Per (model, cluster) count and vector sum, computed with NumPy over Arrow batches.

    Each task assigns its rows for every model and emits only its partial sums
    (one row per model and cluster), which one small aggregate then combines.
    One generated expression for several models would outgrow a method's size limit.
    With ``costs``, the summed squared distance takes the place of the vector sum.
    """
    import numpy as np
    import pandas as pd

    keys = list(specs)
    width = max(
        (len(centers[k][0]) if specs[k].dims is None else max(specs[k].dims) + 1) for k in keys
    )
    dmax = 1 if costs else max(len(centers[k][0]) for k in keys)
    x = F.col(features_col)
    cols = [x[i].alias(f"_x{i}") for i in range(width)]
    masked = {j: F.expr(specs[k].where).alias(f"_w{j}") for j, k in enumerate(keys) if specs[k].where}
    plan = [
        (j, list(range(width)) if specs[k].dims is None else list(specs[k].dims), np.asarray(centers[k], dtype=float))
        for j, k in enumerate(keys)
    ]
    restricted = set(masked)
    schema = "model int, cluster int, n bigint, " + ", ".join(f"s{i} double" for i in range(dmax))

    def partial(batches):
        acc = {j: (np.zeros(len(c), dtype=np.int64), np.zeros((len(c), dmax))) for j, _, c in plan}
        for pdf in batches:
            xs = np.array([pdf[f"_x{i}"].to_numpy(dtype=np.float64) for i in range(width)])
            for j, dims, c in plan:
                sub = xs[dims].T
                if j in restricted:
                    sub = sub[pdf[f"_w{j}"].to_numpy(dtype=bool)]
                if not len(sub):
                    continue
                lab = nearest_rows(sub, c)
                counts, sums = acc[j]
                counts += np.bincount(lab, minlength=len(c))
                if costs:
                    sums[:, 0] += np.bincount(lab, weights=((sub - c[lab]) ** 2).sum(1), minlength=len(c))
                    continue
                for t in range(len(dims)):
                    sums[:, t] += np.bincount(lab, weights=sub[:, t], minlength=len(c))
        rows = []
        for j, _, c in plan:
            counts, sums = acc[j]
            for i in range(len(c)):
                if counts[i]:
                    rows.append((j, i, int(counts[i]), *sums[i].tolist()))
        yield pd.DataFrame(rows, columns=["model", "cluster", "n", *[f"s{i}" for i in range(dmax)]])

    parts = points.select(*cols, *masked.values()).mapInPandas(partial, schema)
    agg = parts.groupBy("model", "cluster").agg(
        F.sum("n").alias("n"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(dmax)]
    )
    stats: dict = {k: {} for k in keys}
    for r in agg.collect():
        k = keys[r["model"]]
        d = 1 if costs else len(centers[k][0])
        stats[k][r["cluster"]] = (r["n"], [r[f"s{i}"] for i in range(d)])
    return stats


def fit_many(points: DataFrame, specs: dict, features_col: str = "features") -> dict:
    """Run several independent Lloyd fits, advancing all active ones in one pass per iteration.

    Returns ``{key: KMeansFit}``; each model stops by its own rule.
    """
    keys = list(specs)
    for key in keys:
        specs[key].init = check_centers(specs[key].init)
    history = {key: [specs[key].init] for key in keys}
    shifts: dict = {key: [] for key in keys}
    active = list(keys)
    with cached(points) as data:
        while active:
            sub = {key: specs[key] for key in active}
            cur = {key: history[key][-1] for key in active}
            stats = _arrow_stats(data, sub, cur, features_col)
            still = []
            for key in active:
                new, shift = step(cur[key], stats[key])
                history[key].append(new)
                shifts[key].append(shift)
                if not (shift <= specs[key].tol or len(shifts[key]) >= specs[key].max_iter):
                    still.append(key)
            active = still
    return {
        key: KMeansFit(tol=specs[key].tol, max_iter=specs[key].max_iter, history=history[key], shifts=shifts[key])
        for key in keys
    }


# ------------------------------------------------------------- resumable fit


def _history_rows(spark: SparkSession, t: int, centers: list[list[float]]) -> DataFrame:
    return spark.createDataFrame([(t, i, c) for i, c in enumerate(centers)], HISTORY_SCHEMA)


def _complete_snapshots(spark: SparkSession, path: str, k: int) -> dict[int, list[list[float]]]:
    """Snapshots written in full: a success marker and exactly clusters 0..k-1."""
    from clusterframe.sources.resumable import is_complete, path_exists, read_iterations

    if not path_exists(spark, path):
        return {}
    rows = read_iterations(spark, path).collect()
    snaps: dict[int, dict[int, list[float]]] = {}
    for r in rows:
        snaps.setdefault(r["iteration"], {})[r["cluster"]] = list(r["center"])
    out = {}
    for t in sorted(snaps):
        if sorted(snaps[t]) == list(range(k)) and is_complete(spark, path, t):
            out[t] = [snaps[t][i] for i in range(k)]
        else:
            break
    return out


def fit_resumable(points: DataFrame, history_path: str, k: int = 3, tol: float = 0.01, seed: int = 1,
                  max_iter: int = 100, init: Sequence[Sequence[float]] | None = None,
                  id_col: str | None = "reading_id", features_col: str = "features") -> KMeansFit:
    """A fit that writes each snapshot as it goes and, when restarted, resumes.

    The last complete snapshot j in ``history_path`` is the starting point; a
    partly written snapshot j+1 is overwritten.  The shifts of completed
    iterations are recomputed from consecutive snapshots, so the result equals
    an uninterrupted fit.
    """
    from clusterframe.sources.resumable import write_iteration

    spark = points.sparkSession
    done = _complete_snapshots(spark, history_path, k)
    history = [done[t] for t in sorted(done)]
    if not history:
        seeds = check_centers(init) if init is not None else collect_seeds(points, k, seed, id_col, features_col)
        write_iteration(_history_rows(spark, 0, seeds), history_path, 0)
        history = [seeds]
    shifts = []
    for t in range(1, len(history)):
        shifts.append(sum((a - b) * (a - b) for old, new in zip(history[t - 1], history[t], strict=True)
                          for a, b in zip(old, new, strict=True)))
    while not shifts or not (shifts[-1] <= tol or len(shifts) >= max_iter):
        stats = lloyd_pass(points, history[-1], features_col)
        centers, shift = step(history[-1], stats)
        write_iteration(_history_rows(spark, len(history), centers), history_path, len(history))
        history.append(centers)
        shifts.append(shift)
    return KMeansFit(tol=tol, max_iter=max_iter, history=history, shifts=shifts)
