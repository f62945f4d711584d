"""Jobs around the survey's standard k-means run on the plant readings.

Each job reads the raw readings, validates them into points (one per distinct
reading with four finite measurements), and, where it needs a fit, runs the
standard fit: k=3, tol=0.01, seed 1, at most 100 iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.functions.vectors import sq_distance_to
from clusterframe.operators import kmeans as km
from clusterframe.operators.labels import class_of, correct_label, predicted_label, with_label_key
from clusterframe.operators.plotdata import binned_pairs, check_points as check_points_rows, pair_points as pair_rows
from clusterframe.operators.points import MEASUREMENTS, cast_features, drop_columns, preview
from clusterframe.operators.replay import assign_final, replay
from clusterframe.plans.common import K, SEED, classes, raw_readings, standard_run, survey_points
from clusterframe.session import scratch_path
from clusterframe.sources.snapshots import read_snapshots, write_snapshots

RAW_TEXT_COLUMNS = ["reading_id", *MEASUREMENTS, "species"]


# ------------------------------------------------------------ scans and typing


def preview_rows(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """First ``n`` raw readings by reading_id, measurements as stored text."""
    return preview(raw_readings(spark, base).select(*RAW_TEXT_COLUMNS), n, order_by=["reading_id"])


def drop_label(spark: SparkSession, base: str) -> DataFrame:
    """Raw readings without the species column, every row kept."""
    return drop_columns(raw_readings(spark, base), ["species"])


def cast_measurements(spark: SparkSession, base: str) -> DataFrame:
    """Every raw row with its four measurements as double; bad text becomes null."""
    return cast_features(raw_readings(spark, base).select("reading_id", *MEASUREMENTS))


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    """The points: one row per distinct valid reading with its feature vector."""
    return survey_points(spark, base).select("reading_id", "features", "species")


# ------------------------------------------------------- one Lloyd step, in parts


def _seeds(spark: SparkSession, base: str):
    pts = survey_points(spark, base, keep=())
    return pts, km.collect_seeds(pts, K, SEED)


def sample_centers(spark: SparkSession, base: str) -> DataFrame:
    """The k=3 seeds of seed 1: ``cluster, reading_id, center``."""
    return km.sample_centers(survey_points(spark, base, keep=()), K, SEED)


def squared_distance(spark: SparkSession, base: str) -> DataFrame:
    """Squared distance of every point to every seed, one row per (point, seed)."""
    pts, seeds = _seeds(spark, base)
    pairs = [
        F.struct(F.lit(i).alias("cluster"), sq_distance_to("features", c).alias("sq_dist"))
        for i, c in enumerate(seeds)
    ]
    return pts.select("reading_id", F.inline(F.array(*pairs))).select(
        "reading_id", F.col("cluster").cast("int"), "sq_dist"
    )


def nearest_seed(spark: SparkSession, base: str) -> DataFrame:
    """Each point tagged with its nearest seed (ties to the lowest cluster)."""
    pts, seeds = _seeds(spark, base)
    return assign_final(pts, seeds).select("reading_id", "cluster", "sq_dist")


def cluster_stats(spark: SparkSession, base: str) -> DataFrame:
    """Member count and vector sum of each cluster under the seeds."""
    pts, seeds = _seeds(spark, base)
    return km.cluster_stats(assign_final(pts, seeds), dim=len(MEASUREMENTS))


def cluster_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Mean center of each non-empty cluster under the seeds."""
    return km.centroids(cluster_stats(spark, base))


def center_shift(spark: SparkSession, base: str) -> DataFrame:
    """Summed squared movement from the seeds to the first centroids."""
    pts, seeds = _seeds(spark, base)
    old = spark.createDataFrame(list(enumerate(seeds)), km.CENTERS_SCHEMA)
    new = km.centroids(km.cluster_stats(assign_final(pts, seeds), dim=len(MEASUREMENTS)))
    return km.center_shift(old, new)


# ---------------------------------------------------------------- the fit


def kmeans_fit(spark: SparkSession, base: str) -> DataFrame:
    """Final centers with the size and cost of each cluster under them."""
    run = standard_run(spark, base, keep=())
    f = run.fit
    stats = km.final_assignment_stats(assign_final(run.points, f.centers), f.k)
    return f.centers_df(spark).join(stats, "cluster").select("cluster", "center", "n_points", "cost")


def center_history(spark: SparkSession, base: str) -> DataFrame:
    """Every center at every iteration, the seeds as iteration 0."""
    return standard_run(spark, base, keep=()).fit.history_df(spark)


def fit_summary(spark: SparkSession, base: str) -> DataFrame:
    """Final centers with the iteration count, last shift and convergence flag."""
    return standard_run(spark, base, keep=()).fit.summary_df(spark)


def train_readings_kmeans(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """End-to-end training: history and summary written to ``out``, a new folder, final sizes returned."""
    run = standard_run(spark, base, keep=())
    f = run.fit
    out = out or scratch_path(spark, "train")
    f.history_df(spark).write.parquet(f"{out}/history")
    f.summary_df(spark).write.parquet(f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary")
    stats = km.final_assignment_stats(assign_final(run.points, f.centers), f.k)
    return summary.join(stats, "cluster").select(
        "cluster", "center", "n_points", "n_iter", "final_shift", "converged"
    )


# ------------------------------------------------------------------- replay


def _replay_run(spark: SparkSession, base: str, keep=("reading_id",), point_cols=("species",)):
    run = standard_run(spark, base, keep=point_cols)
    return run, replay(run.points, run.fit.history, keep=keep)


def replay_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Every point under every snapshot: ``iteration, reading_id, cluster, sq_dist``."""
    return _replay_run(spark, base, point_cols=())[1]


def cost_by_iteration(spark: SparkSession, base: str) -> DataFrame:
    """Total squared distance, point count and non-empty clusters per snapshot."""
    rows = _replay_run(spark, base, point_cols=())[1]
    return rows.groupBy("iteration").agg(
        F.sum("sq_dist").alias("cost"),
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct("cluster").cast("int").alias("n_nonempty"),
    )


def cluster_sizes_by_iteration(spark: SparkSession, base: str) -> DataFrame:
    """Point count of each non-empty cluster at every snapshot."""
    rows = _replay_run(spark, base, point_cols=())[1]
    return rows.groupBy("iteration", "cluster").agg(F.count(F.lit(1)).alias("n_points"))


def _checked(spark: SparkSession, base: str, scheme: str = "field3", extra=()):
    names = classes(spark, base, scheme)
    run = standard_run(spark, base, keep=("species",))
    pts = with_label_key(run.points)
    rows = replay(pts, run.fit.history, keep=("reading_id", "species_key", *extra))
    pred = predicted_label(F.col("cluster"), names)
    return names, run.fit, rows.withColumn("predicted_label", pred).withColumn(
        "correct", correct_label(F.col("species_key"), F.col("predicted_label"))
    )


def name_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Replay rows with the class named for their cluster by position."""
    _, _, rows = _checked(spark, base)
    return rows.select("iteration", "reading_id", "cluster", "predicted_label")


def check_labels(spark: SparkSession, base: str) -> DataFrame:
    """Per row and iteration: does the cleaned species equal the named class?"""
    _, _, rows = _checked(spark, base)
    return rows.select("iteration", "reading_id", "predicted_label", "correct")


def label_matches_by_iteration(spark: SparkSession, base: str) -> DataFrame:
    """Per iteration: points, labelled points and points in the class named for their cluster."""
    names, _, rows = _checked(spark, base)
    labelled = class_of(F.col("species_key"), names).isNotNull()
    return rows.groupBy("iteration").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count(F.when(labelled, 1)).alias("n_labelled"),
        F.count(F.when(F.col("correct"), 1)).alias("n_correct"),
    ).withColumn("share_correct", F.col("n_correct") / F.col("n_points"))


def pair_points(spark: SparkSession, base: str) -> DataFrame:
    """Replayed points projected on the five standard feature pairs."""
    run, rows = _replay_run(spark, base, keep=("reading_id", "features"), point_cols=())
    return pair_rows(rows, MEASUREMENTS)


def check_points(spark: SparkSession, base: str) -> DataFrame:
    """Matched and mismatched rows on the first two features, per iteration."""
    _, _, rows = _checked(spark, base, extra=("features",))
    return check_points_rows(rows)


def binned_pair_plot(spark: SparkSession, base: str, width: float = 0.25) -> DataFrame:
    """Pair-panel plot data binned on a fixed grid: size independent of the point count."""
    run, rows = _replay_run(spark, base, keep=("reading_id", "features"), point_cols=())
    return binned_pairs(pair_rows(rows, MEASUREMENTS), width)


def replay_readings_snapshots(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replay with labels checked, per (iteration, cluster).

    Also writes the pair-plot rows and the label-check rows, one folder per
    iteration.  Replay is a map over the staged points, so each output re-derives
    it from one scan instead of caching n(T+1) rows.
    """
    _, fit, rows = _checked(spark, base, extra=("features",))
    out = out or scratch_path(spark, "replay")
    write_snapshots(pair_rows(rows, MEASUREMENTS), f"{out}/pair_points", iterations=range(fit.n_iter + 1))
    write_snapshots(check_points_rows(rows), f"{out}/check_points", iterations=range(fit.n_iter + 1))
    return rows.groupBy("iteration", "cluster").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count(F.when(F.col("correct"), 1)).alias("n_correct"),
        F.sum("sq_dist").alias("sum_sq_dist"),
    )


def snapshot_sink(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replay rows written one folder per iteration, then read back."""
    run, rows = _replay_run(spark, base, point_cols=())
    out = out or scratch_path(spark, "snapshots")
    write_snapshots(rows, out, iterations=range(run.fit.n_iter + 1))
    return read_snapshots(spark, out).select("iteration", "reading_id", "cluster", "sq_dist")


def fit_history_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The standard fit kept as two tables partitioned by iteration, read back as one.

    ``out`` gets the history of the centers and, under the last iteration, the
    summary; a later run there replaces both.
    """
    out = out or scratch_path(spark, "fit-history")
    fit = standard_run(spark, base, keep=()).fit
    write_snapshots(fit.history_df(spark), f"{out}/history")
    write_snapshots(fit.summary_df(spark).withColumn("iteration", F.col("n_iter")), f"{out}/summary")
    summary = read_snapshots(spark, f"{out}/summary").select("n_iter", "final_shift", "converged").distinct()
    history = read_snapshots(spark, f"{out}/history").select("iteration", "cluster", "center")
    return history.join(F.broadcast(summary), F.lit(True))
