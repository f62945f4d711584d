"""Species prediction from measurements and leaf scans.

Training rows are those observed (or captured) before 2025-09-01 UTC, test
rows those on or after; rows without a time are in neither.  A species counts
as a label when, cleaned and ignoring case, it names a class of scheme
'field4'.  Models learn from labelled training rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.functions.vectors import valid_vector
from clusterframe.operators import kmeans as km
from clusterframe.operators.evaluate import confusion, majority_naming
from clusterframe.operators.labels import class_of, with_label_key
from clusterframe.operators.points import MEASUREMENTS
from clusterframe.operators.replay import assign_final
from clusterframe.plans.common import SEED, TOL, MAX_ITER, classes, survey_points
from clusterframe.session import stage
from clusterframe.sources.tables import read_table
from clusterframe.streaming.feed import earliest_arrivals, parsed_events

# Start of the test period, 2025-09-01 00:00 UTC, in microseconds since the epoch.
SPLIT_MICROS = 1_756_684_800_000_000


def _split(ts: Column) -> Column:
    """'train', 'test' or null by the time column."""
    return F.when(F.unix_micros(ts) < F.lit(SPLIT_MICROS), F.lit("train")).when(
        F.unix_micros(ts) >= F.lit(SPLIT_MICROS), F.lit("test")
    )


def labelled_points(spark: SparkSession, base: str):
    names = classes(spark, base, "field4")
    pts = survey_points(spark, base, keep=("species", "observed_at"))
    keyed = with_label_key(pts).withColumn("actual", class_of(F.col("species_key"), names))
    return names, stage(keyed.select("reading_id", "features", "actual", _split(F.col("observed_at")).alias("part")),
                        "labelled")


def class_centers(train: DataFrame, names, dim: int, stat: str = "mean") -> tuple[list[str], list[list[float]]]:
    """Per-class center of the labelled training rows, in class-list order.

    ``stat`` is 'mean' or 'median' (an approximate median, robust to gross
    outliers such as values keyed in the wrong unit).  One aggregate row per
    class reaches the Spark driver.
    """
    x = F.col("features")
    if stat == "mean":
        aggs = [F.avg(x[i]).alias(f"c{i}") for i in range(dim)]
    else:
        aggs = [F.percentile_approx(x[i], 0.5, 10000).alias(f"c{i}") for i in range(dim)]
    rows = {r["actual"]: [r[f"c{i}"] for i in range(dim)] for r in
            train.where(F.col("actual").isNotNull()).groupBy("actual").agg(*aggs).collect()}
    order = [n for n in names if n is not None and n in rows]
    return order, [rows[n] for n in order]


def _predict_nearest(test: DataFrame, labels: list[str], centers: list[list[float]], id_col: str) -> DataFrame:
    named = F.get(F.array(*[F.lit(n) for n in labels]), F.col("cluster"))
    return assign_final(test, centers).select(id_col, named.alias("predicted"), "actual")


def nearest_centroid_species(spark: SparkSession, base: str) -> DataFrame:
    """Predict the species of test readings by the nearest training class mean."""
    names, pts = labelled_points(spark, base)
    labels, centers = class_centers(pts.where(F.col("part") == "train"), names, len(MEASUREMENTS))
    return _predict_nearest(pts.where(F.col("part") == "test"), labels, centers, "reading_id")


def species_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Predict test species by the nearest per-class median of the training readings."""
    names, pts = labelled_points(spark, base)
    labels, centers = class_centers(pts.where(F.col("part") == "train"), names, len(MEASUREMENTS), "median")
    return _predict_nearest(pts.where(F.col("part") == "test"), labels, centers, "reading_id")


def cluster_species_predictor(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """k-means on training readings, clusters named by majority class, applied to test readings."""
    names, pts = labelled_points(spark, base)
    train = pts.where(F.col("part") == "train")
    f = km.fit(train, k, TOL, SEED, MAX_ITER, staged=True)
    naming = majority_naming(confusion(assign_final(train, f.centers).withColumnRenamed("actual", "class_name")), names)
    named = {r["cluster"]: r["class_name"] for r in naming.collect()}
    lookup = F.get(F.array(*[F.lit(named.get(i)).cast("string") for i in range(k)]), F.col("cluster"))
    test = assign_final(pts.where(F.col("part") == "test"), f.centers)
    return test.select("reading_id", "cluster", lookup.alias("predicted"), "actual")


def embedding_species_predictor(spark: SparkSession, base: str) -> DataFrame:
    """Predict the species of test leaf scans by the nearest training class mean embedding."""
    names = classes(spark, base, "field4")
    raw = read_table(spark, base, "leaf_embeddings").where(F.col("model_tag") == F.lit("leafnet-v1"))
    vec = F.col("embedding").cast("array<double>")
    rows = raw.where(valid_vector(vec, 32)).select(
        "scan_id", vec.alias("features"), "species", _split(F.col("captured_at")).alias("part")
    )
    keyed = with_label_key(rows).withColumn("actual", class_of(F.col("species_key"), names))
    pts = stage(keyed.select("scan_id", "features", "actual", "part"), "leaflabelled")
    labels, centers = class_centers(pts.where(F.col("part") == "train"), names, 32)
    return _predict_nearest(pts.where(F.col("part") == "test"), labels, centers, "scan_id")


def score_new_readings(spark: SparkSession, base: str) -> DataFrame:
    """Assign each valid feed event (once per event_id) to the standard model's nearest center."""
    from clusterframe.plans.common import standard_run

    model = standard_run(spark, base, keep=()).fit.centers
    events = parsed_events(earliest_arrivals(read_table(spark, base, "reading_stream")))
    valid = events.where(F.col("valid"))
    return assign_final(valid, model).select("event_id", "cluster", "sq_dist")
