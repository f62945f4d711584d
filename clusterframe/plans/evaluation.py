"""Jobs that assess the standard run's final clusters.

Points belong to their nearest final center (ties to the lowest cluster).
Class names come from the species_classes table; a species matches a class
after cleaning (NFC, trimmed, white space collapsed) and ignoring case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterframe.operators import evaluate as ev
from clusterframe.operators.labels import class_of, with_label_key
from clusterframe.operators.points import MEASUREMENTS
from clusterframe.operators.replay import assign_final
from clusterframe.operators.silhouette import exact_silhouette, sampled_silhouette
from clusterframe.plans.common import classes, standard_run, survey_points
from clusterframe.sources.tables import read_table


def _final(spark: SparkSession, base: str, keep=("species",)):
    run = standard_run(spark, base, keep=keep)
    return run, assign_final(run.points, run.fit.centers)


def _classified(spark: SparkSession, base: str, scheme: str = "field4"):
    names = classes(spark, base, scheme)
    run, assigned = _final(spark, base)
    keyed = with_label_key(assigned)
    return names, run, keyed.withColumn("class_name", class_of(F.col("species_key"), names))


def confusion_table(spark: SparkSession, base: str) -> DataFrame:
    """Points per (final cluster, known class); unlabelled points under a null class."""
    _, _, rows = _classified(spark, base)
    return ev.confusion(rows)


def majority_label_naming(spark: SparkSession, base: str) -> DataFrame:
    """Each cluster named after its most frequent known class."""
    names, _, rows = _classified(spark, base)
    return ev.majority_naming(ev.confusion(rows), names)


def best_label_permutation(spark: SparkSession, base: str) -> DataFrame:
    """The one-to-one cluster naming by the three field classes with the most correct points."""
    names, run, rows = _classified(spark, base, "field3")
    return ev.best_permutation(ev.confusion(rows), [n for n in names if n is not None], run.fit.k)


def adjusted_rand_index(spark: SparkSession, base: str) -> DataFrame:
    """Adjusted Rand index of final clusters against known classes (labelled points only)."""
    _, _, rows = _classified(spark, base)
    return ev.adjusted_rand_index(ev.confusion(rows))


def silhouette_score(spark: SparkSession, base: str) -> DataFrame:
    """Exact mean silhouette over all points."""
    run, assigned = _final(spark, base, keep=())
    return exact_silhouette(assigned, run.fit.k, len(MEASUREMENTS))


def approx_silhouette(spark: SparkSession, base: str, sample_size: int = 4000) -> DataFrame:
    """Mean silhouette estimated from a fixed-size sample of points."""
    run, assigned = _final(spark, base, keep=())
    return sampled_silhouette(assigned, run.fit.k, len(MEASUREMENTS), sample_size)


def center_separation(spark: SparkSession, base: str) -> DataFrame:
    """Squared distance between every pair of final centers."""
    run = standard_run(spark, base, keep=())
    return ev.center_pairs(spark, run.fit.centers)


def cluster_tightness(spark: SparkSession, base: str) -> DataFrame:
    """Size and spread of each final cluster."""
    return ev.tightness(_final(spark, base, keep=())[1])


def cluster_feature_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Range and mean of every feature in each final cluster."""
    return ev.feature_ranges(_final(spark, base, keep=())[1], MEASUREMENTS)


def farthest_points_per_cluster(spark: SparkSession, base: str, m: int = 10) -> DataFrame:
    """The m points farthest from their final center in each cluster."""
    return ev.farthest(_final(spark, base, keep=())[1], m)


def approx_cluster_medians(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median of each feature in each final cluster."""
    return ev.medians(_final(spark, base, keep=())[1], MEASUREMENTS)


def approx_feature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of every feature over all points."""
    return ev.quantiles(survey_points(spark, base, keep=()), MEASUREMENTS)


def approx_distinct_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Point count and estimated number of distinct feature vectors."""
    return ev.distinct_vectors(survey_points(spark, base, keep=()))


def site_cluster_mix(spark: SparkSession, base: str) -> DataFrame:
    """Final clusters spread over survey regions, with each region's shares.

    Points are counted per (site, cluster) before the site registry is joined,
    so the join sees one row per site and cluster, not one per point.
    """
    _, assigned = _final(spark, base, keep=("site_id",))
    per_site = assigned.groupBy("site_id", "cluster").agg(F.count(F.lit(1)).alias("n"))
    sites = read_table(spark, base, "site_registry").select("site_id", "region").dropDuplicates(["site_id"])
    per_region = (
        per_site.join(sites, "site_id", "left").groupBy("region", "cluster").agg(F.sum("n").alias("n_points"))
    )
    total = F.sum("n_points").over(Window.partitionBy("region"))
    return per_region.withColumn("share", F.col("n_points") / total)
