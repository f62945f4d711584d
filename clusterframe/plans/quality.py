"""Data-quality jobs over the raw survey readings and curator corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.functions.vectors import sq_distance_to
from clusterframe.operators import quality as q
from clusterframe.operators.labels import class_of, with_label_key
from clusterframe.operators.points import MEASUREMENTS, readings_points
from clusterframe.operators.replay import assign_final
from clusterframe.plans.common import classes, raw_readings, standard_run, survey_points
from clusterframe.plans.predict import class_centers
from clusterframe.session import scratch_path, stage
from clusterframe.sources.tables import read_table

REVIEW_SCHEMA = (
    "reading_id bigint, label string, suggested string, label_sq_dist double, suggested_sq_dist double, "
    "last_update_id bigint"
)


def dedupe_readings(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct reading_id, all columns as stored."""
    return raw_readings(spark, base).dropDuplicates(["reading_id"])


def quarantine_bad_readings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Status and reason of every raw row.

    ``out``, a new folder, gets the valid points and the quarantined rows, these
    with their measurements as typed.
    """
    raw = raw_readings(spark, base)
    statuses = q.quarantine(raw.select("reading_id", *MEASUREMENTS))
    out = out or scratch_path(spark, "quarantine")
    readings_points(raw).write.parquet(f"{out}/points")
    typed = raw.select("reading_id", *MEASUREMENTS).distinct()
    statuses.where("status = 'quarantined'").join(typed, "reading_id").write.parquet(f"{out}/quarantined")
    return statuses


def invalid_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows per (status, reason)."""
    return q.reason_counts(q.quarantine(raw_readings(spark, base).select("reading_id", *MEASUREMENTS)))


def feature_profile(spark: SparkSession, base: str) -> DataFrame:
    """Usable share and finite range of each raw measurement column."""
    return q.feature_profile(raw_readings(spark, base))


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Distinct readings per cleaned species label."""
    return q.class_balance(raw_readings(spark, base))


def duplicate_vector_groups(spark: SparkSession, base: str) -> DataFrame:
    """Feature vectors shared by several distinct readings."""
    return q.duplicate_vectors(survey_points(spark, base, keep=()))


def apply_label_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Stored labels with the latest curator correction per reading applied."""
    labels = raw_readings(spark, base).select("reading_id", "species").dropDuplicates(["reading_id"])
    return q.apply_label_updates(labels, read_table(spark, base, "label_updates"))


def fill_missing_measurements(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with at least one finite measurement, the others taken from its cluster's center.

    The standard model is trained on complete readings; a reading belongs to the
    center nearest to it by the measurements it has.
    """
    centers = standard_run(spark, base, keep=()).fit.centers
    return q.fill_from_centers(raw_readings(spark, base), centers)


def label_review_list(spark: SparkSession, base: str) -> DataFrame:
    """Readings that lie nearer to another species' mean than to that of their current label."""
    names = classes(spark, base, "field4")
    points = readings_points(raw_readings(spark, base), keep=())
    keyed = with_label_key(stage(points.join(apply_label_corrections(spark, base), "reading_id"), "corrected"))
    keyed = keyed.withColumn("actual", class_of(F.col("species_key"), names)).where(F.col("actual").isNotNull())
    labelled = stage(keyed.select("reading_id", "features", "actual", "last_update_id"), "labelled")
    labels, centers = class_centers(labelled, names, len(MEASUREMENTS))
    if not labels:
        return spark.createDataFrame([], REVIEW_SCHEMA)
    own = F.coalesce(*[F.when(F.col("actual") == n, sq_distance_to("features", c)) for n, c in zip(labels, centers)])
    suggested = F.get(F.array(*[F.lit(n) for n in labels]), F.col("cluster"))
    return assign_final(labelled, centers).where(suggested != F.col("actual")).select(
        "reading_id",
        F.col("actual").alias("label"),
        suggested.alias("suggested"),
        own.alias("label_sq_dist"),
        F.col("sq_dist").alias("suggested_sq_dist"),
        "last_update_id",
    )
