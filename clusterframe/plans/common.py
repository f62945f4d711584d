"""Inputs shared by the survey jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clusterframe.operators.kmeans import KMeansFit, fit
from clusterframe.operators.labels import class_list
from clusterframe.operators.points import MEASUREMENTS, join_features, readings_points, split_features
from clusterframe.session import stage
from clusterframe.sources.tables import read_table

# The survey's standard run: three clusters, threshold 0.01 on the summed
# squared movement of the centers, seed 1, at most 100 iterations.
K, TOL, SEED, MAX_ITER = 3, 0.01, 1, 100


def raw_readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "plant_readings")


def survey_points(spark: SparkSession, base: str, keep=("species",)) -> DataFrame:
    """Staged points of the survey: ``reading_id, features`` plus ``keep``."""
    points = readings_points(raw_readings(spark, base), keep=keep)
    split = stage(split_features(points, len(MEASUREMENTS)), "points")
    return join_features(split, points.columns, len(MEASUREMENTS))


def classes(spark: SparkSession, base: str, scheme: str) -> list[str | None]:
    return class_list(read_table(spark, base, "species_classes"), scheme)


@dataclass
class SurveyRun:
    points: DataFrame
    fit: KMeansFit


def standard_run(spark: SparkSession, base: str, keep=("species",)) -> SurveyRun:
    """The standard fit on the survey points, with the staged points kept for reuse."""
    pts = survey_points(spark, base, keep)
    return SurveyRun(pts, fit(pts, K, TOL, SEED, MAX_ITER, staged=True))
