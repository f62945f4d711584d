"""Jobs without reference SQL, checked against brute force, single fits or held-out accuracy."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterframe.operators import kmeans as km
from clusterframe.operators.points import MEASUREMENTS
from clusterframe.plans import evaluation, predict
from clusterframe.plans.common import survey_points


@pytest.fixture(scope="module")
def mid(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _features(spark, base):
    return np.array([r["features"] for r in survey_points(spark, base, keep=()).collect()])


def test_quantiles_within_rank_error(spark, small):
    x = _features(spark, small)
    n = len(x)
    for r in evaluation.approx_feature_quantiles(spark, small).collect():
        col = np.sort(x[:, MEASUREMENTS.index(r["feature"])])
        target = math.ceil(r["q"] * n)
        ranks = np.nonzero(col == r["value"])[0] + 1
        assert ranks.size and np.min(np.abs(ranks - target)) <= 0.001 * n + 1


def test_distinct_vectors_within_five_percent(spark, small):
    x = _features(spark, small)
    exact = len({tuple(v) for v in x})
    r = evaluation.approx_distinct_vectors(spark, small).collect()[0]
    assert r["n_points"] == len(x)
    assert abs(r["approx_distinct"] - exact) <= 0.05 * exact


def test_sampled_silhouette_close_to_exact(spark, small):
    exact = evaluation.silhouette_score(spark, small).collect()[0]
    approx = evaluation.approx_silhouette(spark, small).collect()[0]
    assert exact["n_points"] == approx["n_points"]
    assert abs(exact["mean_silhouette"] - approx["mean_silhouette"]) <= 0.02


def test_exact_silhouette_brute_force(spark, small):
    pts = survey_points(spark, small, keep=())
    fit = km.fit(pts, 3, 0.01, 1, 100, staged=True)
    from clusterframe.operators.replay import assign_final

    rows = assign_final(pts, fit.centers).select("features", "cluster").collect()
    x = np.array([r["features"] for r in rows])
    c = np.array([r["cluster"] for r in rows])
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = np.zeros(len(x))
    for i in range(len(x)):
        own = c == c[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, c == o].mean() for o in set(c.tolist()) if o != c[i])
        s[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    got = evaluation.silhouette_score(spark, small).collect()[0]["mean_silhouette"]
    assert abs(got - s.mean()) < 1e-9


def test_medians_within_rank_error(spark, small):
    pts = survey_points(spark, small, keep=())
    fit = km.fit(pts, 3, 0.01, 1, 100, staged=True)
    from clusterframe.operators.replay import assign_final

    rows = assign_final(pts, fit.centers).select("features", "cluster").collect()
    for r in evaluation.approx_cluster_medians(spark, small).collect():
        col = np.sort([p["features"][MEASUREMENTS.index(r["feature"])] for p in rows if p["cluster"] == r["cluster"]])
        assert len(col) == r["n_points"]
        ranks = np.nonzero(col == r["median"])[0] + 1
        assert np.min(np.abs(ranks - math.ceil(0.5 * len(col)))) <= 0.01 * len(col) + 1


@pytest.mark.parametrize("job", [predict.species_classifier, predict.embedding_species_predictor])
def test_classifiers_held_out_accuracy(spark, mid, job):
    df = job(spark, mid)
    r = df.where(F.col("actual").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("acc")
    ).collect()[0]
    assert r["n"] > 0
    assert r["acc"] >= 0.9
