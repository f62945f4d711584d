"""Payload rules, ties of distances, tables in folders and jobs that go on after a stop."""

import datetime as dt
import json

import numpy as np
import pytest

from clusterframe.functions.vectors import nearest_center, nearest_rows
from clusterframe.operators import evaluate, kmeans

CM = {"sepal_length": 51, "sepal_width": 3.5, "petal_length": 1.4, "petal_width": 0.2}


@pytest.mark.parametrize(
    ("x", "centers", "cluster"),
    [
        (200000.0, [0.0, 100000.0], 1),
        (0.00002, [0.0, 0.00002], 1),
        (0.5000000001, [0.0, 1.0], 1),
        (0.5, [0.0, 1.0], 0),
        ((0.1 + 0.2 + 0.7) / 2, [0.0, 0.7 + 0.2 + 0.1], 0),
        (1_700_000_170.0, [1_700_000_000.0, 1_700_000_200.0], 1),
        (1_000_000.06, [1_000_000.0, 1_000_000.1], 1),
    ],
)
def test_ties_at_any_magnitude(spark, x, centers, cluster):
    point = spark.createDataFrame([([x],)], "features array<double>")
    for unroll in (True, False):
        near = point.select(nearest_center("features", [[c] for c in centers], unroll).alias("n")).head()["n"]
        assert near["cluster"] == cluster and near["sq_dist"] == min((x - c) ** 2 for c in centers)
    assert nearest_rows(np.array([[x]]), np.array(centers)[:, None]).tolist() == [cluster]


def test_no_points_fail(spark):
    none = spark.createDataFrame([], "reading_id bigint, features array<double>")
    with pytest.raises(Exception, match="fewer than 3 points"):
        kmeans.sample_centers(none).collect()


def test_rand_index_of_one_and_of_billions(spark):
    schema = "cluster int, class_name string, n bigint"
    one = evaluate.adjusted_rand_index(spark.createDataFrame([(0, "a", 1)], schema)).head()
    assert (one["n_points"], one["ari"]) == (1, None)
    many = evaluate.adjusted_rand_index(spark.createDataFrame([(0, "a", 4 * 10**9), (1, "b", 4 * 10**9)], schema)).head()
    assert many["ari"] == pytest.approx(1)
