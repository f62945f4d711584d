"""Hand-computed k-means cases: distance, ties, empty clusters, stopping rule, replay and labels."""

import pytest
from pyspark.sql import functions as F

from clusterframe.operators import kmeans as km
from clusterframe.operators.labels import check_labels, name_clusters
from clusterframe.operators.plotdata import pair_points
from clusterframe.operators.points import assemble
from clusterframe.operators.replay import assign_final, replay


def pts(spark, values, labels=None):
    rows = []
    for i, v in enumerate(values):
        vec = [float(x) for x in (v if isinstance(v, (list, tuple)) else [v])]
        rows.append((i, vec, None if labels is None else labels[i]))
    return spark.createDataFrame(rows, "reading_id bigint, features array<double>, species string")


def one_d(history):
    return [[c[0] for c in snap] for snap in history]


CASES = [
    # name, points, init, tol, centers after each iteration, shifts
    ("line", [0, 2, 4, 10, 16], [[0], [4]], 0.01, [[1, 10], [2, 13], [2, 13]], [37, 10, 0]),
    ("early_stop", [0, 2, 4, 10, 16], [[0], [4]], 37, [[1, 10]], [37]),
    ("empty_cluster", [0, 2], [[0], [100]], 0.01, [[1, 100], [1, 100]], [1, 0]),
    ("equal_seeds", [0, 0, 6, 6], [[0], [0]], 0.01, [[3, 0], [6, 0], [6, 0]], [9, 9, 0]),
    ("singleton", [0, 2, 10], [[0], [10]], 0.01, [[1, 10], [1, 10]], [1, 0]),
    ("at_tolerance", [0, 1], [[0]], 0.25, [[0.5]], [0.25]),
    ("sum_not_max", [0, 1, 10, 11], [[0], [10]], 0.3, [[0.5, 10.5], [0.5, 10.5]], [0.5, 0]),
]


@pytest.mark.parametrize("name,values,init,tol,after,shifts", CASES, ids=[c[0] for c in CASES])
def test_training_cases(spark, name, values, init, tol, after, shifts):
    f = km.fit(pts(spark, values), k=len(init), tol=tol, init=init)
    assert one_d(f.history[1:]) == after
    assert f.shifts == pytest.approx(shifts)
    assert f.n_iter == len(after)
    assert len(f.history) == f.n_iter + 1


def test_blobs(spark):
    f = km.fit(pts(spark, [(0, 0), (0, 2), (10, 0), (10, 2)]), k=2, tol=0.01, init=[[0, 0], [10, 0]])
    assert f.history[1:] == [[[0, 1], [10, 1]], [[0, 1], [10, 1]]]
    assert f.shifts == [2, 0]


def test_capped(spark):
    f = km.fit(pts(spark, [0, 2, 4, 10, 16]), k=2, tol=0.01, init=[[0], [4]], max_iter=1)
    assert one_d(f.history) == [[0, 4], [1, 10]]
    assert not f.converged
    summary = f.summary_df(spark).collect()
    assert {r["converged"] for r in summary} == {False}
    assert {r["n_iter"] for r in summary} == {1}


def test_tie_goes_to_lowest_cluster(spark):
    row = assign_final(pts(spark, [1]), [[0.0], [2.0]]).collect()[0]
    assert (row["cluster"], row["sq_dist"]) == (0, 1.0)


def test_too_few_points_fail(spark):
    with pytest.raises(ValueError):
        km.fit(pts(spark, [0, 1]), k=3)
    with pytest.raises(Exception):
        km.sample_centers(pts(spark, [0, 1]), k=3).collect()


def test_no_id_draws_distinct_vectors(spark):
    df = pts(spark, [0, 0, 0, 6]).drop("reading_id")
    seeds = km.collect_seeds(df, 2, seed=1, id_col=None)
    assert sorted(s[0] for s in seeds) == [0.0, 6.0]


def test_seeds_ignore_partitioning(spark):
    df = pts(spark, list(range(50)))
    a = km.sample_centers(df.repartition(1), 3).collect()
    b = km.sample_centers(df.repartition(7), 3).collect()
    assert a == b


def test_ragged_vectors_rejected(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0])], "id bigint, v array<double>")
    with pytest.raises(Exception):
        assemble(df, "v", on_invalid="error").collect()
    dropped = assemble(spark.createDataFrame([(0, [1.0, 2.0]), (1, [float("nan"), 1.0]), (2, None)],
                                             "id bigint, v array<double>"), "v", on_invalid="drop")
    assert [r["id"] for r in dropped.collect()] == [0]


def test_replay_and_labels(spark):
    df = pts(spark, [0, 2, 4, 10, 16], labels=["a", "a", "a", "b", "b"])
    f = km.fit(df, k=2, tol=0.01, init=[[0], [4]])
    rows = replay(df, f.history, keep=("reading_id", "species"))
    clusters = {}
    for r in rows.collect():
        clusters.setdefault(r["iteration"], {})[r["reading_id"]] = r["cluster"]
    assert [clusters[0][i] for i in range(5)] == [0, 0, 1, 1, 1]
    for t in (1, 2, 3):
        assert [clusters[t][i] for i in range(5)] == [0, 0, 0, 1, 1]
    for classes, want in ((["a", "b"], [4, 5, 5, 5]), (["b", "a"], [1, 0, 0, 0]), (["a"], [2, 3, 3, 3])):
        checked = check_labels(name_clusters(rows, classes))
        got = {r["iteration"]: r["n"] for r in checked.groupBy("iteration").agg(
            F.count(F.when(F.col("correct"), 1)).alias("n")).collect()}
        assert [got[t] for t in range(4)] == want


def test_replay_cost_never_rises(spark):
    values = [0, 1, 2, 7, 8, 9, 20, 21, 40, 41, 42, 3]
    df = pts(spark, values)
    f = km.fit(df, k=3, tol=0.0, init=[[0], [1], [2]])
    rows = replay(df, f.history)
    costs = [r["c"] for r in rows.groupBy("iteration").agg(F.sum("sq_dist").alias("c")).orderBy("iteration").collect()]
    assert all(b <= a + 1e-12 for a, b in zip(costs, costs[1:]))
    assert rows.count() == len(values) * (f.n_iter + 1)


def test_panels(spark):
    df = pts(spark, [(1, 2, 3, 4)])
    rows = replay(df, [[[0, 0, 0, 0]]], keep=("reading_id", "features"))
    got = sorted((r["panel"], r["x"], r["y"]) for r in pair_points(rows, ["a", "b", "c", "d"]).collect())
    assert got == [(0, 1, 2), (1, 1, 3), (2, 1, 4), (3, 2, 3), (4, 3, 4)]


def test_table_operators_agree_with_fit(spark):
    df = pts(spark, [0, 2, 4, 10, 16])
    old = spark.createDataFrame([(0, [0.0]), (1, [4.0])], km.CENTERS_SCHEMA)
    new = km.centroids(km.cluster_stats(assign_final(df, [[0.0], [4.0]]), dim=1))
    assert km.center_shift(old, new).collect()[0]["shift"] == 37
    upd = km.update_centers(
        spark.createDataFrame([(0, [0.0]), (1, [4.0]), (2, [100.0])], km.CENTERS_SCHEMA), new
    ).orderBy("cluster").collect()
    assert [r["center"][0] for r in upd] == [1.0, 10.0, 100.0]


def test_many_fits_match_single_fits(spark):
    df = pts(spark, [0, 2, 4, 10, 16, 30, 31])
    specs = {k: km.ModelSpec(init=[[float(v)] for v in [0, 2, 4][:k]], tol=0.01) for k in (1, 2, 3)}
    many = km.fit_many(df, specs)
    for k in (1, 2, 3):
        one = km.fit(df, k=k, tol=0.01, init=[[float(v)] for v in [0, 2, 4][:k]])
        assert many[k].history == one.history


def test_replay_arithmetic_does_not_grow_with_the_snapshots(spark):
    df = pts(spark, [0, 2, 4, 10, 16])
    few, many = (replay(df, [[[float(t)], [t + 9.0]] for t in range(n)]) for n in (3, 30))
    few_plan, many_plan = (rows._jdf.queryExecution().optimizedPlan().toString() for rows in (few, many))
    assert few_plan.count("SQRT") == many_plan.count("SQRT") > 0
    assert many.where("iteration = 29").count() == 5


def test_models_of_different_sizes_share_a_scan(spark):
    df = pts(spark, [0, 2, 4, 10, 16])
    specs = {k: km.ModelSpec(init=[[float(v)] for v in [0, 4, 16][:k]]) for k in (1, 2, 3)}
    rows = km.multi_assign(df, specs, {k: s.init for k, s in specs.items()}, keep=("reading_id",)).collect()
    got = {(r["model"], r["reading_id"]): (r["cluster"], r["sq_dist"]) for r in rows}
    assert [got[0, i] for i in range(5)] == [(0, 0), (0, 4), (0, 16), (0, 100), (0, 256)]
    assert [got[1, i] for i in range(5)] == [(0, 0), (0, 4), (1, 0), (1, 36), (1, 144)]
    assert [got[2, i] for i in range(5)] == [(0, 0), (0, 4), (1, 0), (1, 36), (2, 0)]
    costs = km.final_costs(df, specs, {k: s.init for k, s in specs.items()})
    assert costs == {1: {0: (5, 376)}, 2: {0: (2, 4), 1: (3, 180)}, 3: {0: (2, 4), 1: (2, 36), 2: (1, 0)}}
