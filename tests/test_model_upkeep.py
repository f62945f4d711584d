"""Exact medians, drift of the feed, repaired measurements, model refresh, mixtures and label history against plain Python."""

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterframe.operators.medians import exact_medians
from clusterframe.operators.points import MEASUREMENTS
from clusterframe.plans import evaluation, quality, standard, upkeep
from clusterframe.plans.common import standard_run
from clusterframe.sources.tables import read_table


def test_exact_medians(spark):
    r = np.random.default_rng(1)
    groups = {
        "even": r.normal(size=200),
        "odd": np.exp(r.normal(size=151) * 40),
        "same": [3.0] * 9,
        "one": [-1e308],
        "far": [1e308, -1e308, 0.1, 0.2, 0.3, 0.1 + 0.2],
        None: r.integers(0, 5, 50).astype(float),
    }
    rows = [(g, float(x)) for g, values in groups.items() for x in values] + [("even", None), ("none", None)]
    table = spark.createDataFrame(rows, "g string, x double")
    for bins in (2, 1000):
        found = {row["g"]: (row["n"], row["median"]) for row in exact_medians(table, "g", "x", bins).collect()}
        assert found == {g: (len(v), pytest.approx(np.sort(v)[(len(v) - 1) // 2] / 2 + np.sort(v)[len(v) // 2] / 2)) for g, v in groups.items()}


def test_repaired_measurements(spark, tmp_path):
    # Measurements made up for the test: each is typed in its own way.
    typed = ["5.1", " 5,1 ", "5.1 CM", "51mm", "51", "5.10e0", "-5", "0", "NaN", "Infinity", "oops", None, "5,1,1", "20.4", "20.5", "20.5cm"]
    right = [5.1, 5.1, 5.1, 5.1, 5.1, 5.1, None, None, None, None, None, None, None, 20.4, 2.05, 20.5]
    repaired = [0, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 1]
    rows = [(i, t, "1", "1", None) for i, t in enumerate(typed)]
    table = spark.createDataFrame(rows + rows[:1], "reading_id bigint, sepal_length string, sepal_width string, petal_length string, petal_width string")
    table.write.parquet(f"{tmp_path}/plant_readings.parquet")
    found = sorted(upkeep.repair_measurements(spark, str(tmp_path)).collect())
    assert [r["sepal_length"] for r in found] == [None if x is None else pytest.approx(x) for x in right]
    assert [r["n_repaired"] for r in found] == repaired and {r["petal_width"] for r in found} == {None}


def test_repair_searches_every_text_once_for_its_unit(spark):
    schema = "reading_id bigint, " + ", ".join(f"{m} string" for m in MEASUREMENTS)
    raw = spark.createDataFrame([(1, "5,1 CM", "35 mm ", "1.4", None)], schema)
    typed = upkeep.in_centimetres(raw, MEASUREMENTS)
    found = typed.head()
    assert [found[f"{m}_cm"] for m in MEASUREMENTS] == [5.1, 3.5, 1.4, None]
    assert [found[f"{m}_bare"] for m in MEASUREMENTS] == [False, False, True, None]
    assert [found[f"{m}_plain"] for m in MEASUREMENTS] == [None, None, 1.4, None]
    assert typed._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") == len(MEASUREMENTS)


def test_refreshed_model_accounts_for_every_point(spark, small, tmp_path):
    rows = upkeep.refresh_survey_model(spark, small, out=f"{tmp_path}/refresh").collect()
    stored = spark.read.parquet(f"{tmp_path}/refresh/points")
    x = np.array([r["features"] for r in stored.collect()])
    after = ((x[:, None] - np.array([r["center_after"] for r in rows])) ** 2).sum(2).argmin(1)
    assert [r["n_after"] for r in rows] == np.bincount(after, minlength=3).tolist()
    assert sum(r["n_before"] for r in rows) == stored.where("not new").count()
    assert sum(r["n_new"] for r in rows) == stored.where("new").count() > 0
    assert spark.read.parquet(f"{tmp_path}/refresh/model").select("version").distinct().count() == 2


def test_mixture_against_a_plain_fit(spark, small, tmp_path):
    found = defaultdict(list)
    for row in upkeep.gaussian_mixture_fit(spark, small, f"{tmp_path}/shares").orderBy("iteration", "component").collect():
        found[row["iteration"]].append(row)
    run = standard_run(spark, small, keep=())
    x = np.array([r["features"] for r in run.points.collect()])
    shares = np.eye(3)[((x[:, None] - np.array(run.fit.centers)) ** 2).sum(2).argmin(1)]
    likelihoods = []
    for t in range(len(found)):
        weights = shares.mean(0)
        means = (shares.T @ x) / shares.sum(0)[:, None]
        parts = []
        for i, row in enumerate(found[t]):
            covariance = np.cov(x.T, aweights=shares[:, i], bias=True) + 1e-6 * np.eye(4)
            assert np.allclose(row["mean"], means[i]) and np.allclose(row["covariance"], covariance.ravel(), atol=1e-7)
            far = x - means[i]
            size = np.sqrt(np.linalg.det(2 * np.pi * covariance))
            parts.append(weights[i] * np.exp(-np.einsum("ni,ij,nj->n", far, np.linalg.inv(covariance), far) / 2) / size)
        total = np.sum(parts, 0)
        likelihoods.append(np.log(total).mean())
        assert found[t][0]["log_lik"] == pytest.approx(likelihoods[-1])
        shares = (np.array(parts) / total).T
    gains = np.diff(likelihoods)
    assert (gains > -1e-9).all() and gains[-1] <= 1e-4 and (gains[:-1] > 1e-4).all()
    saved = spark.read.parquet(f"{tmp_path}/shares")
    assert saved.count() == len(x) and saved.where("abs(aggregate(probabilities, 0D, (a, b) -> a + b) - 1) > 1e-9").count() == 0


def test_label_history_ends_with_todays_labels(spark, small):
    months = upkeep.label_agreement_history(spark, small).orderBy("month").collect()
    clean = lambda s: re.sub(r"\s+", " ", s or "").strip().lower()
    names = {r["cluster"]: r["class_name"] for r in evaluation.majority_label_naming(spark, small).collect()}
    known = {r["class_name"].lower(): r["class_name"] for r in read_table(spark, small, "species_classes").where("scheme = 'field4'").collect()}
    # With composed letters, so that plain comparison will do.
    label = lambda s: known.get(clean(unicodedata.normalize("NFC", s or "")))
    assigned = {r["reading_id"]: r["cluster"] for r in standard.replay_assignments(spark, small).where(
        F.col("iteration") == standard.fit_summary(spark, small).head()["n_iter"]).collect()}
    readings = {r["reading_id"]: r for r in quality.dedupe_readings(spark, small).select("reading_id", "species", F.unix_micros("loaded_at").alias("t")).collect()}
    updates = defaultdict(list)
    for r in read_table(spark, small, "label_updates").select("reading_id", "update_id", "action", "species", F.unix_micros("updated_at").alias("t")).collect():
        updates[r["reading_id"]].append((r["t"], r["update_id"], r["species"] if r["action"] == "set" else None))
    first = lambda year, month: int(dt.datetime(year, month, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    for row in months[:: max(1, len(months) // 6)] + months[-1:]:
        end = first(row["month"].year + row["month"].month // 12, row["month"].month % 12 + 1)
        counts = Counter()
        for i, cluster in assigned.items():
            if readings[i]["t"] < end:
                past = [u for u in updates[i] if u[0] < end]
                name = label(max(past, key=lambda u: u[:2])[2] if past else readings[i]["species"])
                counts.update(points=1, labelled=name is not None, correct=name is not None and name == names[cluster])
        assert (row["n_points"], row["n_labelled"], row["n_correct"]) == (counts["points"], counts["labelled"], counts["correct"])
    assert len(months) == (months[-1]["month"].year - months[0]["month"].year) * 12 + months[-1]["month"].month - months[0]["month"].month + 1
