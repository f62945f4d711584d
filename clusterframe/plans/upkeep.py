"""Jobs that keep the survey's model and measurements fit for use over the years."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.functions.numbers import NOT_PLAIN, is_finite, parse_decimal
from clusterframe.operators import kmeans as km
from clusterframe.operators.evaluate import confusion, majority_naming
from clusterframe.operators.labels import class_of, with_label_key
from clusterframe.operators.medians import exact_medians
from clusterframe.operators.mixture import fit_mixture, mixture_memberships
from clusterframe.operators.points import MEASUREMENTS, readings_points
from clusterframe.operators.replay import assign_final
from clusterframe.plans.common import K, MAX_ITER, SEED, TOL, classes, raw_readings, standard_run
from clusterframe.session import scratch_path, stage
from clusterframe.sources.tables import read_table
from clusterframe.streaming.feed import earliest_arrivals, parsed_events
from clusterframe.streaming.online import utc_day


def feed_model_drift(spark: SparkSession, base: str) -> DataFrame:
    """How well each week of the live feed fits the model trained on the survey files.

    Per week (its Monday, UTC, by the time of measurement): valid events, the median
    squared distance to their nearest center beside that of the training points, and
    ``share_shift``, how much of the points would have to change cluster for the week
    to be spread over the clusters as the training points are.
    """
    run = standard_run(spark, base, keep=())
    events = parsed_events(earliest_arrivals(read_table(spark, base, "reading_stream"))).where("valid")
    week = F.trunc(utc_day(F.col("event_time")), "week").alias("week")
    near = [
        assign_final(run.points, run.fit.centers).select(F.lit(None).cast("date").alias("week"), "cluster", "sq_dist"),
        assign_final(events.select(week, "features"), run.fit.centers).select("week", "cluster", "sq_dist"),
    ]
    near = stage(near[0].union(near[1]), "distances")
    medians = exact_medians(near, "week", "sq_dist")
    clusters = range(run.fit.k)
    shares = near.groupBy("week").agg(*[F.avg((F.col("cluster") == i).cast("double")).alias(f"share{i}") for i in clusters])
    trained = medians.where("week is null").select(F.col("median").alias("train_median_sq_dist")).head()
    usual = shares.where("week is null").head()
    moved = reduce(add, [F.abs(F.col(f"share{i}") - F.lit(usual[f"share{i}"])) for i in clusters]) / 2
    return medians.join(shares, "week").select(
        "week",
        F.col("n").alias("n_events"),
        F.col("median").alias("median_sq_dist"),
        F.lit(trained[0]).alias("train_median_sq_dist"),
        moved.alias("share_shift"),
    )


def in_centimetres(raw: DataFrame, names: Sequence[str]) -> DataFrame:
    """``reading_id`` and for each measurement its value in cm, whether it has no unit, and what plain reading gives.

    Each step uses columns of the one before, so no text is searched or parsed twice.
    """
    unit = r"(?i)\s*(cm|mm)\s*$"
    odd = raw.select("*", *[F.col(n).rlike(NOT_PLAIN).alias(f"{n}_odd") for n in names])
    parts = []
    for name in names:
        text, is_odd = F.col(name), F.col(f"{name}_odd")
        bare = F.translate(F.regexp_replace(text, unit, ""), ",", ".")
        parts.append(F.when(is_odd, bare).otherwise(text).alias(f"{name}_text"))
        parts.append(F.when(is_odd, F.lower(F.regexp_extract(text, unit, 1))).when(~is_odd, "").alias(f"{name}_unit"))
    split = odd.select("*", *parts)
    read = []
    for name in names:
        read.append(parse_decimal(F.col(f"{name}_text")).alias(f"{name}_number"))
        read.append(F.when(F.col(f"{name}_odd"), parse_decimal(F.col(name))).alias(f"{name}_as_typed"))
    split = split.select("*", *read)
    found = []
    for name in names:
        number = F.col(f"{name}_number")
        value = F.when(F.col(f"{name}_unit") == "mm", number / 10).otherwise(number)
        found.append(F.when(is_finite(value) & (value > 0), value).alias(f"{name}_cm"))
        found.append((F.col(f"{name}_unit") == "").alias(f"{name}_bare"))
        plain = F.when(F.col(f"{name}_odd"), F.col(f"{name}_as_typed")).otherwise(number)
        found.append(plain.alias(f"{name}_plain"))
    return split.select("reading_id", *found)


def repair_measurements(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Measurements of every reading in cm, those with a decimal comma, a unit or in millimetres recovered.

    A value without a unit that is more than four times the median of its measurement
    was typed in millimetres.  What can't be read, or is not above zero, is null.
    ``n_repaired`` counts the values that plain reading loses or takes wrongly.
    ``out``, a new folder, gets the table.
    """
    raw = raw_readings(spark, base).select("reading_id", *MEASUREMENTS).distinct()
    typed = stage(in_centimetres(raw, MEASUREMENTS), "typed")
    pairs = F.inline(F.array(*[F.struct(F.lit(m).alias("feature"), F.col(f"{m}_cm").alias("value")) for m in MEASUREMENTS]))
    medians = {r["feature"]: r["median"] for r in exact_medians(stage(typed.select(pairs), "values"), "feature", "value").collect()}
    columns, repaired = [], []
    for name in MEASUREMENTS:
        value = F.col(f"{name}_cm")
        too_long = F.col(f"{name}_bare") & (value > 4 * medians.get(name, float("inf")))
        value = F.when(too_long, value / 10).otherwise(value)
        columns.append(value.alias(name))
        repaired.append((value.isNotNull() & ~value.eqNullSafe(F.col(f"{name}_plain"))).cast("int"))
    out = out or scratch_path(spark, "repaired")
    typed.select("reading_id", *columns, reduce(add, repaired).alias("n_repaired")).write.parquet(out)
    return spark.read.parquet(out)


def refresh_survey_model(spark: SparkSession, base: str, loaded_from: str = "2026-01-01", out: str | None = None) -> DataFrame:
    """Train on earlier readings, go on with those loaded since ``loaded_from`` (UTC), and report who changes cluster.

    ``out``, a new folder, gets the points (the new ones added to the stored old ones)
    and both models under their version, so that the old one can still be used.
    """
    out = out or scratch_path(spark, "refresh")
    points = readings_points(raw_readings(spark, base), keep=("loaded_at",))
    day = F.lit(loaded_from).cast("date")
    points = stage(points.select("reading_id", "features", (utc_day(F.col("loaded_at")) >= day).alias("new")), "points")
    points.where("not new").write.parquet(f"{out}/points")
    old = km.fit(spark.read.parquet(f"{out}/points"), K, TOL, SEED, MAX_ITER, staged=True)
    old.summary_df(spark).write.parquet(f"{out}/model/version=1")
    points.where("new").write.mode("append").parquet(f"{out}/points")
    stored = spark.read.parquet(f"{out}/points")
    new = km.fit(stored, K, TOL, SEED, MAX_ITER, init=old.centers, staged=True)
    new.summary_df(spark).write.parquet(f"{out}/model/version=2")

    both = assign_final(stored, old.centers).select("new", "features", F.col("cluster").alias("before"))
    both = assign_final(both, new.centers).groupBy("new", "before", F.col("cluster").alias("after")).count()
    moves = [(r["new"], r["before"], r["after"], r["count"]) for r in both.collect()]  # a row for two clusters at most
    rows = []
    for i in range(K):
        kept = [m for m in moves if not m[0]]
        n_before = sum(n for _, b, _, n in kept if b == i)
        n_left = sum(n for _, b, a, n in kept if b == i != a)
        n_joined = sum(n for _, b, a, n in kept if a == i != b)
        n_new = sum(n for added, _, a, n in moves if added and a == i)
        rows.append((i, old.centers[i], new.centers[i], n_before, n_left, n_joined, n_new, n_before - n_left + n_joined + n_new))
    return spark.createDataFrame(
        rows,
        "cluster int, center_before array<double>, center_after array<double>, n_before bigint, n_left bigint, "
        "n_joined bigint, n_new bigint, n_after bigint",
    )


def gaussian_mixture_fit(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Overlapping groups of different size and shape, fitted from the standard clusters; every iteration is kept.

    ``out``, a new folder, gets each point's probabilities under the final snapshot.
    """
    run = standard_run(spark, base, keep=())
    assigned = stage(assign_final(run.points, run.fit.centers).select("reading_id", "features", "cluster"), "assigned")
    fit = fit_mixture(assigned, run.fit.centers)
    mixture_memberships(assigned, fit.history[-1]).write.parquet(out or scratch_path(spark, "memberships"))
    return fit.history_df(spark)


def label_agreement_history(spark: SparkSession, base: str) -> DataFrame:
    """Month by month: points loaded, those with a known species, and those whose cluster is named for it.

    Labels are those that curators' corrections had left at the end of the month.
    Every change of a point's state is counted in its month and added up over time, so
    each point costs as many rows as it has months with a correction.
    """
    names = classes(spark, base, "field4")
    run = standard_run(spark, base, keep=("species", "loaded_at"))
    assigned = with_label_key(assign_final(run.points, run.fit.centers)).withColumn("class_name", class_of(F.col("species_key"), names))
    assigned = stage(assigned.select("reading_id", "cluster", "class_name", "loaded_at"), "classified")
    named = majority_naming(confusion(assigned), names).select("cluster", F.col("class_name").alias("cluster_name"))
    points = assigned.join(F.broadcast(named), "cluster")

    month = lambda moment: F.trunc(utc_day(F.col(moment)), "month")
    updates = read_table(spark, base, "label_updates").withColumn("month", month("updated_at"))
    last = F.max_by(F.struct("action", "species"), F.struct("updated_at", "update_id"))
    updates = updates.groupBy("reading_id", "month").agg(last.alias("u")).select("reading_id", "month", F.when(F.col("u.action") == "set", F.col("u.species")).alias("species"))
    updates = with_label_key(updates).select("reading_id", "month", class_of(F.col("species_key"), names).alias("class_name"))

    start = points.select("reading_id", "cluster_name", month("loaded_at").alias("loaded"), "class_name")
    changes = start.select("reading_id", "cluster_name", "loaded", F.lit(None).cast("date").alias("month"), "class_name").union(
        start.drop("class_name").join(updates, "reading_id").select("reading_id", "cluster_name", "loaded", "month", "class_name")
    )
    # Of the corrections up to the month of loading only the last one shows.
    seen = F.greatest("loaded", "month")
    latest = F.max_by(F.struct("class_name"), F.coalesce("month", F.lit("0001-01-01").cast("date"))).alias("state")
    states = changes.groupBy("reading_id", "cluster_name", seen.alias("month")).agg(latest)
    labelled = F.col("state.class_name").isNotNull().cast("int")
    correct = F.coalesce(F.col("state.class_name") == F.col("cluster_name"), F.lit(False)).cast("int")
    states = states.select("reading_id", "month", labelled.alias("labelled"), correct.alias("correct"))
    before = "over (partition by reading_id order by month)"
    deltas = states.select(
        "month",
        F.expr(f"if(row_number() {before} = 1, 1, 0)").alias("points"),
        F.expr(f"labelled - coalesce(lag(labelled) {before}, 0)").alias("labelled"),
        F.expr(f"correct - coalesce(lag(correct) {before}, 0)").alias("correct"),
    )
    monthly = deltas.groupBy("month").agg(*[F.sum(c).alias(c) for c in ("points", "labelled", "correct")])
    every = monthly.agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    # One row for each month, however many points there are.
    total = lambda c, name: F.expr(f"cast(sum(coalesce({c}, 0)) over (order by month) as bigint)").alias(name)
    return every.join(monthly, "month", "left").select("month", total("points", "n_points"), total("labelled", "n_labelled"), total("correct", "n_correct"))
