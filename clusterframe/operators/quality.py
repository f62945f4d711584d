"""Validation, de-duplication and profiling of raw survey readings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterframe.functions.labels import clean_label
from clusterframe.functions.numbers import is_finite, parse_decimal
from clusterframe.functions.vectors import TIE_SHARE
from clusterframe.operators.points import MEASUREMENTS, cast_features

VALID, QUARANTINED = "valid", "quarantined"


def _reason_from(trimmed, parsed):
    missing = F.lit(False)
    unparsable = F.lit(False)
    not_finite = F.lit(False)
    for t, p in zip(trimmed, parsed, strict=True):
        missing = missing | t.isNull() | (t == F.lit(""))
        unparsable = unparsable | p.isNull()
        not_finite = not_finite | ~is_finite(p)
    return (
        F.when(missing, F.lit("missing"))
        .when(unparsable, F.lit("unparsable"))
        .when(not_finite, F.lit("not_finite"))
        .otherwise(F.lit(None).cast("string"))
    )


def reading_reason(cols: Sequence[str] = MEASUREMENTS):
    """Column: why a row cannot be a point, or null if it can.

    The first reason that applies wins: 'missing' (null or empty after
    trimming), 'unparsable' (not a decimal number, 'NaN' or 'Infinity'),
    'not_finite' (NaN or infinite).
    """
    trimmed = [F.regexp_replace(F.col(c), r"^\s+|\s+$", "") for c in cols]
    parsed = [parse_decimal(F.col(c)) for c in cols]
    return _reason_from(trimmed, parsed)


def quarantine(raw: DataFrame, id_col: str = "reading_id", cols: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """One row per raw row: ``id, status, reason``.

    Copies of a reading are identical, so they are counted in one aggregation
    (combined map-side) instead of ranked in a window: the kept copy carries
    the reading's own outcome and the other ``n-1`` copies are 'duplicate'.
    Trimmed and parsed values are computed once, as columns, before the
    reason is derived from them.
    """
    grouped = raw.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in cols])
    staged = grouped.select(
        id_col,
        "_n",
        *[F.regexp_replace(F.col(c), r"^\s+|\s+$", "").alias(f"_t{i}") for i, c in enumerate(cols)],
        *[parse_decimal(F.col(c)).alias(f"_p{i}") for i, c in enumerate(cols)],
    )
    reason = _reason_from([F.col(f"_t{i}") for i in range(len(cols))], [F.col(f"_p{i}") for i in range(len(cols))])
    judged = staged.select(id_col, "_n", reason.alias("_reason"))
    kept = F.struct(
        F.when(F.col("_reason").isNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINED)).alias("status"),
        F.col("_reason").alias("reason"),
    )
    dup = F.struct(F.lit(QUARANTINED).alias("status"), F.lit("duplicate").alias("reason"))
    return judged.select(
        id_col, F.inline(F.concat(F.array(kept), F.array_repeat(dup, (F.col("_n") - 1).cast("int"))))
    )


def reason_counts(statuses: DataFrame) -> DataFrame:
    """``status, reason, n_rows`` for each outcome that occurs."""
    return statuses.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def feature_profile(readings: DataFrame, cols: Sequence[str] = MEASUREMENTS, id_col: str = "reading_id") -> DataFrame:
    """Per measurement over distinct readings: rows, nulls, non-finite values and the finite range.

    One aggregation pass computes every statistic for every column; the result
    is unpivoted to one row per feature.
    """
    distinct = readings.select(id_col, *cols).dropDuplicates([id_col])
    typed = distinct.select(*[parse_decimal(F.col(c)).alias(c) for c in cols])
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        x = F.col(c)
        fin = F.when(is_finite(x), x)
        aggs += [
            F.count(F.when(x.isNull(), 1)).alias(f"{c}__null"),
            F.count(F.when(x.isNotNull() & ~is_finite(x), 1)).alias(f"{c}__nf"),
            F.min(fin).alias(f"{c}__min"),
            F.max(fin).alias(f"{c}__max"),
            F.avg(fin).alias(f"{c}__mean"),
        ]
    wide = typed.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"{c}__null").alias("n_null"),
            F.col(f"{c}__nf").alias("n_not_finite"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
            F.col(f"{c}__mean").alias("mean_value"),
        )
        for c in cols
    ]
    return wide.select(F.inline(F.array(*rows)))


def class_balance(readings: DataFrame, label_col: str = "species", id_col: str = "reading_id") -> DataFrame:
    """Readings per cleaned, lower-cased label (null included), over distinct readings.

    Labels repeat heavily, so the distinct raw labels are counted first and only
    those few values are cleaned and re-grouped.
    """
    distinct = readings.select(id_col, label_col).dropDuplicates([id_col])
    per_raw = distinct.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    cleaned = per_raw.select(F.lower(clean_label(F.col(label_col))).alias("label"), "n")
    return cleaned.groupBy("label").agg(F.sum("n").alias("n_readings"))


def duplicate_vectors(points: DataFrame, id_col: str = "reading_id", features_col: str = "features") -> DataFrame:
    """Vectors held by two or more distinct readings: ``features, n_readings, min_reading_id``.

    Grouping by the vector combines map-side, so a vector shared by a large
    share of all rows costs no more than any other.
    """
    return (
        points.groupBy(features_col)
        .agg(F.count_distinct(id_col).alias("n_readings"), F.min(id_col).alias("min_reading_id"))
        .where(F.col("n_readings") >= 2)
    )


def latest_updates(updates: DataFrame, key: str = "reading_id") -> DataFrame:
    """The winning update per key: greatest ``updated_at``, ties by greater ``update_id``.

    ``max_by`` is combined map-side, so a reading with many updates is no hot spot.
    """
    order = F.struct("updated_at", "update_id")
    win = F.max_by(F.struct("update_id", "updated_at", "action", "species"), order)
    return updates.groupBy(key).agg(win.alias("u")).select(key, "u.*")


def apply_label_updates(labels: DataFrame, updates: DataFrame, key: str = "reading_id") -> DataFrame:
    """Merge the winning updates into ``key, species``: 'set' replaces, 'clear' nulls.

    Updates for unknown keys are dropped by the left join.  Returns ``key,
    species, last_update_id``.
    """
    latest = latest_updates(updates, key)
    merged = labels.join(latest.withColumnRenamed("species", "_new"), key, "left")
    species = (
        F.when(F.col("update_id").isNull(), F.col("species"))
        .when(F.col("action") == F.lit("set"), F.col("_new"))
        .otherwise(F.lit(None).cast("string"))
    )
    return merged.select(key, species.alias("species"), F.col("update_id").alias("last_update_id"))


def fill_from_centers(readings: DataFrame, centers: Sequence[Sequence[float]], cols: Sequence[str] = MEASUREMENTS,
                      id_col: str = "reading_id") -> DataFrame:
    """Fill missing measurements from the center nearest by the finite ones: ``id_col, features, n_filled, cluster``.

    Text that is no finite number is missing.  Readings without any finite
    measurement are left out; ties go to the lowest cluster, as in a fit.
    """
    typed = cast_features(readings.select(id_col, *cols).distinct(), cols)
    known = typed.select(id_col, *[F.when(is_finite(F.col(c)), F.col(c)).alias(f"_x{i}") for i, c in enumerate(cols)])
    xs = [F.col(f"_x{i}") for i in range(len(cols))]
    known = known.where(F.coalesce(*xs).isNotNull())

    def total(terms: list[Column]) -> Column:
        return reduce(add, [F.coalesce(t, F.lit(0.0)) for t in terms])

    far = [total([(x - F.lit(v)) * (x - F.lit(v)) for x, v in zip(xs, c, strict=True)]) for c in centers]
    size = F.sqrt(total([x * x for x in xs]))
    room = [
        F.lit(TIE_SHARE) * F.sqrt(d) * (size + F.sqrt(total([F.when(x.isNotNull(), v * v) for x, v in zip(xs, c, strict=True)])))
        for d, c in zip(far, centers)
    ]
    least = F.array_min(F.array(*far))
    cluster = F.coalesce(*[F.when(d - least <= r, F.lit(i)) for i, (d, r) in enumerate(zip(far, room))])
    filled = [F.coalesce(x, F.get(F.array(*[F.lit(c[i]) for c in centers]), F.col("cluster"))) for i, x in enumerate(xs)]
    missing = reduce(add, [x.isNull().cast("int") for x in xs])
    return known.withColumn("cluster", cluster).select(
        id_col, F.array(*filled).alias("features"), missing.alias("n_filled"), "cluster"
    )
