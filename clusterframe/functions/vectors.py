"""Vector arithmetic on ``array<double>`` columns.

Distances are squared Euclidean on unscaled values, summed in position order
and computed by subtracting before squaring, so that exact ties stay exact.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Squared distances count as ties (then the lowest cluster wins) when they differ by
# less than this share of (|point| + |center|) * distance.  Rounding errs by some
# tens of units of that product at most, so a point halfway between two means stays a
# tie whatever order the sums were taken in, and a real difference is kept even where
# values are large compared with the distances between them.
TIE_SHARE = 1e-13

# Above this many center values the nearest-center search folds over one array
# literal with higher-order functions instead of unrolling into one expression.
UNROLL_LIMIT = 64


def sq_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length array columns."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0),
        lambda acc, t: acc + t,
    )


def _double(v: float) -> str:
    v = float(v)
    if v != v or v in (float("inf"), float("-inf")):
        raise ValueError("center values must be finite")
    return f"({v!r}D)"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _distance_sql(xs: Sequence[str], center: Sequence[float]) -> str:
    terms = []
    for x, c in zip(xs, center, strict=True):
        diff = f"({x} - {_double(c)})"
        terms.append(f"{diff} * {diff}")
    return " + ".join(terms)


def sq_distance_to(features: str, center: Sequence[float]) -> Column:
    """Squared distance from array column ``features`` to a constant center.

    Built as one SQL expression, summed in position order.
    """
    xs = [f"{_quote(features)}[{i}]" for i in range(len(center))]
    return F.expr(_distance_sql(xs, center))


def centers_literal(centers: Sequence[Sequence[float]]) -> Column:
    """A constant ``array<array<double>>`` built from one JSON string.

    Parsing one folded string literal is much cheaper to plan than nesting
    thousands of ``lit`` calls.
    """
    return F.from_json(F.lit(json.dumps([[float(v) for v in c] for c in centers])), "array<array<double>>")


def nearest_center(features: str, centers: Sequence[Sequence[float]], unroll: bool | None = None) -> Column:
    """``struct<cluster int, sq_dist double>`` of the nearest center to array column ``features``.

    Among centers whose distances are ties (see ``TIE_SHARE``) the lowest cluster
    number wins; ``sq_dist`` is the smallest distance.  Small problems are unrolled
    into one arithmetic expression that whole-stage code generation compiles;
    larger ones fold over one array literal.  ``unroll`` overrides the choice, for
    callers that put several of these in one projection.
    """
    k = len(centers)
    if k == 0:
        raise ValueError("at least one center is needed")
    d = len(centers[0])
    if any(len(c) != d for c in centers):
        raise ValueError("all centers must have the same length")
    if (k * d <= UNROLL_LIMIT) if unroll is None else unroll:
        xs = [f"{_quote(features)}[{i}]" for i in range(d)]
        distances = [f"({_distance_sql(xs, c)})" for c in centers]
        least = distances[0] if k == 1 else f"least({', '.join(distances)})"
        size = "sqrt(" + " + ".join(f"{x} * {x}" for x in xs) + ")"
        tests = [
            f"when {dist} - {least} <= {TIE_SHARE!r}D * ({size} + {_double(math.hypot(*c))}) * sqrt({dist}) then {i}"
            for i, (dist, c) in enumerate(zip(distances, centers, strict=True))
        ]
        cluster = f"case {' '.join(tests)} end" if k > 1 else "0"
        return F.expr(f"named_struct('cluster', {cluster}, 'sq_dist', {least})")
    return nearest_in(F.col(features), centers_literal(centers))


def nearest_in(features: Column, centers: Column) -> Column:
    """Nearest of an ``array<array<double>>`` column of centers: ``struct<cluster, sq_dist>``."""

    def size(v: Column) -> Column:
        return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))

    def pick(distances: Column) -> Column:
        least = F.array_min(distances)
        room = F.transform(centers, lambda c: F.lit(TIE_SHARE) * (size(features) + size(c)))
        tied = F.zip_with(distances, room, lambda d, r: d - least <= r * F.sqrt(d))
        return F.struct((F.array_position(tied, True) - 1).cast("int").alias("cluster"), least.alias("sq_dist"))

    # The distances are computed once, as the only element that is transformed.
    return F.transform(F.array(F.transform(centers, lambda c: sq_distance(features, c))), pick)[0]


def center_columns(models: dict[int, Sequence[Sequence[float]]], k: int, d: int) -> tuple[list[str], list[tuple]]:
    """Names and rows of a table with one model a row: its number, its ``k`` centers and their lengths as columns.

    The columns of centers that a model lacks are null.
    """
    names = [f"_c{i}_{j}" for i in range(k) for j in range(d)] + [f"_n{i}" for i in range(k)]
    rows = []
    for number, centers in models.items():
        lacking = k - len(centers)
        values = [float(v) for c in centers for v in c] + [None] * (lacking * d)
        rows.append((number, *values, *[math.hypot(*c) for c in centers], *[None] * lacking))
    return names, rows


def with_nearest(rows: DataFrame, keep: Sequence[str], k: int, d: int) -> DataFrame:
    """``<keep>, cluster, sq_dist`` by the rule of ``nearest_center``.

    ``rows`` have their point in ``_x0``.. and the centers as ``center_columns`` names
    them.  Each step uses columns of the one before, so nothing is computed twice.
    """
    xs, lengths, distances = ([f"_{c}{i}" for i in range(n)] for c, n in (("x", d), ("n", k), ("d", k)))
    terms = [" + ".join(f"({x} - _c{i}_{j}) * ({x} - _c{i}_{j})" for j, x in enumerate(xs)) for i in range(k)]
    size = "sqrt(" + " + ".join(f"{x} * {x}" for x in xs) + ")"
    found = rows.select(
        *keep, *lengths, F.expr(size).alias("_size"), *[F.expr(t).alias(n) for t, n in zip(terms, distances, strict=True)]
    )
    # ``least`` leaves out the nulls of centers that a model lacks.
    least = f"least({', '.join(distances)})" if k > 1 else distances[0]
    found = found.select("*", F.expr(least).alias("sq_dist"))
    tests = [
        f"when {dist} - sq_dist <= {TIE_SHARE!r}D * (_size + {length}) * sqrt({dist}) then {i}"
        for i, (dist, length) in enumerate(zip(distances, lengths, strict=True))
    ]
    return found.select(*keep, F.expr(f"case {' '.join(tests)} end").alias("cluster"), "sq_dist")


def nearest_rows(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Cluster of every row by the rule of ``nearest_center``.

    One line of the work arrays holds all rows' distances to one center, so that
    NumPy's loops are as long as the batch and not as short as the list of centers.
    """
    distances = np.zeros((len(centers), len(rows)))
    for x, c in zip(rows.T, centers.T, strict=True):
        distances += (x[None, :] - c[:, None]) ** 2
    room = np.sqrt(distances)
    room *= TIE_SHARE * (np.linalg.norm(rows, axis=1) + np.linalg.norm(centers, axis=1)[:, None])
    tied = distances - distances.min(0) <= room
    nearest = np.zeros(len(rows), dtype=np.int64)
    for i in range(len(centers) - 1, 0, -1):
        nearest[tied[i]] = i
    nearest[tied[0]] = 0
    return nearest


def valid_vector(v: Column, dim: int | None = None) -> Column:
    """True when ``v`` is a non-null array of finite, non-null values (of length ``dim``)."""
    ok = v.isNotNull() & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    if dim is not None:
        ok = ok & (F.size(v) == F.lit(dim))
    return F.coalesce(ok, F.lit(False))


def seed_order_key(seed: int, row_id: Column) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<id>'``: a partition-independent draw order."""
    return F.md5(F.concat(F.lit(f"{int(seed)}:"), row_id.cast("string")))
