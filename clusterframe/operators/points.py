"""From raw survey rows to validated points.

A *point* is one distinct reading with a feature vector whose values are all
finite.  Re-delivered copies of a reading are identical, so validation runs
before de-duplication and only valid rows reach the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterframe.functions.numbers import is_finite, parse_decimal
from clusterframe.functions.vectors import valid_vector

# The four measurement columns of the survey, in feature order.
MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns (such as the label) and keep every row and other value."""
    return df.drop(*cols)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the choice is repeatable (a top-k, not a sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def cast_features(df: DataFrame, cols: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Cast text measurements to double in place; malformed text becomes null."""
    return df.withColumns({c: parse_decimal(F.col(c)) for c in cols})


def assemble(
    df: DataFrame,
    cols: Sequence[str] | str,
    out: str = "features",
    on_invalid: str = "error",
    dim: int | None = None,
) -> DataFrame:
    """Pack ordered double columns (or take an array column) into ``out``.

    ``on_invalid`` decides what happens to a vector with a null, NaN or infinite
    value, or of the wrong length: ``"error"`` fails the job, ``"drop"`` leaves
    the row out and ``"keep"`` keeps it with ``out`` set to null.  For an array
    column the expected length is ``dim``, or else the length of the first
    non-null array found.
    """
    if isinstance(cols, str):
        vec = F.col(cols).cast("array<double>")
        if dim is None:
            first = df.where(F.col(cols).isNotNull()).select(F.size(cols)).limit(1).collect()
            dim = first[0][0] if first else 0
        ok = valid_vector(vec, dim)
    else:
        vec = F.array(*[F.col(c).cast("double") for c in cols])
        ok = F.lit(True)
        for c in cols:
            ok = ok & is_finite(F.col(c).cast("double"))
        ok = F.coalesce(ok, F.lit(False))
    if on_invalid == "drop":
        return df.where(ok).withColumn(out, vec)
    if on_invalid == "keep":
        return df.withColumn(out, F.when(ok, vec))
    if on_invalid == "error":
        return df.withColumn(out, F.when(ok, vec).otherwise(F.raise_error(F.lit("invalid feature vector"))))
    raise ValueError(f"unknown on_invalid: {on_invalid}")


def dedupe_by(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``; for tables whose repeated keys are identical copies."""
    return df.dropDuplicates([key])


def readings_points(
    raw: DataFrame,
    features: Sequence[str] = MEASUREMENTS,
    keep: Sequence[str] = ("species",),
    id_col: str = "reading_id",
) -> DataFrame:
    """Points of raw readings: ``id_col, features array<double>`` plus ``keep``.

    One row per distinct reading whose measurements all parse to finite numbers;
    finite outliers stay.  Only the needed columns are read, and invalid rows are
    dropped before the de-duplicating shuffle.  Repeated readings are exact copies,
    so whole rows are compared, which needs no sort.

    The numbers come out of ``inline``, since a filter on them would otherwise parse
    every text a second time, and are compared as plain columns, not as arrays.
    """
    numbers = [parse_decimal(F.col(c)).alias(f"_x{i}") for i, c in enumerate(features)]
    typed = raw.select(id_col, *keep, F.inline(F.array(F.struct(*numbers))))
    valid = reduce(and_, [is_finite(F.col(f"_x{i}")) for i in range(len(features))])
    return join_features(typed.where(valid).distinct(), [id_col, "features", *keep], len(features))


def split_features(points: DataFrame, dim: int, features_col: str = "features") -> DataFrame:
    """``points`` with their feature array as plain columns ``_x0``.., the last ones.

    Files and memory hold plain columns in less room than arrays and give them back faster.
    """
    x = F.col(features_col)
    others = [c for c in points.columns if c != features_col]
    return points.select(*others, *[x[i].alias(f"_x{i}") for i in range(dim)])


def join_features(split: DataFrame, columns: Sequence[str], dim: int, features_col: str = "features") -> DataFrame:
    """``columns`` of points whose features lie in ``_x0``.., as an array again.

    Whatever takes single features from the array reads their columns; no array is built for it.
    """
    features = F.array(*[F.col(f"_x{i}") for i in range(dim)]).alias(features_col)
    return split.select(*[features if c == features_col else c for c in columns])


def feature_columns(features: Column, names: Sequence[str]) -> list[Column]:
    """Split a feature array back into named columns."""
    return [features[i].alias(n) for i, n in enumerate(names)]
