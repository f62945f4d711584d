"""Feature standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardize(points: DataFrame, dim: int, features_col: str = "features", out: str = "z") -> DataFrame:
    """Adds ``out``: per position (x - mean) / population sd over all points, 0 where sd is 0.

    The statistics are one global aggregate of 2*dim numbers, computed in one
    pass and applied as constants.
    """
    x = F.col(features_col)
    stats = points.agg(
        *[F.avg(x[i]).alias(f"m{i}") for i in range(dim)], *[F.stddev_pop(x[i]).alias(f"s{i}") for i in range(dim)]
    ).collect()[0]
    z = F.array(
        *[
            F.lit(0.0)
            if stats[f"s{i}"] in (None, 0.0)
            else (x[i] - F.lit(float(stats[f"m{i}"]))) / F.lit(float(stats[f"s{i}"]))
            for i in range(dim)
        ]
    )
    return points.withColumn(out, z)
