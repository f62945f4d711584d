"""Plot-ready tables for the feature-pair panels and the label-check panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The five standard panels as (x, y) feature positions; the pair (1, 3) is not drawn.
STANDARD_PAIRS = ((0, 1), (0, 2), (0, 3), (1, 2), (2, 3))


def pair_points(
    replayed: DataFrame,
    names: Sequence[str],
    pairs: Sequence[tuple[int, int]] = STANDARD_PAIRS,
    id_col: str = "reading_id",
    features_col: str = "features",
) -> DataFrame:
    """One row per (iteration, panel, point): the point's x and y on that panel, tagged by cluster."""
    x = F.col(features_col)
    panels = [
        F.struct(
            F.lit(p).alias("panel"),
            F.lit(names[i]).alias("x_name"),
            F.lit(names[j]).alias("y_name"),
            x[i].alias("x"),
            x[j].alias("y"),
        )
        for p, (i, j) in enumerate(pairs)
    ]
    return replayed.select("iteration", id_col, "cluster", F.inline(F.array(*panels))).select(
        "iteration", F.col("panel").cast("int"), "x_name", "y_name", id_col, "x", "y", "cluster"
    )


def check_points(checked: DataFrame, x: int = 0, y: int = 1, id_col: str = "reading_id",
                 features_col: str = "features") -> DataFrame:
    """Label-check panel rows: the point on two features with its ``correct`` flag."""
    v = F.col(features_col)
    return checked.select("iteration", id_col, v[x].alias("x"), v[y].alias("y"), "correct")


def binned_pairs(pairs: DataFrame, width: float = 0.25) -> DataFrame:
    """Counts per (iteration, panel, bin_x, bin_y, cluster); bin b spans [b*width, (b+1)*width)."""
    return pairs.groupBy(
        "iteration",
        "panel",
        F.floor(F.col("x") / F.lit(width)).cast("bigint").alias("bin_x"),
        F.floor(F.col("y") / F.lit(width)).cast("bigint").alias("bin_y"),
        "cluster",
    ).agg(F.count(F.lit(1)).alias("n"))
