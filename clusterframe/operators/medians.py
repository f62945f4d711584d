"""Exact medians of any number of values, by narrowing a range over a few counting passes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterframe.session import stage


def exact_medians(values: DataFrame, group: str, value: str, bins: int = 1000) -> DataFrame:
    """Median of the finite, non-null ``value`` of every ``group``: ``group, n, median``.

    The mean of the two middle values where ``n`` is even.  Every pass counts the
    values of a range by ``bins`` steps between its least and greatest value and goes
    on with the step that holds the middle, until that has one value only.  Counts
    are combined map-side, so no task ever holds a group's values, however many there
    are; ``values`` should be a written table, since each pass reads it.
    """
    rows = values.select(F.col(group).alias("_group"), F.col(value).alias("_x")).where("_x is not null")
    sizes = stage(rows.groupBy("_group").agg(F.count(F.lit(1)).alias("n"), F.min("_x").alias("lo"), F.max("_x").alias("hi")), "sizes")
    middle = F.explode(F.array(F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")))
    ranges = sizes.select("_group", "lo", "hi", middle.alias("rank")).distinct()
    ranges = stage(ranges.withColumn("which", F.col("rank")), "ranges")
    found = []
    while True:
        found.append(ranges.where("lo = hi").select("_group", "which", "lo"))
        ranges = ranges.where("lo < hi")
        if ranges.isEmpty():
            break
        # Halved first, so that no difference of doubles overflows.
        step = F.floor((F.col("_x") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2) * bins)
        held = rows.join(ranges, rows["_group"].eqNullSafe(ranges["_group"])).where("_x between lo and hi")
        counts = held.groupBy(ranges["_group"], "which", "rank", step.alias("step")).agg(
            F.count(F.lit(1)).alias("size"), F.min("_x").alias("least"), F.max("_x").alias("most")
        )
        upto = F.sum("size").over(Window.partitionBy("_group", "which").orderBy("step"))
        counts = counts.withColumn("upto", upto).where((F.col("rank") <= F.col("upto")) & (F.col("rank") > F.col("upto") - F.col("size")))
        left = F.col("rank") - (F.col("upto") - F.col("size"))
        ranges = stage(counts.select("_group", F.col("least").alias("lo"), F.col("most").alias("hi"), left.alias("rank"), "which"), "ranges")
    medians = reduce(DataFrame.union, found).groupBy("_group").agg((F.min("lo") / 2 + F.max("lo") / 2).alias("median"))
    same = sizes["_group"].eqNullSafe(medians["_group"])
    return sizes.join(medians, same).select(sizes["_group"].alias(group), "n", "median")
