"""Per-iteration outputs: one folder per iteration, numbered from 0."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.sources.resumable import _fs


def write_snapshots(df: DataFrame, path: str, fmt: str = "parquet", column: str = "iteration",
                    iterations: Iterable[int] | None = None) -> None:
    """Write ``df`` under ``path``, one ``<column>=<t>`` folder per iteration, in place of an earlier output.

    The new output is first written in full where readers don't look; then the
    earlier folders are set aside under ``_replaced`` and the new ones take their
    place.  So any reader of ``path`` sees one whole output, and nothing is deleted.
    A folder that holds anything else is refused.

    With ``iterations``, all that ``df`` has, each is written by its own job.  This
    spares the sort that one write of several folders needs, and suits rows whose work
    a filter on ``column`` divides, as it does for a replay.
    """
    spark = df.sparkSession
    fs, target = _fs(spark, path)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    seen = [s.getPath() for s in fs.listStatus(target)] if fs.exists(target) else []
    shown = [p for p in seen if not p.getName().startswith(("_", "."))]
    if any(not p.getName().startswith(f"{column}=") for p in shown):
        raise ValueError(f"{path} holds more than {column}= folders")
    name = uuid.uuid4().hex[:12]
    written = new_path(target, f"_written-{name}")
    if iterations is None:
        df.write.partitionBy(column).format(fmt).save(written.toString())
    else:
        fs.mkdirs(written)
        for t in iterations:
            rows = df.where(F.col(column) == F.lit(t)).drop(column)
            rows.write.format(fmt).save(f"{written.toString()}/{column}={t}")
    if shown:
        aside = new_path(target, f"_replaced/{name}")
        fs.mkdirs(aside)
        _move(fs, shown, aside, new_path)
    new = [s.getPath() for s in fs.listStatus(written)]
    _move(fs, [p for p in new if p.getName().startswith(f"{column}=")], target, new_path)


def _move(fs, folders: list, to, new_path) -> None:
    for folder in folders:
        if not fs.rename(folder, new_path(to, folder.getName())):
            raise OSError(f"cannot move {folder} to {to}")


def read_snapshots(spark: SparkSession, path: str, fmt: str = "parquet", column: str = "iteration") -> DataFrame:
    """Read the output back; a filter on ``column`` reads no other iteration's files."""
    df = spark.read.format(fmt).load(path)
    return df.withColumn(column, F.col(column).cast("int"))
