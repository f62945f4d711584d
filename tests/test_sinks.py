"""Per-iteration sinks: a later output replaces all of an earlier one, resumable writes."""

import tempfile

import pytest
from pyspark.sql import functions as F

from clusterframe.plans import standard
from clusterframe.sources.csv import write_csv
from clusterframe.sources.snapshots import read_snapshots, write_snapshots


def _rows(spark, iterations):
    return spark.createDataFrame(
        [(t, i, float(i * t)) for t in iterations for i in range(5)], "iteration int, reading_id bigint, v double"
    )


def test_writing_twice_equals_writing_once(spark):
    path = tempfile.mkdtemp(prefix="sink-") + "/out"
    write_snapshots(_rows(spark, [0, 1, 2]), path)
    write_snapshots(_rows(spark, [0, 1, 2]), path)
    back = read_snapshots(spark, path)
    assert back.count() == 15
    assert back.where(F.col("iteration") == 1).count() == 5
    write_snapshots(_rows(spark, [2]), path)
    assert {r[0] for r in read_snapshots(spark, path).select("iteration").collect()} == {2}
    assert spark.read.parquet(path).count() == 5


def test_iterations_written_one_by_one_equal_one_write(spark):
    path = tempfile.mkdtemp(prefix="sink-") + "/out"
    write_snapshots(_rows(spark, [0, 1, 2, 3]), path)
    write_snapshots(_rows(spark, [0, 1, 2]), path, iterations=range(3))
    back = read_snapshots(spark, path).select("iteration", "reading_id", "v").collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, _rows(spark, [0, 1, 2]).collect()))


def test_snapshots_keep_out_of_other_folders(spark):
    path = tempfile.mkdtemp(prefix="sink-")
    _rows(spark, [0]).write.parquet(f"{path}/table")
    with pytest.raises(ValueError, match="holds more"):
        write_snapshots(_rows(spark, [0]), path)
    assert spark.read.parquet(f"{path}/table").count() == 5


def test_history_of_a_shorter_fit_leaves_no_later_iteration(spark, small, monkeypatch):
    out = tempfile.mkdtemp(prefix="history-")
    longer = standard.fit_history_table(spark, small, out).agg(F.max("iteration")).head()[0]
    monkeypatch.setattr("clusterframe.plans.common.MAX_ITER", 2)
    assert standard.fit_history_table(spark, small, out).agg(F.max("iteration")).head()[0] == 2 < longer
    assert spark.read.parquet(f"{out}/history").agg(F.max("iteration")).head()[0] == 2


def test_csv_writer_refuses_existing_target(spark):
    path = tempfile.mkdtemp(prefix="csv-")
    with pytest.raises(Exception):
        write_csv(_rows(spark, [0]), path)
