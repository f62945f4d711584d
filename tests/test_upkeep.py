"""Type inference of CSV files, restarts, completed readings and the label review list."""

import datetime as dt
import tempfile

import numpy as np
import pytest

from clusterframe.operators.quality import fill_from_centers
from clusterframe.plans import quality
from clusterframe.sources.csv import column_types, ingest_inferred


def test_column_types_come_from_all_values(spark):
    # Values made up for the test: each column has one that decides its type.
    columns = {
        "whole": [" 7 ", "-3", None],
        "too_big": ["1", "99999999999999999999", "2"],
        "number": ["5.1e0", "NaN", "3"],
        "comma": ["5.1", "5,1", "3"],
        "day": ["2024-03-01", "", "2024-02-29"],
        "no_day": ["2024-03-01", "2023-02-29", None],
        "moment": ["2024-03-01T10:00:00.000001Z", "2024-03-01T10:00:00Z", None],
        "mixed": ["2024-03-01T10:00:00Z", "2024-03-01", None],
        "empty.one": [None, "", None],
    }
    texts = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` string" for c in columns))
    found = {r["column_name"]: (r["position"], r["data_type"], r["n_values"]) for r in column_types(texts).collect()}
    kinds = ["bigint", "double", "double", "string", "date", "string", "timestamp", "string", "string"]
    counts = [2, 3, 3, 3, 2, 2, 2, 2, 0]
    assert found == {c: (i, kind, n) for i, (c, kind, n) in enumerate(zip(columns, kinds, counts))}


def test_ingest_loads_the_types_found(spark):
    folder = tempfile.mkdtemp(prefix="inferred-")
    for name, line in (("a", '1 ;"x;y";2024-03-01'), ("b", "2;;2024-03-02")):
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write(f"id;label;day\n{line}\n")
    ingest_inferred(spark, folder, f"{folder}-table", sep=";")
    table = spark.read.parquet(f"{folder}-table")
    assert dict(table.dtypes) == {"id": "bigint", "label": "string", "day": "date"}
    assert sorted(map(tuple, table.collect())) == [(1, "x;y", dt.date(2024, 3, 1)), (2, None, dt.date(2024, 3, 2))]


def test_missing_measurements_come_from_the_nearest_center(spark):
    readings = [
        (1, "1.0", "1", "1", "1"),
        (1, "1.0", "1", "1", "1"),
        (2, "9", None, "oops", "NaN"),
        (3, None, "Infinity", "", "n/a"),
        (4, "5", None, None, None),
        (5, "900", "2", "2", None),
    ]
    table = spark.createDataFrame(readings, "reading_id bigint, " + ", ".join(
        f"{c} string" for c in ("sepal_length", "sepal_width", "petal_length", "petal_width")))
    found = fill_from_centers(table, [[0.0, 1.0, 2.0, 3.0], [10.0, 11.0, 12.0, 13.0]])
    assert sorted(map(tuple, found.collect())) == [
        (1, [1.0, 1.0, 1.0, 1.0], 0, 0),
        (2, [9.0, 11.0, 12.0, 13.0], 3, 1),
        (4, [5.0, 1.0, 2.0, 3.0], 3, 0),
        (5, [900.0, 2.0, 2.0, 13.0], 1, 1),
    ]


def _survey(spark, readings, updates):
    base = tempfile.mkdtemp(prefix="survey-")
    columns = "reading_id bigint, sepal_length string, sepal_width string, petal_length string, petal_width string, species string"
    rows = [(i, str(v), "0", "0", "0", species) for i, v, species in readings]
    spark.createDataFrame(rows, columns).write.parquet(f"{base}/plant_readings.parquet")
    kinds = "update_id bigint, reading_id bigint, action string, species string, updated_at timestamp"
    spark.createDataFrame(updates, kinds).write.parquet(f"{base}/label_updates.parquet")
    classes = [("field4", 0, "Aster alba"), ("field4", 1, "Brome nova")]
    spark.createDataFrame(classes, "scheme string, position int, class_name string").write.parquet(
        f"{base}/species_classes.parquet")
    return base


def test_label_review_list(spark):
    day = dt.datetime(2024, 3, 1)
    readings = [(1, 0, "Aster alba"), (2, 0, " ASTER alba "), (3, 0, None), (4, 10, "Brome nova"), (5, 10, "Brome nova"),
                (6, 10, "Brome nova"), (7, 9, "??"), (8, 1, "Aster alba"), (8, 1, "Aster alba")]
    updates = [(70, 8, "set", "brome nova", day), (71, 5, "clear", None, day)]
    found = quality.label_review_list(spark, _survey(spark, readings, updates)).collect()
    # Means: Aster alba 0; Brome nova (10 + 10 + 1) / 3 = 7.
    assert [tuple(r) for r in found] == [(8, "Brome nova", "Aster alba", 36.0, 1.0, 70)]
    assert quality.label_review_list(spark, _survey(spark, [(1, 0, "??")], [])).count() == 0
