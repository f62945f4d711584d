"""Measurement text, label text and feed payloads."""

import math

from pyspark.sql import functions as F

from clusterframe.functions.labels import label_key
from clusterframe.functions.numbers import parse_decimal
from clusterframe.operators.points import MEASUREMENTS, readings_points
from clusterframe.operators.quality import quarantine


def test_parse_decimal(spark):
    cases = [
        ("1.5", 1.5), (" 1.5 ", 1.5), ("1e2", 100.0), ("5.10", 5.1), ("5.1e0", 5.1), ("-0.3", -0.3),
        ("51.0", 51.0), ("oops", None), ("", None), (None, None), ("5,1", None), ("5.1 cm", None),
        ("1.5d", None), ("NaN", "nan"), ("Infinity", math.inf), ("-Infinity", None), ("n/a", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()]
    for (text, want), value in zip(cases, got):
        if want == "nan":
            assert value is not None and math.isnan(value), text
        else:
            assert value == want, text


def test_points_read_each_measurement_once_to_check_and_once_to_keep(spark):
    raw = spark.createDataFrame([(1, "5.1", " 3.5\t", "1.4", "2e-1"), (2, "1e999", "1", "1", "1"), (3, "NaN", "1", "1", "1")],
                                ["reading_id", *MEASUREMENTS])
    points = readings_points(raw, keep=())
    assert [tuple(r) for r in points.collect()] == [(1, [5.1, 3.5, 1.4, 0.2])]
    assert points._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") <= 2 * len(MEASUREMENTS)


def test_label_key(spark):
    # Variants of one invented species name: case, padding, no-break space, decomposed accent.
    names = ["Cérvanthe minor", "  CÉRVANTHE   minor ", "Cérvanthe minor", "cérvanthe minor\t"]
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "s string")
    got = {r[0] for r in df.select(label_key(F.col("s"))).collect()}
    assert got == {"cérvanthe minor", None}


def test_quarantine_reasons(spark):
    # Made-up rows covering each outcome; reading 7 arrives three times.
    rows = [
        (1, "5.1", "3.5", "1.4", "0.2"),
        (2, None, "3.5", "1.4", "0.2"),
        (3, " ", "oops", "1.4", "0.2"),
        (4, "5,1", "3.5", "1.4", "0.2"),
        (5, "NaN", "3.5", "1.4", "0.2"),
        (6, "-1.0", "51.0", "1.4", "Infinity"),
        (7, "5.0", "3.0", "1.0", "0.1"),
        (7, "5.0", "3.0", "1.0", "0.1"),
        (7, "5.0", "3.0", "1.0", "0.1"),
    ]
    df = spark.createDataFrame(rows, "reading_id bigint, sepal_length string, sepal_width string, "
                                     "petal_length string, petal_width string")
    got = sorted((r["reading_id"], r["status"], r["reason"]) for r in quarantine(df).collect())
    assert got == [
        (1, "valid", None), (2, "quarantined", "missing"), (3, "quarantined", "missing"),
        (4, "quarantined", "unparsable"), (5, "quarantined", "not_finite"), (6, "quarantined", "not_finite"),
        (7, "quarantined", "duplicate"), (7, "quarantined", "duplicate"), (7, "valid", None),
    ]


def test_points_parse_each_measurement_once(spark):
    raw = spark.createDataFrame([(1, "5.1", "3", "1", "0")], ["reading_id", *MEASUREMENTS])
    plan = readings_points(raw, keep=())._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"RLIKE({name}#") for name in MEASUREMENTS] == [1, 1, 1, 1]
