"""Survey CSV files: text scans, typed scans and the typed readings table.

Files have a header line; fields holding the delimiter, a quote or a line
break are quoted, with quotes doubled inside.  Values are read exactly as
written (no trimming) and an empty field reads as null.  Quoted line breaks
make a file unsplittable, so parallelism comes from the number of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterframe.functions.numbers import parse_decimal
from clusterframe.operators.points import MEASUREMENTS, cast_features

# Timestamps in the files: ISO 8601 with fraction and zone offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
}

# Declared schema of the raw readings table.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        *[T.StructField(m, T.StringType()) for m in MEASUREMENTS],
        T.StructField("species", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)


def _reader(spark: SparkSession, sep: str):
    return spark.read.options(**CSV_OPTIONS).option("sep", sep).option("mode", "PERMISSIVE")


def read_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Every column as text, named by the header; one row per data line."""
    return _reader(spark, sep).option("inferSchema", "false").csv(path)


def read_typed_csv(spark: SparkSession, path: str, columns: Sequence[str], sep: str = ",",
                   measurements: Sequence[str] = MEASUREMENTS, id_col: str = "reading_id") -> DataFrame:
    """Scan with a declared schema: ids as bigint, measurements as double, the rest as text.

    Measurements are read as text and parsed by ``parse_decimal``, so
    malformed numbers become null instead of failing the row.
    """
    schema = T.StructType(
        [T.StructField(c, T.LongType() if c == id_col else T.StringType()) for c in columns]
    )
    df = _reader(spark, sep).schema(schema).csv(path)
    return cast_features(df, [m for m in measurements if m in columns])


def read_readings_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """The readings files typed by their declared schema, measurements parsed to double."""
    df = _reader(spark, sep).schema(READINGS_SCHEMA).csv(path)
    return cast_features(df)


def _fits(value: Column) -> dict[str, Column]:
    """Whether a text is a value of each type, in the order in which types are tried."""
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    return {
        "bigint": trimmed.rlike(r"^[+-]?[0-9]+$") & trimmed.try_cast("bigint").isNotNull(),
        "double": parse_decimal(value).isNotNull(),
        "date": value.rlike(r"^\d{4}-\d{2}-\d{2}$") & value.try_cast("date").isNotNull(),
        "timestamp": value.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}") & value.try_cast("timestamp").isNotNull(),
    }


def column_types(texts: DataFrame) -> DataFrame:
    """Type of every text column, found from all its values in one aggregation.

    Returns column_name, position (from 0), data_type and n_values, the non-empty
    fields.  The type is the first of bigint, double, date and timestamp that fits
    every value; a column with any other value, or with none, is a string.
    """
    aggs, rows = [], []
    for i, name in enumerate(texts.columns):
        value = texts[f"`{name.replace('`', '``')}`"]
        value = F.when(value != "", value)
        aggs.append(F.count(value).alias(f"n{i}"))
        kind = F.when(F.col(f"n{i}") == 0, "string")
        for type_name, fits in _fits(value).items():
            aggs.append(F.bool_and(F.when(value.isNotNull(), fits)).alias(f"{type_name}{i}"))
            kind = kind.when(F.col(f"{type_name}{i}"), type_name)
        kind = kind.otherwise("string").alias("data_type")
        rows.append(F.struct(F.lit(name).alias("column_name"), F.lit(i).alias("position"), kind, F.col(f"n{i}").alias("n_values")))
    return texts.agg(*aggs).select(F.inline(F.array(*rows)))


def ingest_inferred(spark: SparkSession, csv_path: str, table_path: str, sep: str = ",") -> DataFrame:
    """Load CSV files without a declared schema into a new Parquet table; returns its ``column_types``."""
    texts = read_csv(spark, csv_path, sep)
    found = column_types(texts).collect()
    typed = []
    for row in found:
        name, kind = row["column_name"], row["data_type"]
        value = texts[f"`{name.replace('`', '``')}`"]
        if kind == "double":
            value = parse_decimal(value)
        elif kind != "string":
            value = F.regexp_replace(value, r"^\s+|\s+$", "").try_cast(kind)
        typed.append(value.alias(name))
    texts.select(*typed).write.mode("errorifexists").parquet(table_path)
    return spark.createDataFrame(found, "column_name string, position int, data_type string, n_values bigint")


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as survey CSV files (null and empty text both as an empty field).

    The target must not exist yet.
    """
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("sep", sep).csv(path)


def ingest_readings(spark: SparkSession, csv_path: str, table_path: str, sep: str = ",") -> DataFrame:
    """Load delivered CSV files into a new typed readings Parquet table and return it."""
    typed = read_readings_csv(spark, csv_path, sep)
    typed.write.mode("errorifexists").parquet(table_path)
    return spark.read.parquet(table_path).select(*[F.col(f.name) for f in READINGS_SCHEMA.fields])
