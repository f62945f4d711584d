"""Cleaning of free-text species labels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _clean_one(value):
    if value is None:
        return None
    # str.split() splits on every run of Unicode white space, no-break space included.
    return " ".join(unicodedata.normalize("NFC", value).split())


@pandas_udf(T.StringType())
def _clean_series(values: pd.Series) -> pd.Series:
    return values.map(_clean_one, na_action="ignore")


def clean_label(label: Column) -> Column:
    """NFC-normalise, trim and collapse white space (no-break space included).

    Spark SQL has no Unicode normaliser, so this runs as an Arrow-batched
    pandas UDF; it is applied only to label columns.
    """
    return _clean_series(label)


def label_key(label: Column) -> Column:
    """Comparison key of a label: cleaned and lower-cased."""
    return F.lower(clean_label(label))
