"""Parsing of hand-keyed measurement text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, white space around it allowed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
#: Finds what texts of digits and points alone lack, such as a unit or a decimal comma.
NOT_PLAIN = r"[^0-9.]"
WHITE_SPACE = " \t\n\x0b\f\r"


def parse_decimal(text: Column) -> Column:
    """Text to double without ever failing.

    Surrounding white space is ignored.  A decimal number with optional sign and
    exponent is read as such ('5.10' and '5.1e0' give 5.1); the words 'NaN' and
    'Infinity' give NaN and +infinity; anything else ('5,1', '5.1 cm', words,
    empty text) and null give null.

    One pattern search and one cast read a number; the cast itself ignores white
    space around it.  Only other texts are trimmed.
    """
    word = F.btrim(text, F.lit(WHITE_SPACE))
    return (
        F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
        .when(word == F.lit("NaN"), F.lit(float("nan")))
        .when(word == F.lit("Infinity"), F.lit(float("inf")))
        .otherwise(F.lit(None).cast("double"))
    )


def is_finite(x: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite.

    NaN is above infinity in Spark's order, so one comparison tells; ``x`` stands
    here once, since filters evaluate it wherever it stands.
    """
    return F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))
