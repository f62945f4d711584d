"""Column expressions: number parsing, label cleaning and vector arithmetic."""

from clusterframe.functions.labels import clean_label, label_key
from clusterframe.functions.numbers import is_finite, parse_decimal
from clusterframe.functions.vectors import (
    centers_literal,
    nearest_center,
    seed_order_key,
    sq_distance,
    sq_distance_to,
    valid_vector,
)

__all__ = [
    "centers_literal",
    "clean_label",
    "is_finite",
    "label_key",
    "nearest_center",
    "parse_decimal",
    "seed_order_key",
    "sq_distance",
    "sq_distance_to",
    "valid_vector",
]
