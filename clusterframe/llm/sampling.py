"""Fixed pseudo-random samples of a bounded number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_limit(share: float) -> int:
    """The 64-bit hash up to which ``share`` of all hashes lie, however small the share."""
    return min(2**63 - 1, int(share * 2**64) - 2**63)


def sampled(table: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``table``, always the same for the same keys; all if there are fewer."""
    share = rows / max(1, table.count())
    return table if share >= 1 else table.where(F.xxhash64(key) <= F.lit(hash_limit(share)))
