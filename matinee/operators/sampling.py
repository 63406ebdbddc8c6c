"""Deterministic sampling, used to estimate the error of approximate searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64


def sample_by_hash(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Sample about ``fraction`` of the rows by hashing ``key``, so the result is independent of partitioning."""
    normalized_hash = xxhash64(key, lit("probe")) / 2.0**64 + 0.5
    return df.filter(normalized_hash <= fraction)
