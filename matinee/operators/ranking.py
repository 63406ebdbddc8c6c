"""Top-k ranking and deduplication to the latest row per key.

Spark applies the limit within each task before the shuffle, so a skewed group costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

LIST_LENGTH = 5


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with their 1-based rank in ``place``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with their 1-based rank in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the row with the greatest ``order_cols`` values. Nulls rank lowest."""
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(*map(desc, order_cols))
    )
    return (
        df.withColumn("recency", row_number).filter(col("recency") == 1).drop("recency")
    )
