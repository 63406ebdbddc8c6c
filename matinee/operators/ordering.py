"""Distributed sorting and global row numbering."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from matinee.support.scratch import materialize

# monotonically_increasing_id() stores the row index in the lower 33 bits and the partition id in the upper bits.
_ROW_INDEX_BITS = 33


def sort_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally, breaking ties by source partition id so that skewed keys are spread across range partitions."""
    return (
        df.withColumn("origin", spark_partition_id())
        .orderBy(*order_by, "origin")
        .drop("origin")
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive 1-based row numbers, ordered by ``order_by``.

    The sorted rows are materialized with their partition id and row index, so the sampled range boundaries cannot
    change between actions. A row number is then the row index offset by the total size of all preceding partitions.
    """
    indexed = materialize(
        sort_rows(df, order_by).withColumn(output_col, monotonically_increasing_id()),
        "sorted",
    )
    partition_id = shiftright(output_col, _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return indexed.withColumn(
        output_col,
        partition_offset + col(output_col).bitwiseAND((1 << _ROW_INDEX_BITS) - 1),
    )
