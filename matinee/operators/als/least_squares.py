"""Solve one side's factors from the other's, using a grouped sum and a small linear solve per id.

Sums are partially aggregated in each task before the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, when

from matinee.kernels.arrays import to_matrix, to_vectors
from matinee.kernels.normal_equations import solve, sums_width, upper_triangle_indices


def normal_equation_sums(
    rank: int,
    vector_col: str = "features",
    count_expr: str = "1D",
    total_expr: str = "rating",
) -> Column:
    """Aggregate an id's normal-equation sums over the rows where the other side's ``vector_col`` is not null.

    Each row represents ``count_expr`` ratings that sum to ``total_expr``; both are SQL expressions.
    """
    return _sum_terms(
        [
            f"IF({vector_col} IS NULL, 0, {count_expr})",
            *(f"{total_expr} * {vector_col}[{i}]" for i in range(rank)),
            *(
                f"{count_expr} * {vector_col}[{i}] * {vector_col}[{j}]"
                for i, j in upper_triangle_indices(rank)
            ),
        ]
    )


def merge_equation_sums(rank: int, sums_col: str = "sums") -> Column:
    """Aggregate the partial sums in ``sums_col`` by element-wise addition."""
    return _sum_terms(f"{sums_col}[{i}]" for i in range(sums_width(rank)))


def solve_normal_equations(sums: Column, rank: int, reg: float) -> Column:
    """Solve the regularized normal equations for a factor vector, or return null if the rating count is zero."""

    @arrow_udf("array<double>")
    def solve_batch(batch: pa.Array) -> pa.Array:
        return to_vectors(solve(to_matrix(batch), rank, reg))

    return when(rating_count(sums) > 0, solve_batch(sums))


def rating_count(sums: Column) -> Column:
    return sums[0].cast("bigint")


def _sum_terms(terms: Iterable[str]) -> Column:
    return expr(f"array({', '.join(f'coalesce(sum({term}), 0)' for term in terms)})")
