"""Arithmetic on factor vectors stored as ``ARRAY<DOUBLE>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    expr,
    hypot,
    lit,
    transform,
    zip_with,
)

_MAX_UNROLLED_RANK = 64


def dot(left: str, right: str, rank: int) -> Column:
    """Compute the dot product of two vector columns of dimension ``rank``; null if either vector is null.

    The expression is unrolled for low ranks so that it stays within whole-stage codegen.
    """
    if rank > _MAX_UNROLLED_RANK:
        return _array_sum(zip_with(left, right, lambda a, b: a * b))
    return expr(
        " + ".join(["0D", *(f"{left}[{i}] * {right}[{i}]" for i in range(rank))])
    )


def is_zero_vector(vector: Column) -> Column:
    return (array_min(vector) == 0) & (array_max(vector) == 0)


def length(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), hypot)


def l2_normalize(vector: Column) -> Column:
    """Scale a non-zero vector to unit L2 norm, so that dot products equal cosine similarities."""
    return aggregate(
        vector, lit(0.0), hypot, lambda norm: transform(vector, lambda x: x / norm)
    )


def _array_sum(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)
