"""Batched regularized least squares using the normal equations.

``sums`` holds each id's sufficient statistics, in order: the valid rating count, the rating-weighted sum of the
fixed side's factor vectors, and the upper triangle of their Gram matrix. These are additive across tasks and
batches. Matrices have one row per id, and a NaN row marks an id with no factor vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# With extremely large vectors, the regularization term alone would be lost to rounding, leaving the system singular.
_MIN_RELATIVE_RIDGE = 1e-13
# At this rank and above, each id has enough statistics that it is faster to sort the pairs by id before aggregating.
_MIN_RANK_FOR_SORTING = 4


def upper_triangle_indices(rank: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(rank) for j in range(i, rank)]


def sums_width(rank: int) -> int:
    return 1 + rank + rank * (rank + 1) // 2


def accumulate_normal_equations(
    target_idx: np.ndarray,
    n_targets: int,
    fixed_idx: np.ndarray,
    fixed_factors: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
) -> np.ndarray:
    """Compute sufficient statistics for ``n_targets`` ids from each (target, fixed) pair's rating count and total."""
    if fixed_factors.shape[1] < _MIN_RANK_FOR_SORTING:
        return np.column_stack(
            [
                np.bincount(target_idx, term, n_targets)
                for term in _iter_equation_terms(
                    fixed_idx, fixed_factors, counts, totals
                )
            ]
        )
    order = np.argsort(target_idx.astype(np.min_scalar_type(n_targets)), kind="stable")
    group_sizes = np.bincount(target_idx, minlength=n_targets)
    nonempty_idx = np.flatnonzero(group_sizes)
    sums = np.zeros((sums_width(fixed_factors.shape[1]), n_targets))
    group_starts = (np.cumsum(group_sizes) - group_sizes)[nonempty_idx]
    for row, term in zip(
        sums,
        _iter_equation_terms(
            fixed_idx[order], fixed_factors, counts[order], totals[order]
        ),
    ):
        row[nonempty_idx] = np.add.reduceat(term, group_starts)
    return sums.T


def _iter_equation_terms(
    fixed_idx: np.ndarray,
    fixed_factors: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the per-pair contributions to each sufficient statistic, in order."""
    has_factors = ~np.isnan(fixed_factors[:, 0])
    components = [
        np.where(has_factors, column, 0.0)[fixed_idx] for column in fixed_factors.T
    ]
    yield counts if has_factors.all() else counts * has_factors[fixed_idx]
    yield from (totals * component for component in components)
    for i, component in enumerate(components):
        weighted = counts * component
        yield from (weighted * other_component for other_component in components[i:])


def solve(sums: np.ndarray, rank: int, reg: float) -> np.ndarray:
    """Solve for each id's factor vector, minimizing squared error plus ``reg`` * rating count * squared L2 norm."""
    factors = np.full((len(sums), rank), np.nan)
    has_ratings = sums[:, 0] > 0
    counts, rhs, gram_upper = np.split(sums[has_ratings], [1, 1 + rank], axis=1)
    if rank == 1:
        factors[has_ratings] = rhs / (gram_upper + reg * counts)
        return factors
    lhs = np.empty((len(counts), rank, rank))
    rows, columns = np.triu_indices(rank)
    lhs[:, rows, columns] = lhs[:, columns, rows] = gram_upper
    ridge = np.maximum(
        reg * counts, _MIN_RELATIVE_RIDGE * gram_upper.max(axis=1, keepdims=True)
    )
    lhs += ridge[:, :, None] * np.eye(rank)
    factors[has_ratings] = np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]
    return factors
