"""ALS solver for catalogs of any size. User and movie factors are both kept in DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, cos, inline, lit, pmod, struct, when

from matinee.functions.vectors import dot
from matinee.kernels.rating_blocks import INIT_ANGLE_MODULUS
from matinee.operators.als.least_squares import (
    normal_equation_sums,
    solve_normal_equations,
)
from matinee.operators.als.solver import FitState, Solver
from matinee.operators.joins import lookup_join
from matinee.support.scratch import materialize


class JoinSolver(Solver):
    """Runs each half-iteration as a salted join and a grouped sum, materializing the result to truncate the lineage.

    All fits share that join: the factors of fit ``i`` are in the columns ``user_i`` and ``movie_i``.
    """

    def __init__(self, pairs: DataFrame):
        self._pairs = materialize(pairs, "pairs")

    def resume(self, fit: FitState, movies: DataFrame) -> FitState:
        return replace(fit, movies=movies.select("movie_id", "features"))

    def advance(self, fits: Sequence[FitState]) -> list[FitState]:
        if fits[0].movies is None:
            pairs_with_users = self._pairs.withColumns(
                {f"user_{i}": _initial_vector(fit.rank) for i, fit in enumerate(fits)}
            )
        else:
            pairs_with_users = lookup_join(
                self._pairs, self._users(fits), "user_id", "inner"
            )
        movies = _solve_factors(pairs_with_users, fits, "movie", given="user")
        return [
            replace(fit, movies=_select_fit_factors(movies, "movie", i))
            for i, fit in enumerate(fits)
        ]

    def movies(self, fit: FitState) -> DataFrame:
        return fit.movies

    def users(self, fit: FitState) -> DataFrame:
        return _select_fit_factors(self._users([fit]), "user", 0)

    def _partial_errors(self, fits: Sequence[FitState]) -> DataFrame:
        def build_error_struct(i: int) -> Column:
            prediction = dot(f"user_{i}", f"movie_{i}", fits[i].rank)
            n = col("n")
            squared_error = col("squares") + prediction * (
                n * prediction - 2 * col("total")
            )
            return struct(
                lit(i).alias("fit"),
                "period",
                n.alias("n_scored"),
                squared_error.alias("total_error"),
            )

        pairs_with_factors = lookup_join(
            self._with_movies(fits), self._users(fits), "user_id", "inner"
        )
        return pairs_with_factors.select(
            inline(array(*map(build_error_struct, range(len(fits)))))
        ).dropna(subset="total_error")

    def _with_movies(self, fits: Sequence[FitState]) -> DataFrame:
        factor_dfs = (
            fit.movies.toDF("movie_id", f"movie_{i}") for i, fit in enumerate(fits)
        )
        movie_factors = reduce(
            lambda left, right: left.join(right, "movie_id", "full"), factor_dfs
        )
        return lookup_join(self._pairs, movie_factors, "movie_id", "inner")

    def _users(self, fits: Sequence[FitState]) -> DataFrame:
        return _solve_factors(self._with_movies(fits), fits, "user", given="movie")


def _initial_vector(rank: int) -> Column:
    angle = pmod("user_id", lit(INIT_ANGLE_MODULUS))
    return array(*(cos(angle * i) for i in range(rank)))


def _solve_factors(
    pairs: DataFrame, fits: Sequence[FitState], side: str, given: str
) -> DataFrame:
    """Solve every fit's factors for one ``side``, from pairs that include the fixed factors of the ``given`` side."""
    masked_factors, sums, solved_factors = {}, [], {}
    for i, fit in enumerate(fits):
        target_col = f"{side}_{i}"
        fixed_col = f"{given}_{i}"
        masked_factors[fixed_col] = when(
            col("period") <= fit.last_period, col(fixed_col)
        )
        sums.append(
            normal_equation_sums(fit.rank, fixed_col, "n", "total").alias(target_col)
        )
        solved_factors[target_col] = solve_normal_equations(
            col(target_col), fit.rank, fit.reg
        )
    return materialize(
        pairs.withColumns(masked_factors)
        .groupBy(f"{side}_id")
        .agg(*sums)
        .withColumns(solved_factors),
        "vectors",
    )


def _select_fit_factors(factors: DataFrame, side: str, fit_index: int) -> DataFrame:
    return factors.select(
        f"{side}_id", col(f"{side}_{fit_index}").alias("features")
    ).dropna()
