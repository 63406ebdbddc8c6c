"""Fit factor models from a deterministic initialization, warm-start saved models, and fold in new users."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matinee.kernels.normal_equations import sums_width
from matinee.operators.als.broadcast_solver import BroadcastSolver
from matinee.operators.als.join_solver import JoinSolver
from matinee.operators.als.least_squares import (
    rating_count,
    normal_equation_sums,
    solve_normal_equations,
)
from matinee.operators.als.solver import (
    TEST_PERIOD,
    TRAIN_PERIOD,
    FitState,
    Solver,
    aggregate_hot_user_pairs,
    union_as_periods,
    aggregate_rating_pairs,
)
from matinee.operators.joins import lookup_join
from matinee.operators.model import FactorModel
from matinee.operators.time_split import RATING_COLUMNS
from matinee.support.frames import create_local_df

UPDATE_REG = 0.1
MAX_MOVIE_SUMS_SETTING = "spark.matinee.als.maxMovieSums"

_DEFAULT_MAX_MOVIE_SUMS = 16_000_000

ModelWriter = Callable[[FactorModel], FactorModel]


@dataclass(frozen=True)
class AlsParams:
    """Hyperparameters for one ALS fit: rank, regularization strength and number of iterations."""

    rank: int = 1
    reg: float = 0.01
    iterations: int = 10

    def __post_init__(self) -> None:
        if self.iterations < 1:
            raise ValueError(
                f"a fit needs at least one iteration, not {self.iterations}"
            )


def create_solver(ratings: DataFrame, fits: Sequence[FitState]) -> Solver:
    """Create a solver for period-tagged ratings, using broadcast if the movie sums of all ``fits`` are within the limit."""
    max_sums = int(
        ratings.sparkSession.conf.get(
            MAX_MOVIE_SUMS_SETTING, str(_DEFAULT_MAX_MOVIE_SUMS)
        )
    )
    max_movies = max_sums // sum(sums_width(fit.rank) for fit in fits)
    movie_counts = ratings.groupBy("movie_id").count().limit(max_movies + 1).toArrow()
    if len(movie_counts) <= max_movies:
        n_ratings = int(np.sum(movie_counts["count"]))
        return BroadcastSolver(
            aggregate_hot_user_pairs(ratings, n_ratings),
            np.sort(movie_counts["movie_id"]),
            n_ratings,
        )
    return JoinSolver(aggregate_rating_pairs(ratings))


def fit(
    ratings: DataFrame,
    params: AlsParams = AlsParams(),
    writer: ModelWriter = FactorModel.materialize,
) -> FactorModel:
    """Fit one model, persist it with ``writer`` and return the persisted model.

    Each iteration solves all movie factors from the user factors, then all user factors from those movie factors.
    """
    initial_states = [FitState(params.rank, params.reg)]
    with create_solver(union_as_periods(ratings), initial_states) as solver:
        [final_state] = solver.iterate(initial_states, params.iterations)
        return writer(solver.model(final_state))


def refit(
    ratings: DataFrame,
    movies: DataFrame,
    params: AlsParams,
    writer: ModelWriter = FactorModel.materialize,
) -> FactorModel:
    """Warm-start a model from the factors in ``movies``, persist it with ``writer`` and return the persisted model.

    Each iteration solves all users, then all movies. New users and movies are added as soon as a rating links
    them to an id that has factors. Unrated movies keep their existing factors.
    """
    initial_state = FitState(params.rank, params.reg)
    with create_solver(union_as_periods(ratings), [initial_state]) as solver:
        [penultimate_state] = solver.iterate(
            [solver.resume(initial_state, movies)], params.iterations - 1
        )
        updated_movies = solver.movies(*solver.advance([penultimate_state]))
        unrated_movies = movies.join(updated_movies, "movie_id", "left_anti")
        return writer(
            FactorModel(
                solver.users(penultimate_state),
                updated_movies.unionByName(unrated_movies),
            )
        )


def compute_learning_curve(
    train: DataFrame, test: DataFrame, params: AlsParams, tolerance: float
) -> DataFrame:
    """Return train and test RMSE per iteration, stopping early once train RMSE changes by less than ``tolerance``."""
    fits = [FitState(params.rank, params.reg)]
    curve: list[dict] = []
    with create_solver(union_as_periods(train, test), fits) as solver:
        for iteration in range(1, params.iterations + 1):
            fits = solver.advance(fits)
            [errors] = solver.errors(fits)
            train_rmse = errors[TRAIN_PERIOD].rmse
            if train_rmse is None:
                break
            curve.append(
                {
                    "round_no": iteration,
                    "train_rmse": train_rmse,
                    "test_rmse": errors[TEST_PERIOD].rmse,
                }
            )
            if iteration > 1 and abs(train_rmse - curve[-2]["train_rmse"]) < tolerance:
                break
    return create_local_df(
        train.sparkSession, curve, "round_no INT, train_rmse DOUBLE, test_rmse DOUBLE"
    )


def compute_new_user_sums(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Compute normal-equation ``sums`` for users not in the model, from their ratings of the model's movies."""
    new_user_ratings = lookup_join(
        ratings.select(*RATING_COLUMNS),
        model.users.select("user_id"),
        "user_id",
        "left_anti",
    )
    return compute_user_sums(new_user_ratings, model)


def compute_user_sums(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Compute normal-equation ``sums`` for all users in ``ratings``, from their ratings of the model's movies."""
    ratings_with_factors = lookup_join(ratings, model.movies, "movie_id", "inner")
    return ratings_with_factors.groupBy("user_id").agg(
        normal_equation_sums(model.rank).alias("sums")
    )


def with_user_vectors(sums: DataFrame, rank: int, reg: float = UPDATE_REG) -> DataFrame:
    """Add ``features`` and ``n_ratings`` columns derived from each row's ``sums``."""
    sums_col = col("sums")
    return sums.withColumns(
        {
            "features": solve_normal_equations(sums_col, rank, reg),
            "n_ratings": rating_count(sums_col),
        }
    )


def fold_in(
    ratings: DataFrame, model: FactorModel, reg: float = UPDATE_REG
) -> DataFrame:
    """Compute factors for users not in the model, holding the movie factors fixed."""
    return with_user_vectors(
        compute_new_user_sums(ratings, model), model.rank, reg
    ).drop("sums")
