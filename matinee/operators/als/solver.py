"""ALS solver interface: train and evaluate several fits in shared passes over the ratings.

Ratings have a zero-based ``period``. A fit trains on the periods up to its ``last_period`` and is evaluated per
period, so training and test errors, or all folds of a backtest, are computed from one set of user-movie pairs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from matinee.operators.evaluation import ErrorMetrics, rmse_from_totals
from matinee.operators.joins import lookup_join
from matinee.operators.model import FactorModel
from matinee.operators.time_split import RATING_COLUMNS
from matinee.support.frames import union_all
from matinee.support.scratch import materialize

TRAIN_PERIOD, TEST_PERIOD = 0, 1

_BUSY_RATINGS = 100_000
_HOT_USER_SAMPLE_THRESHOLD = 50


@dataclass(frozen=True)
class FitState:
    """The hyperparameters and current movie vectors of a fit, in a solver-specific representation.

    If ``movies`` is None, training starts from user vectors whose first element is 1 and whose remaining
    elements are derived from the user ID, which makes the model deterministic.
    """

    rank: int
    reg: float
    last_period: int = TRAIN_PERIOD
    movies: np.ndarray | DataFrame | None = None

    def __post_init__(self) -> None:
        if self.rank < 1 or self.reg <= 0:
            raise ValueError(
                f"rank and regularization must be positive, not {self.rank} and {self.reg}"
            )


class Solver(ABC):
    """Base class for ALS solvers. Use as a context manager, and save any vectors you need before it exits."""

    @abstractmethod
    def resume(self, fit: FitState, movies: DataFrame) -> FitState:
        """Return the fit with its movie vectors loaded from ``movies`` (``movie_id`` and ``features``)."""

    @abstractmethod
    def advance(self, fits: Sequence[FitState]) -> list[FitState]:
        """Run one ALS iteration per fit, solving for users and then movies. All fits must start together."""

    @abstractmethod
    def movies(self, fit: FitState) -> DataFrame:
        """Return the fit's movie vectors as a DataFrame."""

    @abstractmethod
    def users(self, fit: FitState) -> DataFrame:
        """Solve for the user vectors given the fit's movie vectors."""

    @abstractmethod
    def _partial_errors(self, fits: Sequence[FitState]) -> DataFrame:
        """Return partial aggregates with columns ``fit`` (its index), ``period``, ``n_scored`` and ``total_error``."""

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        return None

    def iterate(self, fits: Sequence[FitState], iterations: int) -> list[FitState]:
        for _ in range(iterations):
            fits = self.advance(fits)
        return list(fits)

    def model(self, fit: FitState) -> FactorModel:
        return FactorModel(self.users(fit), self.movies(fit))

    def errors(self, fits: Sequence[FitState]) -> list[Mapping[int, ErrorMetrics]]:
        """Return the error metrics of each fit, keyed by period."""
        n_scored = F.sum("n_scored").cast("bigint")
        total_error = greatest(F.sum("total_error"), lit(0.0))
        metrics_df = (
            self._partial_errors(fits)
            .groupBy("fit", "period")
            .agg(n_scored, rmse_from_totals(total_error, n_scored))
        )
        errors = [defaultdict(ErrorMetrics) for _ in fits]
        for fit_index, period, *metrics in metrics_df.collect():
            errors[fit_index][period] = ErrorMetrics(*metrics)
        return errors


def union_as_periods(*rating_dfs: DataFrame) -> DataFrame:
    """Union ratings DataFrames, assigning each a consecutive ``period`` number."""
    return union_all(
        df.select(*RATING_COLUMNS, lit(i).alias("period"))
        for i, df in enumerate(rating_dfs)
    )


def aggregate_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Aggregate to one row per user, movie and period, so the catalog size bounds the rows of even a hot user.

    The count (``n``), sum (``total``) and sum of squares (``squares``) are sufficient statistics for least squares.
    """
    rating = col("rating")
    return ratings.groupBy("user_id", "movie_id", "period").agg(
        count("*").cast("double").alias("n"),
        F.sum(rating).alias("total"),
        F.sum(rating * rating).alias("squares"),
    )


def aggregate_hot_user_pairs(ratings: DataFrame, n_ratings: int) -> DataFrame:
    """Return rows that sum to the result of ``aggregate_rating_pairs``, shuffling and aggregating only hot users.

    Other users already have few rows. Sampling only affects which rows are aggregated; every rating is included.
    """
    if n_ratings <= _BUSY_RATINGS:
        return aggregate_rating_pairs(ratings)
    sample_counts = (
        ratings.select("user_id")
        .sample(_HOT_USER_SAMPLE_THRESHOLD / _BUSY_RATINGS, seed=0)
        .groupBy("user_id")
        .count()
    )
    hot_users = materialize(
        sample_counts.filter(col("count") >= _HOT_USER_SAMPLE_THRESHOLD).select(
            "user_id"
        ),
        "busy-accounts",
    )
    hot_user_pairs = aggregate_rating_pairs(
        lookup_join(ratings, hot_users, "user_id", "left_semi")
    )
    rating = col("rating")
    other_ratings = lookup_join(ratings, hot_users, "user_id", "left_anti")
    return hot_user_pairs.union(
        other_ratings.select(
            "user_id", "movie_id", "period", lit(1.0), rating, rating * rating
        )
    )
