"""Chronological ordering of ratings and the time-based train/test split."""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matinee.operators.ordering import add_row_numbers
from matinee.operators.slicing import TotalOrder

TRAIN_SHARE = 0.6
TIME_ORDER = ("rated_at", "user_id", "movie_id", "rating")
RATING_COLUMNS = ("user_id", "movie_id", "rating")

_EXPECTED_TIME_BOUNDS = (0, 2**31 - 1)


def build_time_order(ratings: DataFrame) -> TotalOrder:
    """Order ratings from oldest to newest. The other columns break ties, so every split is deterministic."""
    return TotalOrder(
        ratings.select(*RATING_COLUMNS, "rated_at"), TIME_ORDER, _EXPECTED_TIME_BOUNDS
    )


class TimeSplit:
    """A split that uses the oldest ``train_share`` of the ratings for training and the rest for testing.

    Models are therefore evaluated on ratings that follow their training data. Both sizes are computed with exact
    fractions and rounded down, so at most one row between the two sets is left unused.
    """

    def __init__(self, ratings: DataFrame, train_share: float = TRAIN_SHARE):
        if not 0 <= train_share <= 1:
            raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
        train_fraction = Fraction(str(train_share))
        self._order = build_time_order(ratings)
        n_rows = self._order.size
        self.n_train = int(n_rows * train_fraction)
        self.n_test = int(n_rows * (1 - train_fraction))
        self._slices = {
            "train": (0, self.n_train),
            "test": (n_rows - self.n_test, n_rows),
        }
        self._order.locate([self.n_train, n_rows - self.n_test])

    @cached_property
    def train(self) -> DataFrame:
        return self._order.slice(*self._slices["train"])

    @cached_property
    def test(self) -> DataFrame:
        return self._order.slice(*self._slices["test"])

    @cached_property
    def labelled(self) -> DataFrame:
        """The train and test rows from a single scan, labelled by ``split_name``."""
        return self._order.label("split_name", self._slices)


def add_time_positions(ratings: DataFrame) -> DataFrame:
    """Add each rating's row number in ascending (``pos_asc``) and descending (``pos_desc``) time order."""
    numbered = add_row_numbers(ratings, TIME_ORDER, "pos_asc")
    pos_desc = numbered.count() + 1 - col("pos_asc")
    return numbered.select(
        "pos_asc", pos_desc.alias("pos_desc"), *RATING_COLUMNS, "rated_at"
    )
