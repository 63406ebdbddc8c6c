"""Cold-start and coverage reports for users and movies missing from the training set or the model's vectors."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from matinee.functions.vectors import is_zero_vector
from matinee.operators.joins import add_membership_flag
from matinee.operators.model import FactorModel, union_users_and_movies
from matinee.operators.popularity import count_ratings
from matinee.operators.time_split import TimeSplit
from matinee.support.frames import create_local_df
from matinee.support.sizing import materialize_for_size_estimate


def get_distinct_ids(ratings: DataFrame, key: str) -> DataFrame:
    """Return the distinct user or movie IDs in the ratings, materialized for use in lookup joins."""
    return materialize_for_size_estimate(ratings.select(key).distinct(), "ids")


def count_ratings_by_entity(ratings: DataFrame) -> DataFrame:
    """Return ``n_ratings`` for every user and movie, keyed by ``side`` and ``entity_id``."""
    return union_users_and_movies(
        count_ratings(ratings, "user_id"), count_ratings(ratings, "movie_id")
    )


def summarize_cold_start(split: TimeSplit) -> DataFrame:
    """Summarize the test set by whether the user and movie occur in the training set. Always returns four rows."""
    flag_columns = ["user_known", "movie_known"]
    test_df = split.test.select("user_id", "movie_id")
    for key, flag_column in zip(["user_id", "movie_id"], flag_columns):
        test_df = add_membership_flag(
            test_df, get_distinct_ids(split.train, key), key, flag_column
        )
    counts = test_df.groupBy(*flag_columns).agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
    )
    combinations = [
        dict(zip(flag_columns, values)) for values in product([True, False], repeat=2)
    ]
    report = create_local_df(
        test_df.sparkSession, combinations, "user_known BOOLEAN, movie_known BOOLEAN"
    ).join(counts, flag_columns, "left")
    return report.fillna(0).withColumn(
        "row_share", try_divide("n_rows", lit(split.n_test))
    )


def find_coverage_gaps(train: DataFrame, model: FactorModel) -> DataFrame:
    """Return users and movies with a missing vector, a zero vector or no training rows, labelled by ``problem``."""
    vectors = model.vectors().select(
        "side", "entity_id", is_zero_vector(col("features")).alias("is_zero")
    )
    problem = (
        when(col("is_zero").isNull(), "no_vector")
        .when(col("n_ratings").isNull(), "not_in_training")
        .when(col("is_zero"), "zero_vector")
    )
    joined = count_ratings_by_entity(train).join(vectors, ["side", "entity_id"], "full")
    gaps = joined.select(
        "side",
        "entity_id",
        problem.alias("problem"),
        zeroifnull("n_ratings").alias("n_ratings"),
    )
    return gaps.filter(col("problem").isNotNull())
