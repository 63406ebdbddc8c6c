"""Queries that split, audit and summarize the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import (
    components,
    coverage,
    profiles,
    quality,
    sketches,
    time_split,
)
from matinee.plans import splitting
from matinee.queries.tables import Tables, create_scratch_warehouse


def split_ratings_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the oldest 60% of the ratings for training and the newest 40% for testing.

    A random split would leak future data into training. Split sizes are exact even when timestamps tie at the
    cutoff, and no data cleaning is applied. Two time-sorted copies of the ratings are also published.
    """
    return splitting.publish_split(
        Tables(spark, data_dir).ratings, create_scratch_warehouse(spark)
    )


def sort_ratings_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with its row numbers in ascending and descending time order.

    Ties are broken by user, movie and rating. Any time-based split is then a range of row numbers.
    """
    return time_split.add_time_positions(Tables(spark, data_dir).ratings)


def approx_split_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoff timestamps for training fractions from 10% to 90%.

    All cutoffs come from one sketch. Ratings in the same second are never split, so the exact row counts before and
    through each cutoff show how much tied timestamps shift the fraction.
    """
    return sketches.estimate_split_cutoffs(Tables(spark, data_dir).ratings)


def list_training_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users in the training set, numbered in id order.

    These are the users a fitted model can serve. Each row includes the user's training rating count.
    """
    return profiles.number_users(Tables(spark, data_dir).split.train)


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and users with out-of-range ratings, missing timestamps, unknown movies or duplicates.

    Training does not validate its input, so use this to catch data quality issues. The result always has one row
    per check plus one for the whole table. A rating can fail several checks.
    """
    tables = Tables(spark, data_dir)
    return quality.audit(tables.ratings, tables.movies)


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the test set has a user or movie that is absent from the training set.

    These ratings cannot be scored and are excluded from RMSE. The four output rows show how much RMSE covers.
    """
    return coverage.summarize_cold_start(Tables(spark, data_dir).split)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie graph in the training set.

    Factors are only determined relative to others in the same component, so scores across components are
    meaningless. Each user and movie is labeled with its component's smallest user id and sizes.
    """
    return components.find_rating_components(Tables(spark, data_dir).split.train)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating counts, mean, median and time range for every movie in the ratings or the catalog.

    Unrated movies have counts of 0, and rated movies missing from the catalog have no title.
    """
    tables = Tables(spark, data_dir)
    return profiles.compute_movie_statistics(tables.ratings, tables.movies)


def approx_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per movie, which is unaffected by duplicate ratings.

    The estimate is exact up to several thousand raters, with about 1% error above that. ``n_ratings`` is always exact.
    """
    return sketches.estimate_raters_per_movie(Tables(spark, data_dir).ratings)


def top_tags_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tags per movie by distinct user count.

    Tags are trimmed and compared case-insensitively. Each user counts once per tag, so repeats cannot inflate it.
    """
    return profiles.get_top_tags(Tables(spark, data_dir).tags)


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile for each user with rating and tag aggregates and their most-rated genre.

    Profiles help explain recommendations and segment users. Users with tags but no ratings are included.
    """
    tables = Tables(spark, data_dir)
    return profiles.build_user_profiles(tables.ratings, tables.tags, tables.movies)
