"""Queries for non-personalized recommendations, which need no model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import popularity, sketches
from matinee.plans import lists
from matinee.queries.tables import Tables, create_scratch_warehouse


def publish_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five most-rated training movies as the default recommendations.

    These are served to cold-start users. A movie missing from the catalog is dropped, leaving a gap in the ranking.
    """
    tables = Tables(spark, data_dir)
    return lists.publish_popular_movies(
        tables.split.train, tables.movies, create_scratch_warehouse(spark)
    )


def newest_movies_default_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five latest releases as alternative default recommendations.

    The release year is parsed from the parentheses at the end of the title. Within a year, most-rated movies rank first.
    """
    tables = Tables(spark, data_dir)
    return lists.publish_newest_movies(
        tables.ratings, tables.movies, create_scratch_warehouse(spark)
    )


def popular_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-rated movies per genre.

    These are the default recommendations for users who selected a genre. A movie is ranked in each of its genres.
    """
    tables = Tables(spark, data_dir)
    return popularity.rank_popular_by_genre(tables.ratings, tables.movies)


def popular_movies_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-rated movies per month, with their positions in the previous month.

    This shows how quickly default recommendations go stale. ``previous_place`` is null for new entries.
    """
    tables = Tables(spark, data_dir)
    return popularity.rank_popular_by_month(tables.ratings, tables.movies)


def approx_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: movies with about 0.5% or more of all ratings, with estimated counts.

    A fixed-size sketch replaces exact per-movie counts. Every movie above 0.5% is reported, and none below 0.4%.
    """
    tables = Tables(spark, data_dir)
    return sketches.find_heavy_hitter_movies(tables.ratings, tables.movies)
