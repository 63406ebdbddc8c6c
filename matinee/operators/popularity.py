"""Non-personalized rankings that need no model: the most-rated and the newest movies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import add_months, asc, col, count, desc, explode, lag, when

from matinee.functions.catalog import genre_names, release_year
from matinee.functions.times import format_month, month_start
from matinee.operators.ranking import LIST_LENGTH, top_k, top_k_per_group


def count_ratings(ratings: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the ratings per group as ``n_ratings``, including duplicates."""
    return ratings.groupBy(*group_cols).agg(count("*").alias("n_ratings"))


def get_most_rated(counts: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` movies in ``counts`` by ``n_ratings``, with their rank in ``place``."""
    return top_k(counts, _popularity_order(), k)


def default_list(
    counts: DataFrame, movies: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the most-rated movies with their titles.

    Movies missing from the catalog cannot be displayed and are dropped, leaving gaps in ``place``.
    """
    top_movies = get_most_rated(counts, k).join(
        movies.select("movie_id", "title"), "movie_id"
    )
    return top_movies.select(
        "place", "movie_id", "title", *counts.drop("movie_id").columns
    )


def popular_movies(
    ratings: DataFrame, movies: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Build the default recommendation list from the given ratings."""
    return default_list(count_ratings(ratings, "movie_id"), movies, k)


def rank_popular_by_genre(
    ratings: DataFrame, movies: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` most-rated movies per genre."""
    movie_counts = count_ratings(ratings, "movie_id").join(movies, "movie_id")
    by_genre = movie_counts.withColumn("genre", explode(genre_names(col("genres"))))
    ranked = top_k_per_group(by_genre, ["genre"], _popularity_order(), k)
    return ranked.select("genre", "place", "movie_id", "title", "n_ratings")


def rank_popular_by_month(
    ratings: DataFrame, movies: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` most-rated movies per UTC month, with their rank in the previous month's top ``k``, if any."""
    counts = count_ratings(
        ratings, month_start(col("rated_at")).alias("month"), "movie_id"
    )
    movie_window = Window.partitionBy("movie_id").orderBy("month")
    in_previous_month = lag("month").over(movie_window) == add_months("month", -1)
    ranked = top_k_per_group(counts, ["month"], _popularity_order(), k).withColumn(
        "previous_place", when(in_previous_month, lag("place").over(movie_window))
    )
    return ranked.join(movies, "movie_id", "left").select(
        format_month(col("month")).alias("rated_month"),
        "place",
        "movie_id",
        "title",
        "n_ratings",
        "previous_place",
    )


def get_newest_movies(
    movies: DataFrame, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` movies by release year, then rating count. Titles without a year are excluded."""
    with_year = movies.withColumn("release_year", release_year(col("title"))).dropna(
        subset="release_year"
    )
    movie_counts = with_year.join(
        count_ratings(ratings, "movie_id"), "movie_id", "left"
    ).fillna(0, "n_ratings")
    ranked = top_k(movie_counts, [desc("release_year"), *_popularity_order()], k)
    return ranked.select("place", "movie_id", "title", "release_year", "n_ratings")


def _popularity_order() -> list[Column]:
    return [desc("n_ratings"), asc("movie_id")]
