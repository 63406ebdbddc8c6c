"""Per-movie and per-user summaries, displayed alongside recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    size,
    when,
)

from matinee.functions.catalog import folded_tag, genre_names
from matinee.operators.joins import lookup_join
from matinee.operators.ordering import add_row_numbers
from matinee.operators.popularity import count_ratings
from matinee.operators.ranking import LIST_LENGTH, top_k_per_group
from matinee.support.sizing import estimate_size_bytes

# A few hundred thousand movies: small enough for a task to hold the movie ids of a user who has rated them all.
_SMALL_CATALOG_BYTES = 16 << 20


def compute_movie_statistics(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating counts, mean, exact median and time range for every movie that is rated or in the catalog.

    The median is derived from each movie's histogram of rating values, which avoids sorting its individual ratings.
    """
    histogram = ratings.groupBy("movie_id", "rating").agg(
        count("*").alias("n"),
        F.min("rated_at").alias("first"),
        F.max("rated_at").alias("last"),
    )
    movie_window = Window.partitionBy("movie_id")
    histogram = histogram.withColumns(
        {
            "through": F.sum("n").over(movie_window.orderBy("rating")),
            "total": F.sum("n").over(movie_window),
        }
    )
    rating, n, cumulative_n, total = map(col, ["rating", "n", "through", "total"])
    middle_rating = when(
        total.between(2 * (cumulative_n - n), 2 * cumulative_n), rating
    )
    rating_stats = histogram.groupBy("movie_id").agg(
        F.sum(n).alias("n_ratings"),
        (F.sum(rating * n) / F.sum(n)).alias("mean_rating"),
        ((F.min(middle_rating) + F.max(middle_rating)) / 2).alias("median_rating"),
        F.min("first").alias("first_rated_at"),
        F.max("last").alias("last_rated_at"),
    )
    rater_counts = ratings.groupBy("movie_id").agg(
        count_distinct("user_id").alias("n_raters")
    )
    joined = rating_stats.join(rater_counts, "movie_id").join(
        movies, "movie_id", "full"
    )
    return joined.fillna(0, ["n_ratings", "n_raters"]).select(
        "movie_id",
        "title",
        "n_ratings",
        "n_raters",
        "mean_rating",
        "median_rating",
        "first_rated_at",
        "last_rated_at",
    )


def movie_cards(
    movies: DataFrame, links: DataFrame, ratings: DataFrame, tags: DataFrame
) -> DataFrame:
    """Build one row per movie with its metadata, external ids, and rating and tag aggregates.

    ``movies`` and ``links`` must be unique by ``movie_id``.
    """
    rating_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("n_ratings"), avg("rating").alias("mean_rating")
    )
    tag_counts = tags.groupBy("movie_id").agg(count("*").alias("n_tags"))
    cards = (
        movies.join(links, "movie_id", "left")
        .join(rating_stats, "movie_id", "left")
        .join(tag_counts, "movie_id", "left")
    )
    return cards.fillna(0, ["n_ratings", "n_tags"])


def get_top_tags(tags: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each movie's top ``k`` tags by distinct user count, ignoring case."""
    normalized = tags.withColumn("tag", folded_tag(col("tag"))).filter(col("tag") != "")
    counts = normalized.groupBy("movie_id", "tag").agg(
        count_distinct("user_id").alias("n_users")
    )
    ranked = top_k_per_group(counts, ["movie_id"], [desc("n_users"), "tag"], k)
    return ranked.select("movie_id", "place", "tag", "n_users")


def number_users(ratings: DataFrame) -> DataFrame:
    """Return the distinct users with their rating count and a 1-based row number ordered by ``user_id``."""
    users = add_row_numbers(count_ratings(ratings, "user_id"), ["user_id"], "user_no")
    return users.select("user_id", "user_no", "n_ratings")


def build_user_profiles(
    ratings: DataFrame, tags: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute activity aggregates and the most-rated genre for every user with a rating or tag."""
    rating_stats = ratings.groupBy("user_id").agg(
        count("*").alias("n_ratings"),
        _count_distinct_movies(movies).alias("n_movies"),
        avg("rating").alias("mean_rating"),
        F.max("rated_at").alias("last_rated_at"),
    )
    tag_counts = tags.groupBy("user_id").agg(count("*").alias("n_tags"))
    joined = rating_stats.join(
        _get_top_genres(ratings, movies), "user_id", "left"
    ).join(tag_counts, "user_id", "full")
    count_cols = ["n_ratings", "n_movies", "n_tags"]
    return joined.fillna(0, count_cols).select(
        "user_id", *count_cols, "mean_rating", "last_rated_at", "top_genre"
    )


def _count_distinct_movies(catalog: DataFrame) -> Column:
    """Return an aggregate expression that counts the distinct movies in a group.

    With ``collect_set``, a task shuffles one row per group. ``count_distinct`` shuffles one row per group and movie,
    each carrying all other aggregates, and needs a second shuffle. However, it can spill to disk, which a single set
    cannot, so it is used for large catalogs.
    """
    if estimate_size_bytes(catalog) <= _SMALL_CATALOG_BYTES:
        return size(collect_set("movie_id")).cast("bigint")
    return count_distinct("movie_id")


def _get_top_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    genres = movies.select("movie_id", genre_names(col("genres")).alias("genres"))
    rated_genres = lookup_join(
        ratings.select("user_id", "movie_id"), genres, "movie_id", "inner"
    )
    counts = count_ratings(
        rated_genres.withColumn("top_genre", explode("genres")), "user_id", "top_genre"
    )
    return top_k_per_group(
        counts, ["user_id"], [desc("n_ratings"), "top_genre"], 1
    ).select("user_id", "top_genre")
