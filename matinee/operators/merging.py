"""Upserts of delivered rows into stored tables. Each merge reports an ``outcome`` per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, lit, struct, when

from matinee.operators.parsing import Feed, loaded_rows
from matinee.operators.ranking import latest_per_key

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def get_latest_row_per_movie(ordered_lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's lines and deduplicate by ``movie_id``, keeping the row with the highest ``position``."""
    return latest_per_key(
        loaded_rows(ordered_lines, feed, "position"), ["movie_id"], ["position"]
    ).drop("position")


def merge_ratings(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert ratings, keeping the latest per user and movie.

    Timestamp ties are broken in favor of delivered rows, then higher ratings.
    """
    columns = ["user_id", "movie_id", "rating", "rated_at"]
    combined = stored.select(*columns, lit(False).alias("is_delivered")).unionByName(
        delivered.select(*columns, lit(True).alias("is_delivered"))
    )
    latest = combined.groupBy("user_id", "movie_id").agg(
        F.max(struct("rated_at", "is_delivered", "rating")).alias("winner"),
        every("is_delivered").alias("is_new"),
    )
    outcome = (
        when(col("is_new"), INSERTED)
        .when(col("winner.is_delivered"), UPDATED)
        .otherwise(KEPT)
    )
    return latest.select(
        "user_id",
        "movie_id",
        "winner.rating",
        "winner.rated_at",
        outcome.alias("outcome"),
    )


def merge_movies(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert delivered movies into the stored catalog. Both inputs must be unique by ``movie_id``."""
    attributes = struct("title", "genres")
    joined = stored.select("movie_id", attributes.alias("old")).join(
        delivered.select("movie_id", attributes.alias("new")), "movie_id", "full"
    )
    old, new = col("old"), col("new")
    outcome = when(old.isNull(), INSERTED).when(new != old, UPDATED).otherwise(KEPT)
    merged = joined.withColumn("text", coalesce(new, old))
    return merged.select(
        "movie_id", "text.title", "text.genres", outcome.alias("outcome")
    )
