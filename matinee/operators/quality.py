"""Data quality checks that validate input files and the ratings table for training."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from matinee.operators.joins import add_membership_flag
from matinee.operators.parsing import MALFORMED, Feed, get_rejected_lines
from matinee.support.frames import union_all

STAR_SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))

# Check name -> (id column, source feed, referenced feeds). Each source id must appear in at least one referenced feed.
_REFERENTIAL_CHECKS = {
    "rating_without_movie": ("movie_id", "ratings", ["movies"]),
    "tag_without_movie": ("movie_id", "tags", ["movies"]),
    "link_without_movie": ("movie_id", "links", ["movies"]),
    "movie_without_link": ("movie_id", "movies", ["links"]),
    "movie_unused": ("movie_id", "movies", ["ratings", "tags"]),
    "tagger_without_rating": ("user_id", "tags", ["ratings"]),
}


def validate_files(numbered_lines: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per file, marked ``accepted`` if it has no malformed lines and otherwise showing the first."""
    line_counts = numbered_lines.groupBy("file_name").agg(count("*").alias("n_lines"))
    malformed_stats = (
        get_rejected_lines(numbered_lines, feed)
        .filter(col("reason") == MALFORMED)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_malformed"),
            F.min(struct("line_id", "raw_line")).alias("first"),
        )
    )
    return line_counts.join(malformed_stats, "file_name", "left").select(
        lit(feed.name).alias("feed"),
        "file_name",
        "n_lines",
        zeroifnull("n_malformed").alias("n_malformed"),
        col("first.line_id").alias("first_bad_line_id"),
        col("first.raw_line").alias("first_bad_line"),
        col("first").isNull().alias("accepted"),
    )


def find_orphan_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find ids that violate referential integrity across the parsed feeds, in one scan per feed and one aggregation."""
    id_occurrences = union_all(
        df.unpivot(
            [],
            [c for c in ("user_id", "movie_id") if c in df.columns],
            "kind",
            "entity_id",
        ).withColumn("feed", lit(feed))
        for feed, df in tables.items()
    )
    counts = id_occurrences.groupBy("kind", "entity_id").agg(
        *(count_if(col("feed") == feed).alias(feed) for feed in tables)
    )
    violation_counts = [
        when(
            (col("kind") == id_col) & (sum(map(col, referenced_feeds)) == 0),
            col(source_feed),
        ).alias(name)
        for name, (id_col, source_feed, referenced_feeds) in _REFERENTIAL_CHECKS.items()
    ]
    check_results = counts.unpivot(
        "entity_id", violation_counts, "check_name", "n_rows"
    )
    return check_results.filter(col("n_rows") > 0).select(
        "check_name", "entity_id", "n_rows"
    )


def audit(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the rating rows and users matched by each of six independent checks.

    Aggregates by distinct row, then by user-movie pair, then by user, so no stage holds all of a heavy user's rows.
    """
    distinct_rows = ratings.groupBy("user_id", "movie_id", "rating", "rated_at").agg(
        count("*").alias("copies")
    )
    copies = col("copies")
    pair_counts = distinct_rows.groupBy("user_id", "movie_id").agg(
        F.sum(copies).alias("all_rows"),
        F.sum(when(~col("rating").isin(*STAR_SCALE), copies)).alias("off_scale"),
        F.sum(when(col("rated_at") <= 0, copies)).alias("no_time"),
        F.sum(copies - 1).alias("repeated_row"),
    )
    pair_counts = add_membership_flag(
        pair_counts, movies, "movie_id", "is_listed"
    ).withColumns(
        {
            "unlisted_movie": when(~col("is_listed"), col("all_rows")),
            "repeated_pair": col("all_rows") - 1,
        }
    )
    checks = [
        "all_rows",
        "off_scale",
        "no_time",
        "unlisted_movie",
        "repeated_row",
        "repeated_pair",
    ]
    user_counts = pair_counts.groupBy("user_id").agg(
        *(F.sum(check).alias(check) for check in checks)
    )
    check_results = [
        struct(
            lit(check).alias("check_name"),
            zeroifnull(F.sum(check)).alias("n_rows"),
            count_if(col(check) > 0).alias("n_users"),
        )
        for check in checks
    ]
    return user_counts.agg(array(*check_results).alias("findings")).select(
        inline("findings")
    )


def summarize_table(df: DataFrame) -> DataFrame:
    """Return one row of summary statistics for a table with a ``movie_id``. Metrics on missing columns are null."""

    def agg_if_present(
        column: str, agg_func: Callable[[str], Column], data_type: str
    ) -> Column:
        return (agg_func(column) if column in df.columns else lit(None)).cast(data_type)

    return df.agg(
        count("*").alias("n_rows"),
        count_distinct("movie_id").alias("n_movies"),
        F.max("movie_id").alias("largest_movie_id"),
        agg_if_present("user_id", count_distinct, "bigint").alias("n_users"),
        agg_if_present("rating", avg, "double").alias("mean_rating"),
        agg_if_present("rated_at", F.max, "bigint").alias("last_rated_at"),
    )
