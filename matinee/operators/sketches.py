"""Approximate aggregations using fixed-size, mergeable sketches built in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from matinee.operators.model import FactorModel
from matinee.operators.time_split import RATING_COLUMNS
from matinee.support.frames import create_local_df

_RANK_ACCURACY = 5000
_THETA_SIZE_BITS = 13
_MAX_TRACKED_MOVIES = 10_000


def estimate_split_cutoffs(
    ratings: DataFrame, percents: Sequence[int] = range(10, 100, 10)
) -> DataFrame:
    """Estimate the cutoff timestamp for each training percentage, with a rank error of at most 0.02%.

    The row counts before and up to each cutoff are exact.
    """
    fractions = [percent / 100 for percent in percents]
    cutoffs = ratings.agg(
        percentile_approx("rated_at", fractions, _RANK_ACCURACY)
    ).first()[0]
    if cutoffs is None:
        return create_local_df(
            ratings.sparkSession,
            [],
            "train_pct INT, cutoff BIGINT, n_before BIGINT, n_through BIGINT",
        )
    cutoff_stats = [
        struct(
            lit(percent).alias("train_pct"),
            lit(cutoff).cast("bigint").alias("cutoff"),
            count_if(col("rated_at") < cutoff).alias("n_before"),
            count_if(col("rated_at") <= cutoff).alias("n_through"),
        )
        for percent, cutoff in zip(percents, cutoffs)
    ]
    return ratings.agg(array(*cutoff_stats).alias("results")).select(inline("results"))


def estimate_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Estimate the number of distinct raters per movie, with a standard error of about 1%.

    A theta sketch keeps the smallest hashes of a set, so duplicates and row order do not affect the estimate.
    """
    approx_raters = theta_sketch_estimate(theta_sketch_agg("user_id", _THETA_SIZE_BITS))
    return ratings.groupBy("movie_id").agg(
        count("*").alias("n_ratings"), approx_raters.alias("approx_raters")
    )


def find_heavy_hitter_movies(
    ratings: DataFrame, movies: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return the movies estimated to account for at least ``min_share`` of all ratings.

    The error in each count is at most 0.03% of the total number of ratings.
    """
    top_movies = expr(
        f"approx_top_k(movie_id, {min(int(2 / min_share), _MAX_TRACKED_MOVIES)}, {_MAX_TRACKED_MOVIES})"
    )
    summary = ratings.agg(count("*").alias("total"), top_movies.alias("frequent"))
    counts = summary.select(
        "total", inline("frequent").alias("movie_id", "approx_ratings")
    )
    heavy_hitters = counts.filter(col("approx_ratings") >= min_share * col("total"))
    return heavy_hitters.join(movies, "movie_id", "left").select(
        "movie_id", "title", "approx_ratings"
    )


def estimate_error_quantiles(
    ratings: DataFrame, model: FactorModel, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the model's absolute error, with a rank error of at most 0.02% of the scored rows."""
    abs_error = F.abs(col("rating") - col("prediction"))
    quantiles = percentile_approx(
        abs_error, [percent / 100 for percent in percents], _RANK_ACCURACY
    )
    summary = model.predict(ratings.select(*RATING_COLUMNS)).agg(
        count("prediction").alias("n_scored"), quantiles.alias("quantiles")
    )
    entries = explode(map_from_arrays(lit(list(percents)), "quantiles")).alias(
        "pct", "abs_error"
    )
    return summary.select("n_scored", entries).select("pct", "n_scored", "abs_error")
