"""Error metrics for rating predictions. Each metric is reported with the number of rows that could be scored."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from matinee.functions.times import format_month, month_start
from matinee.operators.joins import lookup_join
from matinee.operators.model import FactorModel
from matinee.operators.popularity import count_ratings
from matinee.operators.time_split import RATING_COLUMNS, TimeSplit
from matinee.support.frames import create_local_df
from matinee.support.sizing import materialize_for_size_estimate, compute_task_count

_RATINGS_PER_TASK = (100_000, 1_000_000)


class ErrorMetrics(NamedTuple):
    """A model's root mean squared error over the rows it scored. ``rmse`` is None if no rows were scored."""

    n_scored: int = 0
    rmse: float | None = None


class ModelComparison(NamedTuple):
    """A model's RMSE over the ``n_common`` rows scored by all compared models."""

    model_name: str
    n_scored: int
    n_common: int
    rmse: float | None
    is_best: bool


def squared_error(prediction_column: str = "prediction") -> Column:
    return expr(f"pow(rating - {prediction_column}, 2)")


def error_of(predictions: DataFrame) -> ErrorMetrics:
    """Compute error metrics from the ``rating`` and ``prediction`` columns, ignoring null predictions."""
    return ErrorMetrics(
        *predictions.agg(F.count("prediction"), sqrt(avg(squared_error()))).first()
    )


def compare_models(
    models: Mapping[str, FactorModel], ratings: DataFrame
) -> list[ModelComparison]:
    """Compare models by RMSE on the rows that all of them score. Ties go to the earlier model."""
    if not models:
        raise ValueError("there is no model to compare")
    scored = ratings.select(*RATING_COLUMNS)
    prediction_columns = [f"prediction_{i}" for i in range(len(models))]
    for column, model in zip(prediction_columns, models.values()):
        scored = model.predict(scored, column)
    is_scored_by_all = expr(
        " AND ".join(f"{column} IS NOT NULL" for column in prediction_columns)
    )
    metric_exprs = (
        struct(F.count(c), sqrt(avg(when(is_scored_by_all, squared_error(c)))))
        for c in prediction_columns
    )
    n_common, *metric_rows = scored.agg(
        count_if(is_scored_by_all), *metric_exprs
    ).first()
    errors = {name: ErrorMetrics(*row) for name, row in zip(models, metric_rows)}
    best_name = min(errors, key=lambda name: errors[name].rmse or 0.0)
    return [
        ModelComparison(name, n_scored, n_common, rmse, name == best_name)
        for name, (n_scored, rmse) in errors.items()
    ]


def compute_rmse_by_split(split: TimeSplit, model: FactorModel) -> DataFrame:
    """Compute coverage and RMSE for the training and test sets. Returns two rows even if a set is empty."""
    split_sizes = [
        {"split_name": "train", "n_rows": split.n_train},
        {"split_name": "test", "n_rows": split.n_test},
    ]
    errors = (
        model.predict(split.labelled.drop("rated_at"))
        .groupBy("split_name")
        .agg(F.count("prediction").alias("n_scored"), avg(squared_error()).alias("mse"))
    )
    splits_df = create_local_df(
        errors.sparkSession, split_sizes, "split_name STRING, n_rows BIGINT"
    )
    return (
        splits_df.join(errors, "split_name", "left")
        .fillna(0, "n_scored")
        .withColumn("rmse", sqrt("mse"))
    )


def compute_overlap_rmse(split: TimeSplit, model: FactorModel) -> DataFrame:
    """Compute RMSE over the inner join of scored training rows with test rows on user and movie.

    The result is derived from each pair's counts, mean and variance, so the join is never executed. Nearly every
    rating is a distinct pair, so ratings are repartitioned before aggregating to bound each task's hash table.
    """
    test_rating = when(col("split_name") == "test", col("rating"))
    n_tasks = compute_task_count(
        split.labelled.sparkSession, split.n_train + split.n_test, *_RATINGS_PER_TASK
    )
    pair_stats = (
        split.labelled.repartition(n_tasks, "user_id", "movie_id")
        .groupBy("user_id", "movie_id")
        .agg(
            (count_if(col("split_name") == "train") * F.count(test_rating)).alias(
                "matches"
            ),
            avg(test_rating).alias("rating"),
            var_pop(test_rating).alias("variance"),
        )
    )
    scored = model.predict(pair_stats.filter(col("matches") > 0)).filter(
        col("prediction").isNotNull()
    )
    total_error = F.sum(col("matches") * (col("variance") + squared_error()))
    return scored.agg(
        F.count("*").alias("n_pairs"),
        zeroifnull(F.sum("matches")).alias("n_matches"),
        sqrt(total_error / F.sum("matches")).alias("rmse"),
    )


def compute_rmse_by_activity(split: TimeSplit, model: FactorModel) -> DataFrame:
    """Compute test RMSE by ``activity_band``: the user's training row count rounded down to a power of two, or 0."""
    user_errors = (
        model.predict(split.test.drop("rated_at"))
        .groupBy("user_id")
        .agg(*error_aggregates())
    )
    activity_band = expr(
        "coalesce(shiftleft(1L, length(bin(n_ratings)) - 1), 0)"
    ).alias("activity_band")
    return (
        user_errors.join(count_ratings(split.train, "user_id"), "user_id", "left")
        .groupBy(activity_band)
        .agg(
            F.count("*").alias("n_users"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_scored").alias("n_scored"),
            rmse_from_totals(F.sum("total_error"), F.sum("n_scored")).alias("rmse"),
        )
    )


def compute_rmse_by_month(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Compute coverage, RMSE and cumulative RMSE per UTC month. The unpartitioned window has only one row per month."""
    monthly_errors = (
        model.predict(ratings)
        .groupBy(month_start(col("rated_at")).alias("month"))
        .agg(*error_aggregates())
    )
    running_window = Window.orderBy("month")
    return monthly_errors.select(
        format_month(col("month")).alias("rated_month"),
        "n_rows",
        "n_scored",
        rmse_from_totals(col("total_error"), col("n_scored")).alias("rmse"),
        rmse_from_totals(
            F.sum("total_error").over(running_window),
            F.sum("n_scored").over(running_window),
        ).alias("running_rmse"),
    )


def compute_baseline_rmse(split: TimeSplit) -> DataFrame:
    """Compute test RMSE and MAE for baselines that predict training means. Unseen IDs fall back to the global mean."""
    user_means = materialize_for_size_estimate(
        split.train.groupBy("user_id").agg(avg("rating").alias("user_mean")), "means"
    )
    movie_stats = split.train.groupBy("movie_id").agg(
        avg("rating").alias("movie_mean"), F.count("*").alias("n")
    )
    movie_means = materialize_for_size_estimate(movie_stats, "means")
    global_mean = lit(
        movie_means.selectExpr("sum(movie_mean * n) / sum(n)").first()[0]
    ).cast("double")
    test_df = lookup_join(
        lookup_join(split.test.select(*RATING_COLUMNS), user_means, "user_id"),
        movie_means.drop("n"),
        "movie_id",
    )
    user_mean = coalesce("user_mean", global_mean)
    movie_mean = coalesce("movie_mean", global_mean)
    predictors = {
        "global_mean": global_mean,
        "user_mean": user_mean,
        "movie_mean": movie_mean,
        "user_and_movie": user_mean + movie_mean - global_mean,
    }
    metric_exprs = [
        struct(
            lit(name).alias("predictor"),
            F.count("*").alias("n_test"),
            sqrt(avg((col("rating") - prediction) ** 2)).alias("rmse"),
            avg(F.abs(col("rating") - prediction)).alias("mae"),
        )
        for name, prediction in predictors.items()
    ]
    return test_df.agg(array(*metric_exprs).alias("results")).select(inline("results"))


def error_aggregates() -> list[Column]:
    """Return additive aggregate expressions over predictions, which can be rolled up further."""
    return [
        F.count("*").alias("n_rows"),
        F.count("prediction").alias("n_scored"),
        F.sum(squared_error()).alias("total_error"),
    ]


def rmse_from_totals(total: Column, count: Column) -> Column:
    return sqrt(try_divide(total, count))
