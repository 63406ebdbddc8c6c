"""Queries that evaluate the saved models and their recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import coverage, evaluation, list_metrics, sketches
from matinee.operators.recommend import recommend
from matinee.plans import training
from matinee.queries.tables import Tables
from matinee.sources.models import ModelRegistry
from matinee.support.scratch import new_scratch_path


def score_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test rating that the saved model can score, with its prediction.

    A prediction is the dot product of the user and movie vectors and may fall outside the rating scale.
    """
    tables = Tables(spark, data_dir)
    return tables.model.predict(tables.split.test.drop("rated_at")).dropna(
        subset="prediction"
    )


def saved_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's coverage and RMSE on the training and test sets.

    A test RMSE far above the training RMSE indicates overfitting. RMSE is null if no rows can be scored.
    """
    tables = Tables(spark, data_dir)
    return evaluation.compute_rmse_by_split(tables.split, tables.model)


def overlap_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's RMSE on user-movie pairs present in both the training and test sets.

    This is equivalent to a many-to-many join of training predictions to test ratings on user and movie. The counts
    show how few pairs such a join covers.
    """
    tables = Tables(spark, data_dir)
    return evaluation.compute_overlap_rmse(tables.split, tables.model)


def select_best_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the old and current models on the same test ratings and promote the better one.

    Only rows that both can score are compared, so neither benefits from lower coverage. Ties go to the old model.
    """
    tables = Tables(spark, data_dir)
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    return training.promote_best_model(tables.saved_models, tables.split.test, registry)


def baseline_predictor_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of four baseline predictors that a model should outperform.

    They predict the global training mean, the user mean, the movie mean, and the global mean plus both biases.
    """
    return evaluation.compute_baseline_rmse(Tables(spark, data_dir).split)


def rmse_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's test RMSE, bucketed by each user's number of training ratings.

    Buckets double in width; bucket 0 holds users with none. This shows how many ratings personalization needs.
    """
    tables = Tables(spark, data_dir)
    return evaluation.compute_rmse_by_activity(tables.split, tables.model)


def rmse_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's monthly coverage and RMSE to detect model drift.

    ``running_rmse`` is cumulative through each month.
    """
    tables = Tables(spark, data_dir)
    return evaluation.compute_rmse_by_month(tables.ratings, tables.model)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th, 95th and 99th percentiles of the saved model's absolute error.

    The tail percentiles expose large errors that a mean would hide.
    """
    tables = Tables(spark, data_dir)
    return sketches.estimate_error_quantiles(tables.ratings, tables.model)


def check_model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training ids without a usable vector, and vectors without training rows.

    Run this before serving to check that the model matches the data. An all-zero vector gives every movie the same
    score and is treated as unusable.
    """
    tables = Tables(spark, data_dir)
    return coverage.find_coverage_gaps(tables.split.train, tables.model)


def ranking_quality_at_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-5 ranking metrics for personalized recommendations and the popularity baseline.

    A low RMSE does not imply a good ranking. Precision, recall and NDCG are averaged over the model's users who
    rated at least one test movie four stars or higher.
    """
    tables = Tables(spark, data_dir)
    return list_metrics.compute_ranking_metrics(tables.split, tables.model)


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each movie is recommended and how often it was rated.

    Every movie in the model has a row, which reveals both the movies that dominate recommendations and those that
    are never recommended.
    """
    tables = Tables(spark, data_dir)
    return list_metrics.compute_exposure(tables.model, tables.ratings)


def recommendation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each user's recommendations change between the old and current models.

    The number of retained movies, and of those with an unchanged position, indicates how noticeable a model rollout
    will be to users.
    """
    tables = Tables(spark, data_dir)
    return list_metrics.compute_churn(
        recommend(tables.old_model), recommend(tables.model)
    )
