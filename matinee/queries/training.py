"""Queries that train and tune matrix factorization models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from matinee.operators import parsing
from matinee.operators.als import fitting
from matinee.operators.coverage import count_ratings_by_entity
from matinee.operators.merging import merge_movies
from matinee.plans import grid, ingest, training
from matinee.queries.tables import Tables
from matinee.sources.models import SavedModel
from matinee.support.scratch import materialize, new_scratch_path


def als_rank1_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factor of each training user and movie after ten iterations, with user factors initialized to 1.

    The fit is deterministic, so runs or implementations can be compared factor by factor. The regularization
    parameter is 0.01.
    """
    return _fit_rank_one_factors(Tables(spark, data_dir).split.train)


def fit_baseline_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factors of the untuned rank-1 model with the training rating count of each user and movie.

    The model uses ten iterations and a regularization parameter of 0.01, and is the baseline for tuning.
    """
    train = Tables(spark, data_dir).split.train
    return count_ratings_by_entity(train).join(
        _fit_rank_one_factors(train), ["side", "entity_id"]
    )


def als_rank1_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test error after each iteration, until the training error converges.

    The learning curve shows how many iterations are worthwhile. Training stops once the error changes by less than
    0.00001, or after 40 iterations.
    """
    split = Tables(spark, data_dir).split
    return fitting.compute_learning_curve(
        split.train, split.test, fitting.AlsParams(iterations=40), tolerance=1e-5
    )


def fit_evaluate_save_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the standard model, and report its test error.

    The standard model uses rank 1, 20 iterations and a regularization parameter of 1. Test rows with a cold-start user
    or movie get no prediction, so ``n_scored`` reports how many rows the error is computed on.
    """
    split = Tables(spark, data_dir).split
    return training.fit_and_save(
        split.train, split.test, SavedModel(new_scratch_path(spark, "model"))
    )


def fit_spark_ml_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the standard model as a ``pyspark.ml`` pipeline, and report its test error.

    This provides compatibility with tools that load ``pyspark.ml`` models. The factors match those of
    ``fit_evaluate_save_als`` in single precision, and the pipeline itself scores the test set.
    """
    split = Tables(spark, data_dir).split
    return training.fit_and_save_spark_ml(
        split.train, split.test, new_scratch_path(spark, "model")
    )


def tune_als_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search 24 combinations of regularization and iteration count, and return their test errors.

    A run's model is saved, and flagged ``saved``, if its error is lower than that of all earlier runs in the grid.
    The last such run is flagged ``is_best``.
    """
    split = Tables(spark, data_dir).split
    return grid.run_grid_search(
        split.train, split.test, new_scratch_path(spark, "models")
    ).drop("model_rank", "path")


def tune_als_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors for ranks 1, 2, 4 and 8, and save the best model.

    Higher ranks fit the training data better; the test error shows whether they overfit. Each fit uses ten iterations
    and a regularization parameter of 0.1.
    """
    split = Tables(spark, data_dir).split
    return training.tune_rank(
        split.train, split.test, SavedModel(new_scratch_path(spark, "model"))
    )


def backtest_als_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models on the oldest 60% to 90% of the ratings and evaluate each on the next 10%.

    This simulates periodic retraining. No model is trained on the ratings it is evaluated on.
    """
    return training.backtest(Tables(spark, data_dir).ratings)


def refit_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the saved model for three more iterations on all ratings and return its factors.

    Warm-starting from the saved movie factors takes far fewer iterations than training from scratch. The result is
    saved to a new path, so the live model is unchanged.
    """
    tables = Tables(spark, data_dir)
    model = training.refit_and_save(
        tables.ratings, tables.model, SavedModel(new_scratch_path(spark, "model"))
    )
    return model.vectors().select(
        "side", "entity_id", posexplode("features").alias("dim", "factor")
    )


def add_new_movies_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive factors for movies missing from the saved model from movies with similar genres and tags.

    This lets cold-start movies be recommended before they have any ratings. The catalog and tags combine the warehouse
    and the delivery, and the extended model is saved to a new path.
    """
    tables = Tables(spark, data_dir)
    movies = materialize(
        merge_movies(tables.movies, ingest.catalog(tables.delivery)), "movies"
    )
    tags = tables.tags.unionByName(ingest.load(tables.delivery, parsing.TAGS))
    new_factors = training.add_movies_by_content(
        tables.model, movies, tags, SavedModel(new_scratch_path(spark, "model"))
    )
    return new_factors.select(
        "movie_id", posexplode("features").alias("dim", "factor"), "nearest_id"
    )


def _fit_rank_one_factors(train: DataFrame) -> DataFrame:
    return (
        fitting.fit(train)
        .vectors()
        .select("side", "entity_id", col("features")[0].alias("factor"))
    )
