"""Jobs that fit, compare and save models. All of them fit on training rows only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial
from itertools import pairwise

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from matinee.operators.als.builtin import IndexedPipelineModel, to_pipeline_model
from matinee.operators.als.fitting import (
    UPDATE_REG,
    AlsParams,
    fit,
    create_solver,
    refit,
)
from matinee.operators.als.solver import (
    TEST_PERIOD,
    TRAIN_PERIOD,
    FitState,
    union_as_periods,
)
from matinee.operators.content import infer_vectors_from_content
from matinee.operators.evaluation import compare_models, error_of
from matinee.operators.model import FactorModel
from matinee.operators.time_split import RATING_COLUMNS, build_time_order
from matinee.sources.models import ModelRegistry, SavedModel
from matinee.sources.warehouse import Warehouse
from matinee.support.frames import create_local_df
from matinee.support.scratch import materialize
from matinee.support.threads import run_concurrently

DEFAULT_FIT_SETTINGS = AlsParams(rank=1, reg=1.0, iterations=20)
BACKTEST_FIT_SETTINGS = AlsParams(rank=1, reg=0.1, iterations=20)
RANKS = (1, 2, 4, 8)

_FIT_REPORT_SCHEMA = "n_train BIGINT, n_test BIGINT, n_scored BIGINT, rmse DOUBLE"
_RANK_REPORT_SCHEMA = "model_rank INT, n_scored BIGINT, train_rmse DOUBLE, test_rmse DOUBLE, is_best BOOLEAN"
_COMPARISON_SCHEMA = (
    "model_name STRING, n_scored BIGINT, n_common BIGINT, rmse DOUBLE, is_best BOOLEAN"
)


def fit_and_save(
    train: DataFrame,
    test: DataFrame,
    target: SavedModel,
    params: AlsParams = DEFAULT_FIT_SETTINGS,
) -> DataFrame:
    """Fit an ALS model, save it with its hyperparameters and test metrics, and return the metrics."""
    spark = train.sparkSession
    model = fit(train, params, partial(target.save, details=asdict(params)))
    report = _build_test_report(model, train, test)
    target.describe(spark, {**asdict(params), **report})
    return create_local_df(spark, [report], _FIT_REPORT_SCHEMA)


def fit_and_save_spark_ml(
    train: DataFrame,
    test: DataFrame,
    model_dir: str,
    params: AlsParams = DEFAULT_FIT_SETTINGS,
) -> DataFrame:
    """Like :func:`fit_and_save`, but ``model_dir`` can be loaded as a ``pyspark.ml`` pipeline or a factor model."""
    spark = train.sparkSession
    model = to_pipeline_model(fit(train, params))
    report = _build_test_report(model, train, test)
    model.fitted.write().overwrite().save(f"{model_dir}/pipeline")
    Warehouse(spark, model_dir).publish_all(
        {"user_numbers": model.user_numbers, "movie_numbers": model.movie_numbers}
    )
    SavedModel(model_dir).save(model.factors(), {**asdict(params), **report})
    return create_local_df(spark, [report], _FIT_REPORT_SCHEMA)


def load_spark_ml_model(spark: SparkSession, model_dir: str) -> IndexedPipelineModel:
    """Load the ML pipeline saved by :func:`fit_and_save_spark_ml`."""
    warehouse = Warehouse(spark, model_dir)
    return IndexedPipelineModel(
        PipelineModel.load(f"{model_dir}/pipeline"),
        warehouse.read("user_numbers"),
        warehouse.read("movie_numbers"),
    )


def tune_rank(
    train: DataFrame,
    test: DataFrame,
    target: SavedModel,
    ranks: Sequence[int] = RANKS,
    reg: float = 0.1,
    iterations: int = 10,
) -> DataFrame:
    """Fit several ranks in shared passes and save the model with the lowest test RMSE. Ties go to the lowest rank."""
    initial_states = [FitState(rank, reg) for rank in ranks]
    with create_solver(union_as_periods(train, test), initial_states) as solver:
        states = solver.iterate(initial_states, iterations)
        runs = [
            {
                "model_rank": rank,
                "n_scored": errors[TEST_PERIOD].n_scored,
                "train_rmse": errors[TRAIN_PERIOD].rmse,
                "test_rmse": errors[TEST_PERIOD].rmse,
            }
            for rank, errors in zip(ranks, solver.errors(states))
        ]
        scored_runs = (run for run in runs if run["test_rmse"] is not None)
        best = min(
            scored_runs,
            key=lambda run: (run["test_rmse"], run["model_rank"]),
            default=None,
        )
        if best is not None:
            target.save(
                solver.model(states[runs.index(best)]),
                {"reg": reg, "iterations": iterations, **best},
            )
    return create_local_df(
        train.sparkSession,
        ({**run, "is_best": run is best} for run in runs),
        _RANK_REPORT_SCHEMA,
    )


def backtest(
    ratings: DataFrame,
    percents: Sequence[int] = (60, 70, 80, 90, 100),
    params: AlsParams = BACKTEST_FIT_SETTINGS,
) -> DataFrame:
    """Run an expanding-window backtest: train on the ratings up to each percentage and test on the next window.

    The training sets are nested, so all folds share the same passes over the data.
    """
    time_order = build_time_order(ratings)
    cutoffs = [time_order.size * percent // 100 for percent in percents]
    periods = time_order.label("period", dict(enumerate(pairwise([0, *cutoffs]))))
    initial_states = [
        FitState(params.rank, params.reg, last_period=fold)
        for fold in range(len(percents) - 1)
    ]
    with create_solver(periods, initial_states) as solver:
        errors = solver.errors(solver.iterate(initial_states, params.iterations))
    report = [
        {
            "train_pct": percents[fold],
            "n_train": train_end,
            "n_test": test_end - train_end,
            **errors[fold][fold + 1]._asdict(),
        }
        for fold, (train_end, test_end) in enumerate(pairwise(cutoffs))
    ]
    return create_local_df(
        ratings.sparkSession, report, f"train_pct INT, {_FIT_REPORT_SCHEMA}"
    )


def refit_and_save(
    ratings: DataFrame,
    base_model: FactorModel,
    target: SavedModel,
    reg: float = UPDATE_REG,
    iterations: int = 3,
    keep_users: bool = False,
) -> FactorModel:
    """Refit on ``ratings`` with a warm start from ``base_model``, and save the result to a new location.

    With ``keep_users``, users of ``base_model`` who are missing from the refitted model keep their existing vectors.
    """
    params = AlsParams(base_model.rank, reg, iterations)

    def save_model(model: FactorModel) -> FactorModel:
        missing_users = base_model.users.join(model.users, "user_id", "left_anti")
        users = model.users.unionByName(missing_users) if keep_users else model.users
        return target.save(FactorModel(users, model.movies), asdict(params))

    return refit(ratings, base_model.movies, params, save_model)


def add_movies_by_content(
    model: FactorModel, movies: DataFrame, tags: DataFrame, target: SavedModel
) -> DataFrame:
    """Infer vectors for new movies by content similarity, save the extended model, and return the new vectors."""
    new_vectors = materialize(
        infer_vectors_from_content(movies, tags, model.movies), "new-movies"
    )
    target.save(
        FactorModel(
            model.users, model.movies.unionByName(new_vectors.drop("nearest_id"))
        ),
        {"n_added": new_vectors.count()},
    )
    return new_vectors


def promote_best_model(
    candidates: Mapping[str, SavedModel], test: DataFrame, registry: ModelRegistry
) -> DataFrame:
    """Compare saved models on the same ratings and promote the best. Ties go to the earlier candidate."""
    spark = test.sparkSession
    results = compare_models(
        {name: saved_model.load(spark) for name, saved_model in candidates.items()},
        test,
    )
    best_name = next(result.model_name for result in results if result.is_best)
    registry.promote(best_name, candidates[best_name])
    return create_local_df(
        spark, (result._asdict() for result in results), _COMPARISON_SCHEMA
    )


def _build_test_report(
    model: FactorModel | IndexedPipelineModel, train: DataFrame, test: DataFrame
) -> dict:
    compute_error = partial(error_of, model.predict(test.select(*RATING_COLUMNS)))
    n_train, n_test, error = run_concurrently(
        train.sparkSession, [train.count, test.count, compute_error]
    )
    return {"n_train": n_train, "n_test": n_test, **error._asdict()}
