"""Grid search over the regularization parameter and the number of iterations.

A fit with fewer iterations is an intermediate state of a longer one, and all regularization values are trained in
the same pass. The default grid of 24 runs therefore takes 40 training passes over the ratings instead of 600.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from matinee import schemas
from matinee.operators.als.fitting import create_solver
from matinee.operators.als.solver import TEST_PERIOD, FitState, Solver, union_as_periods
from matinee.operators.evaluation import ErrorMetrics
from matinee.operators.time_split import RATING_COLUMNS
from matinee.sources.models import SavedModel
from matinee.sources.warehouse import Warehouse
from matinee.support.files import SharedPath
from matinee.support.frames import create_local_df, union_all
from matinee.support.threads import run_concurrently

_log = logging.getLogger(__name__)

RUNS_SCHEMA = (
    "grid_pos INT, reg DOUBLE, iterations INT, n_test BIGINT, n_scored BIGINT, rmse DOUBLE, "
    "saved BOOLEAN, is_best BOOLEAN, model_rank INT, path STRING"
)


@dataclass(frozen=True)
class ParamGrid:
    """The hyperparameters to try: every combination of ``regs`` (outer loop) and ``iterations`` (inner loop)."""

    regs: Sequence[float] = (0.001, 0.005, 0.01, 0.015, 0.02, 0.1)
    iterations: Sequence[int] = (10, 20, 30, 40)
    rank: int = 1

    def __post_init__(self) -> None:
        if not self.regs or min(self.iterations, default=0) < 1:
            raise ValueError(
                "a grid needs a regularization and positive numbers of iterations"
            )


class _GridRun(NamedTuple):
    fit: FitState
    iterations: int
    error: ErrorMetrics

    def details(self) -> dict:
        return {
            "model_rank": self.fit.rank,
            "reg": self.fit.reg,
            "iterations": self.iterations,
            **self.error._asdict(),
        }

    def place(self, search: Warehouse) -> SavedModel:
        return SavedModel(
            f"{search.root}/reg-{self.fit.reg}-iterations-{self.iterations}"
        )


def run_grid_search(
    train: DataFrame, test: DataFrame, output_dir: str, grid: ParamGrid = ParamGrid()
) -> DataFrame:
    """Evaluate every run of the grid on ``test`` and save each model that improves on all earlier ones.

    Overwrites the ``runs`` table in ``output_dir`` with one row per run and returns it. Checkpoints are keyed by a
    fingerprint of the data and parameters, so a restart reuses completed runs and new data starts from scratch.
    """
    spark = train.sparkSession
    train_digest, test_digest = run_concurrently(
        spark,
        [partial(_compute_fingerprint, train), partial(_compute_fingerprint, test)],
    )
    search_key = repr((train_digest, test_digest, list(grid.regs), grid.rank))
    fingerprint = hashlib.sha256(search_key.encode()).hexdigest()[:16]
    search = Warehouse(spark, f"{SharedPath(spark, output_dir)}/search-{fingerprint}")

    initial_fits = [FitState(grid.rank, reg) for reg in grid.regs]
    with create_solver(union_as_periods(train, test), initial_fits) as solver:
        runs_by_params = {
            (run.fit.reg, run.iterations): run
            for run in _iter_runs(solver, initial_fits, grid.iterations, search)
        }
        runs = [
            runs_by_params[params] for params in product(grid.regs, grid.iterations)
        ]
        improving_runs = dict(_iter_improving_runs(runs))
        run_concurrently(
            spark,
            (
                partial(_save_if_absent, solver, run, search)
                for run in improving_runs.values()
            ),
        )

    records = (
        {
            "grid_pos": position,
            "n_test": test_digest.n_rows,
            "saved": position in improving_runs,
            "is_best": position == max(improving_runs, default=None),
            "path": run.place(search).path if position in improving_runs else None,
            **run.details(),
        }
        for position, run in enumerate(runs, start=1)
    )
    return Warehouse(spark, output_dir).publish(
        "runs", create_local_df(spark, records, RUNS_SCHEMA).coalesce(1)
    )


def get_best_run(spark: SparkSession, directory: str) -> Row:
    """Return the best run in ``directory``, with its hyperparameters, error metrics and model ``path``."""
    run = (
        Warehouse(spark, directory).read("runs", RUNS_SCHEMA).filter("is_best").first()
    )
    if run is None:
        raise LookupError(f"no run in {directory} could score a test rating")
    return run


def resolve_saved_model(spark: SparkSession, directory: str) -> SavedModel:
    """Return the best model if ``directory`` contains a grid search, otherwise the model saved at that path."""
    if Warehouse(spark, directory).has("runs"):
        return SavedModel(get_best_run(spark, directory)["path"])
    return SavedModel(str(SharedPath(spark, directory)))


def _iter_runs(
    solver: Solver,
    fits: Sequence[FitState],
    iterations: Iterable[int],
    search: Warehouse,
) -> Iterator[_GridRun]:
    """Yield a run for each fit and iteration count. Runs checkpointed in ``search`` are not recomputed."""
    for n_completed, n_iterations in pairwise([0, *sorted(set(iterations))]):
        table = f"movies_after_{n_iterations}"
        metrics_path = SharedPath(
            search.spark, f"{search.root}/errors_after_{n_iterations}.json"
        )
        if metrics_path.exists():
            checkpoint = search.read(table, f"{schemas.MOVIE_FACTORS}, fit INT")
            fits = [
                solver.resume(fit, checkpoint.filter(col("fit") == i).drop("fit"))
                for i, fit in enumerate(fits)
            ]
        else:
            fits = solver.iterate(fits, n_iterations - n_completed)
            movie_factors = union_all(
                solver.movies(fit).withColumn("fit", lit(i))
                for i, fit in enumerate(fits)
            )
            jobs = partial(solver.errors, fits), partial(
                search.publish, table, movie_factors
            )
            errors, _ = run_concurrently(search.spark, jobs)
            metrics_path.commit_json([by_period[TEST_PERIOD] for by_period in errors])
        for fit, metrics in zip(fits, metrics_path.read_json()):
            run = _GridRun(fit, n_iterations, ErrorMetrics(*metrics))
            _log.info("finished %s", run.details())
            yield run


def _iter_improving_runs(runs: Iterable[_GridRun]) -> Iterator[tuple[int, _GridRun]]:
    """Yield each run whose RMSE is strictly lower than that of all earlier runs, with its 1-based position."""
    best_rmse = math.inf
    for position, run in enumerate(runs, start=1):
        if run.error.rmse is not None and run.error.rmse < best_rmse:
            best_rmse = run.error.rmse
            yield position, run


def _save_if_absent(solver: Solver, run: _GridRun, search: Warehouse) -> None:
    if run.place(search).details(search.spark) is None:
        run.place(search).save(solver.model(run.fit), run.details())


def _compute_fingerprint(ratings: DataFrame) -> Row:
    """Return the row count and an order-independent checksum."""
    checksum = F.sum(xxhash64(*RATING_COLUMNS).cast("decimal(38)"))
    return ratings.agg(count("*").alias("n_rows"), checksum.alias("checksum")).first()
