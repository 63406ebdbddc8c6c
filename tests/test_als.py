"""Tests that both solvers produce the same factors as a reference alternating least squares (ALS) implementation."""

import numpy as np
import pytest

from matinee import schemas
from matinee.kernels.normal_equations import accumulate_normal_equations, sums_width
from matinee.operators.als import broadcast_solver, fitting
from matinee.operators.als.broadcast_solver import BroadcastSolver
from matinee.operators.als.fitting import AlsParams, create_solver
from matinee.operators.als.join_solver import JoinSolver
from matinee.operators.als.solver import (
    TEST_PERIOD,
    TRAIN_PERIOD,
    FitState,
    aggregate_hot_user_pairs,
    union_as_periods,
)
from matinee.operators.evaluation import error_of
from matinee.session import settings
from tests import brute_force
from tests.helpers import (
    assert_vectors,
    create_df,
    simulate_executor_loss,
    collect_rows,
)


@pytest.fixture(params=["broadcast", "sharded broadcast", "join"])
def solver_type(request, spark, monkeypatch):
    """Yield the expected solver class, lowering size limits so small tables exercise the large-data code paths."""
    if request.param == "sharded broadcast":
        monkeypatch.setattr(broadcast_solver, "_RATINGS_PER_TASK", (100, 200))
        monkeypatch.setattr(broadcast_solver, "_SUMS_PER_SHARD", 500)
    with settings(
        spark, {fitting.MAX_MOVIE_SUMS_SETTING: "30"} if request.param == "join" else {}
    ):
        yield JoinSolver if request.param == "join" else BroadcastSolver


def test_batched_fits_match_independent_fits(odd, solver_type):
    train = collect_rows(odd.split.train)
    test = collect_rows(odd.split.test)
    initial_fits = [FitState(1, 0.01), FitState(3, 0.1, last_period=TEST_PERIOD)]
    with create_solver(
        union_as_periods(odd.split.train, odd.split.test), initial_fits
    ) as solver:
        assert isinstance(solver, solver_type)
        fits = solver.iterate(initial_fits, 2)
        for fit, errors, training_rows in zip(
            fits, solver.errors(fits), [train, train + test]
        ):
            users, movies = brute_force.als(training_rows, fit.rank, fit.reg, 2)
            assert_vectors(solver.users(fit), users)
            assert_vectors(solver.movies(fit), movies)
            assert errors[TRAIN_PERIOD] == pytest.approx(
                brute_force.count_and_rmse(train, users, movies)
            )
            assert errors[TEST_PERIOD] == pytest.approx(
                brute_force.count_and_rmse(test, users, movies)
            )


def test_refit_propagates_to_new_ids_one_hop_at_a_time(spark, solver_type):
    chain = [(i // 2, (i + 1) // 2, 1.0 + i % 3) for i in range(9)]
    initial_factors = {0: np.array([1.0, -0.5]), 99: np.array([7.0, 7.0])}
    factors_df = create_df(spark, schemas.MOVIE_FACTORS, initial_factors.items())
    model = fitting.refit(
        create_df(spark, schemas.SPLIT_RATINGS, chain),
        factors_df,
        AlsParams(2, 0.1, iterations=2),
    )
    movies = initial_factors
    for _ in range(2):
        users = brute_force.solve_users(chain, movies, 0.1)
        movies = movies | brute_force.solve_movies(chain, users, 0.1)
    assert (set(users), set(movies)) == ({0, 1}, {0, 1, 2, 99})
    assert_vectors(model.users, users)
    assert_vectors(model.movies, movies)


def test_fit_recovers_from_executor_loss(spark, odd):
    initial_fits = [FitState(2, 0.1)]
    with create_solver(union_as_periods(odd.ratings), initial_fits) as solver:
        fits = solver.advance(initial_fits)
        simulate_executor_loss(spark)
        [fit] = solver.advance(fits)
        assert_vectors(
            solver.users(fit), brute_force.als(collect_rows(odd.ratings), 2, 0.1, 2)[0]
        )


def test_predicts_held_out_ratings_of_low_rank_matrix(spark):
    rng = np.random.default_rng(3)
    rating_matrix = rng.normal(size=(60, 2)) @ rng.normal(size=(2, 40))
    rows = [
        (user, movie, rating_matrix[user, movie])
        for user, movie in rng.permutation(list(np.ndindex(60, 40)))
    ]
    train, test = (
        create_df(spark, schemas.SPLIT_RATINGS, split)
        for split in (rows[:1800], rows[1800:])
    )
    error = error_of(
        fitting.fit(train, AlsParams(rank=2, reg=0.001, iterations=10)).predict(test)
    )
    assert error.n_scored == 600
    assert error.rmse < 0.05 * rating_matrix.std()


@pytest.mark.parametrize(
    "make",
    [
        lambda: FitState(0, 0.1),
        lambda: FitState(1, 0.0),
        lambda: AlsParams(iterations=0),
    ],
)
def test_rejects_invalid_hyperparameters(make):
    with pytest.raises(ValueError):
        make()


def test_preaggregates_only_hot_users_without_changing_factors(spark, monkeypatch):
    monkeypatch.setattr("matinee.operators.als.solver._BUSY_RATINGS", 100)
    regular_rows = [
        (user, (user + i) % 7, 1.0 + user * i % 5)
        for user in range(1, 30)
        for i in (0, 1, 3, 7)
    ]
    rows = [*regular_rows, *((0, i % 5, 1.0 + i % 3) for i in range(1000))]
    ratings = create_df(spark, schemas.SPLIT_RATINGS, rows)
    assert (
        sorted(
            row.n
            for row in aggregate_hot_user_pairs(
                union_as_periods(ratings), len(rows)
            ).collect()
        )
        == [1] * 116 + [200] * 5
    )
    model, (users, movies) = fitting.fit(
        ratings, AlsParams(4, 0.1, 2)
    ), brute_force.als(rows, 4, 0.1, 2)
    assert_vectors(model.users, users)
    assert_vectors(model.movies, movies)


@pytest.mark.parametrize("n_pairs", [0, 900])
@pytest.mark.parametrize("rank", [1, 8])
def test_normal_equations_match_per_pair_accumulation(rank, n_pairs):
    rng = np.random.default_rng(0)
    expected = np.zeros((300, sums_width(rank)))
    row_indices = rng.integers(300, size=n_pairs)
    vector_indices = rng.integers(9, size=n_pairs)
    vectors, (counts, totals) = rng.normal(size=(9, rank)), rng.uniform(
        1, 5, (2, n_pairs)
    )
    vectors[0] = np.nan
    for row, vector, count, total in zip(
        row_indices, vectors[vector_indices], counts, totals
    ):
        if not np.isnan(vector[0]):
            expected[row] += [
                count,
                *total * vector,
                *count * np.outer(vector, vector)[np.triu_indices(rank)],
            ]
    np.testing.assert_allclose(
        accumulate_normal_equations(
            row_indices, 300, vector_indices, vectors, counts, totals
        ),
        expected,
        atol=1e-12,
    )
