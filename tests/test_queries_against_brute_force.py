"""Check queries that have no SQL equivalent against brute-force results or, if approximate, their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from matinee.operators import sketches
from matinee.plans.grid import ParamGrid
from matinee.queries import (
    evaluation,
    ingest,
    popularity,
    ratings,
    recommending,
    sql,
    streams,
    training,
)
from matinee.queries.catalog import QUERIES
from tests import brute_force
from tests.helpers import (
    assert_approx_top_k,
    assert_rows,
    parse_query_docs,
    collect_rows,
    fetch_sql_rows,
    vectors_of,
)

QUERIES_WITHOUT_SQL = [name for name in QUERIES if not sql.has_statement(name)]
EXPECTED_RUN_COUNTS = {
    "fit_evaluate_save_als": 1,
    "fit_spark_ml_als": 1,
    "stream_retrain_while_serving": 2,
    "backtest_als_over_time": 4,
    "tune_als_rank": 4,
    "tune_als_grid": 24,
}


@pytest.fixture(scope="module")
def all_rows(odd_dir):
    return fetch_sql_rows(odd_dir, "ratings")


@pytest.fixture(scope="module")
def train(all_rows):
    return brute_force.split(all_rows)[0]


@pytest.fixture(scope="module")
def held_out(all_rows):
    return brute_force.split(all_rows)[1]


@pytest.fixture(scope="module")
def grid_runs(train, held_out):
    """Return (regularization, iterations, model, test metrics) for each run of the default parameter grid."""
    return [
        (reg, n_iterations, model, brute_force.count_and_rmse(held_out, *model))
        for reg in ParamGrid.regs
        for n_iterations, model in enumerate(
            islice(brute_force.als_iterations(train, 1, reg), 40), start=1
        )
        if n_iterations in ParamGrid.iterations
    ]


def load_saved_vectors(data_dir):
    return [
        vectors_of(fetch_sql_rows(data_dir, table))
        for table in ("user_factors", "movie_factors")
    ]


def assert_quantile(sorted_values, percent, value):
    target_rank = len(sorted_values) * percent / 100
    tolerance = len(sorted_values) / 1000 + 1
    assert value in sorted_values
    assert (
        bisect_left(sorted_values, value) - tolerance
        <= target_rank
        <= bisect_right(sorted_values, value) + tolerance
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_tables_return_no_rows_or_null_metrics(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    rows = result.collect()
    assert result.columns == parse_query_docs()[name][1]
    assert len(rows) == EXPECTED_RUN_COUNTS.get(name, 0)
    assert all(
        row[column] is None
        for row in rows
        for column in result.columns
        if column.endswith("rmse")
    )
    assert not any(
        row.asDict().get(column)
        for row in rows
        for column in ("n_scored", "is_best", "promoted")
    )


def test_fit_evaluate_save_als(spark, odd_dir, train, held_out):
    metrics = brute_force.count_and_rmse(held_out, *brute_force.als(train, 1, 1.0, 20))
    assert_rows(
        training.fit_evaluate_save_als(spark, odd_dir),
        [(len(train), len(held_out), *metrics)],
    )


def test_fit_spark_ml_als(spark, odd_dir, train, held_out):
    metrics = brute_force.count_and_rmse(held_out, *brute_force.als(train, 1, 1.0, 20))
    assert_rows(
        training.fit_spark_ml_als(spark, odd_dir),
        [(len(train), len(held_out), *metrics)],
        tolerance=1e-5,
    )


def test_als_rank1_convergence(spark, odd_dir, train, held_out):
    curve = []
    for iteration, model in enumerate(
        islice(brute_force.als_iterations(train, 1, 0.01), 40), start=1
    ):
        curve.append(
            (
                iteration,
                *(
                    brute_force.count_and_rmse(rows, *model)[1]
                    for rows in (train, held_out)
                ),
            )
        )
        if iteration > 1 and abs(curve[-1][1] - curve[-2][1]) < 1e-5:
            break
    assert_rows(training.als_rank1_convergence(spark, odd_dir), curve)


def test_tune_als_grid(spark, odd_dir, held_out, grid_runs):
    runs = sorted(collect_rows(training.tune_als_grid(spark, odd_dir)))
    expected = [
        (i, reg, n_iterations, len(held_out), *metrics)
        for i, (reg, n_iterations, _, metrics) in enumerate(grid_runs, start=1)
    ]
    assert_rows([run[:6] for run in runs], expected)
    *_, rmses, saved, is_best = map(list, zip(*runs))
    assert saved == [
        all(rmse < previous_rmse for previous_rmse in rmses[:i])
        for i, rmse in enumerate(rmses)
    ]
    assert is_best == [i == rmses.index(min(rmses)) for i in range(24)]


def test_recommend_from_best_run(spark, odd_dir, grid_runs):
    *_, (users, movies), (_, rmse) = min(grid_runs, key=lambda run: run[-1][1])
    recommendations = brute_force.top_k_matches(users, movies)
    expected = [
        (*entry, users[entry[0]][0], movies[entry[2]][0], rmse)
        for entry in recommendations
    ]
    assert_rows(recommending.recommend_from_best_run(spark, odd_dir), expected)


def test_tune_als_rank(spark, odd_dir, train, held_out):
    runs = []
    for rank in (1, 2, 4, 8):
        model = brute_force.als(train, rank, 0.1, 10)
        n_scored, test_rmse = brute_force.count_and_rmse(held_out, *model)
        runs.append(
            (rank, n_scored, brute_force.count_and_rmse(train, *model)[1], test_rmse)
        )
    best = min(runs, key=lambda run: run[3])
    assert runs[-1][2] <= runs[0][2]
    assert_rows(
        training.tune_als_rank(spark, odd_dir),
        [(*run, run is best) for run in runs],
        tolerance=1e-6,
    )


def test_backtest_als_over_time(spark, odd_dir, all_rows):
    sorted_rows = brute_force.sort_by_time(all_rows)
    expected = []
    for percent in (60, 70, 80, 90):
        train_end = len(sorted_rows) * percent // 100
        test_end = len(sorted_rows) * (percent + 10) // 100
        metrics = brute_force.count_and_rmse(
            sorted_rows[train_end:test_end],
            *brute_force.als(sorted_rows[:train_end], 1, 0.1, 20),
        )
        expected.append((percent, train_end, test_end - train_end, *metrics))
    assert_rows(training.backtest_als_over_time(spark, odd_dir), expected)


def test_refit_from_saved_model(spark, odd_dir, all_rows):
    _, movies = load_saved_vectors(odd_dir)
    for _ in range(3):
        users = brute_force.solve_users(all_rows, movies, 0.1)
        movies |= brute_force.solve_movies(all_rows, users, 0.1)
    expected = [
        (side, key, *entry)
        for side, vectors in (("user", users), ("movie", movies))
        for key, vector in vectors.items()
        for entry in enumerate(vector)
    ]
    assert_rows(training.refit_from_saved_model(spark, odd_dir), expected)


def test_raw_files_to_recommendations(spark, odd_dir):
    train, _ = brute_force.split(fetch_sql_rows(odd_dir, "load_ratings"))
    titles = dict(fetch_sql_rows(odd_dir, "delivered_movies", "movie_id, title"))
    recommendations = brute_force.top_k_matches(*brute_force.als(train, 1, 1.0, 20))
    result = ingest.raw_files_to_recommendations(spark, odd_dir)
    assert_rows(result, [(*entry, titles.get(entry[2])) for entry in recommendations])


def test_fold_in_new_users(spark, odd_dir, all_rows):
    users, movies = load_saved_vectors(odd_dir)
    new_user_ratings = [
        row for row in all_rows if row[0] not in users and row[1] in movies
    ]
    counts = Counter(row[0] for row in new_user_ratings)
    recommendations = brute_force.top_k_matches(
        brute_force.solve_users(new_user_ratings, movies, 0.1), movies, decimals=9
    )
    assert_rows(
        recommending.fold_in_new_users(spark, odd_dir),
        [(*entry, counts[entry[0]]) for entry in recommendations],
    )


def test_stream_fold_in_new_users(spark, data_dir):
    users, movies = load_saved_vectors(data_dir)
    streamed_ratings = fetch_sql_rows(
        data_dir, "valid_messages", "user_id, movie_id, rating"
    )
    new_user_ratings = [
        row for row in streamed_ratings if row[0] not in users and row[1] in movies
    ]
    counts = Counter(row[0] for row in new_user_ratings)
    vectors = brute_force.solve_users(new_user_ratings, movies, 0.1)
    expected = [
        (user, *entry, counts[user])
        for user, vector in vectors.items()
        for entry in enumerate(vector)
    ]
    assert_rows(streams.stream_fold_in_new_users(spark, data_dir), expected)


def test_stream_retrain_while_serving(spark, sample_dir):
    first, second = sorted(
        streams.stream_retrain_while_serving(spark, sample_dir).collect()
    )
    requests = sorted(
        fetch_sql_rows(sample_dir, "requests", "message_id, user_id IS NOT NULL")
    )
    batch_offsets = [len(requests) * batch // 6 for batch in range(7)]
    n_stored = len(fetch_sql_rows(sample_dir, "ratings"))
    assert (first.live_model, first.promoted, second.live_model) == (
        "current",
        True,
        first.candidate_model,
    )
    assert n_stored < first.n_train < second.n_train
    for refit, n_messages in ((first, batch_offsets[2]), (second, batch_offsets[4])):
        assert refit.promoted == (refit.candidate_rmse < refit.live_rmse)
        assert (
            refit.n_train + refit.n_holdout + refit.n_unused + refit.n_quarantined
            == n_stored + n_messages
        )
    cutover = batch_offsets[5 if second.promoted else 6]
    for refit, served in (
        (first, requests[batch_offsets[3] : cutover]),
        (second, requests[cutover:]),
    ):
        assert refit.n_answered == sum(has_user_id for _, has_user_id in served)


def test_refresh_store_after_delivery(spark, odd_dir, all_rows):
    users, movies = load_saved_vectors(odd_dir)
    new_ratings = [
        row for row in fetch_sql_rows(odd_dir, "load_ratings") if row[1] in movies
    ]
    affected_users = {row[0] for row in new_ratings}
    affected_ratings = [
        row
        for row in all_rows + new_ratings
        if row[0] in affected_users and row[1] in movies
    ]
    recommendations = brute_force.top_k_matches(
        users | brute_force.solve_users(affected_ratings, movies, 0.1),
        movies,
        decimals=9,
    )
    assert affected_users - set(users) and set(users) - affected_users
    expected = [(*entry, 1 + (entry[0] in affected_users)) for entry in recommendations]
    assert_rows(recommending.refresh_store_after_delivery(spark, odd_dir), expected)


def test_approx_recommend_all_users(spark, data_dir):
    assert_approx_top_k(
        recommending.approx_recommend_all_users(spark, data_dir),
        *load_saved_vectors(data_dir),
        min_hits=0.9,
    )


def test_approx_similar_users(spark, data_dir):
    users, _ = load_saved_vectors(data_dir)
    unit_vectors = {
        user: vector / np.linalg.norm(vector)
        for user, vector in users.items()
        if vector.any()
    }
    assert_approx_top_k(
        recommending.approx_similar_users(spark, data_dir),
        unit_vectors,
        unit_vectors,
        min_hits=0.8,
    )


def test_approx_split_cutoffs(spark, data_dir):
    timestamps = sorted(
        timestamp for (timestamp,) in fetch_sql_rows(data_dir, "ratings", "rated_at")
    )
    cutoffs = collect_rows(ratings.approx_split_cutoffs(spark, data_dir))
    assert [row[0] for row in cutoffs] == list(range(10, 100, 10))
    for percent, cutoff, n_before, n_through in cutoffs:
        assert_quantile(timestamps, percent, cutoff)
        assert (n_before, n_through) == (
            bisect_left(timestamps, cutoff),
            bisect_right(timestamps, cutoff),
        )


def test_approx_error_quantiles(spark, data_dir):
    errors = sorted(
        map(
            abs,
            brute_force.errors(
                fetch_sql_rows(data_dir, "ratings"), *load_saved_vectors(data_dir)
            ),
        )
    )
    quantiles = collect_rows(evaluation.approx_error_quantiles(spark, data_dir))
    assert [row[:2] for row in quantiles] == [
        (percent, len(errors)) for percent in (50, 90, 95, 99)
    ]
    for percent, _, error in quantiles:
        assert_quantile(errors, percent, error)


def test_approx_popular_movies(spark, data_dir):
    counts = Counter(
        movie for (movie,) in fetch_sql_rows(data_dir, "ratings", "movie_id")
    )
    titles = dict(fetch_sql_rows(data_dir, "movies", "movie_id, title"))
    total = counts.total()
    heavy_hitters = collect_rows(popularity.approx_popular_movies(spark, data_dir))
    assert {row[0] for row in heavy_hitters} >= {
        movie for movie, count in counts.items() if count > 0.005 * total
    }
    for movie, title, estimate in heavy_hitters:
        assert title == titles.get(movie)
        assert counts[movie] >= 0.004 * total
        assert estimate == pytest.approx(counts[movie], abs=0.001 * total)


def test_approx_raters_per_movie(spark, data_dir):
    pairs = fetch_sql_rows(data_dir, "ratings", "user_id, movie_id")
    n_ratings, n_raters = (
        Counter(movie for _, movie in rows) for rows in (pairs, set(pairs))
    )
    estimates = collect_rows(ratings.approx_raters_per_movie(spark, data_dir))
    assert_rows([row[:2] for row in estimates], n_ratings.items())
    assert {movie: raters for movie, _, raters in estimates} == pytest.approx(
        n_raters, rel=0.05
    )


def test_duplicates_do_not_change_high_cardinality_rater_estimate(spark):
    distinct_df = spark.range(200_000).select(
        col("id").alias("user_id"), lit(1).alias("movie_id")
    )
    estimates = [
        sketches.estimate_raters_per_movie(df).first().approx_raters
        for df in (distinct_df, distinct_df.union(distinct_df))
    ]
    assert estimates[0] == estimates[1] == pytest.approx(200_000, rel=0.05)


def test_stream_approx_active_users(spark, data_dir):
    requests = [
        row
        for row in fetch_sql_rows(data_dir, "requests", "sent_second, user_id")
        if row[1] is not None
    ]
    hourly_rows = collect_rows(streams.stream_approx_active_users(spark, data_dir))
    assert_rows(
        [row[:2] for row in hourly_rows],
        Counter(timestamp - timestamp % 3600 for timestamp, _ in requests).items(),
    )
    for window_start, _, n_users, n_cumulative_users in hourly_rows:
        cumulative_requests = [
            (timestamp, user)
            for timestamp, user in requests
            if timestamp < window_start + 3600
        ]
        assert n_users == pytest.approx(
            len(
                {
                    user
                    for timestamp, user in cumulative_requests
                    if timestamp >= window_start
                }
            ),
            rel=0.05,
        )
        assert n_cumulative_users == pytest.approx(
            len({user for _, user in cumulative_requests}), rel=0.05
        )
