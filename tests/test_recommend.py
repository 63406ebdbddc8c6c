"""Tests for top-k recommendations and nearest-neighbour search over factor vectors."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from matinee import schemas
from matinee.operators.matching import TopKMatcher
from matinee.operators.model import FactorModel
from matinee.operators.recommend import (
    get_nth_user,
    recommend_approximate,
    recommend_rank_one,
    build_recommender,
)
from matinee.operators.similarity import (
    find_approximate_neighbours,
    find_exact_neighbours,
)
from tests import brute_force
from tests.helpers import (
    assert_approx_top_k,
    assert_rows,
    fail,
    create_df,
    physical_plan,
    collect_rows,
    vectors_of,
)

parametrize_matchers = pytest.mark.parametrize(
    "matcher", [TopKMatcher(), TopKMatcher(max_entries=20)], ids=["broadcast", "tiles"]
)


@pytest.fixture(scope="module")
def sides(odd):
    return odd.model.users.toDF("id", "features"), odd.model.movies.toDF(
        "id", "features"
    )


def create_vector_df(spark, schema, matrix):
    return create_df(spark, schema, enumerate(matrix.tolist()))


@parametrize_matchers
def test_all_strategies_return_same_matches(sides, matcher):
    expected = brute_force.top_k_matches(*map(vectors_of, sides))
    assert_rows(matcher.among_few(*sides), expected, tolerance=0)
    assert_rows(matcher.for_few(*sides), expected, tolerance=0)


@parametrize_matchers
def test_excluded_pairs_shorten_top_k_only_when_candidates_run_out(odd, sides, matcher):
    excluded_df = odd.ratings.select("user_id", "movie_id").toDF("id", "match_id")
    expected = brute_force.top_k_matches(
        *map(vectors_of, sides), barred=set(collect_rows(excluded_df))
    )
    assert len(expected) < 5 * sides[0].count()
    assert_rows(matcher.among_few(*sides, excluded_df), expected)


@parametrize_matchers
def test_table_can_be_matched_against_itself(sides, matcher):
    _, movies_df = sides
    assert_rows(
        matcher.among_few(movies_df, movies_df),
        brute_force.top_k_matches(vectors_of(movies_df), vectors_of(movies_df)),
    )


@parametrize_matchers
def test_empty_input_returns_no_matches(sides, matcher):
    users_df, movies_df = sides
    for inputs in ((users_df.limit(0), movies_df), (users_df, movies_df.limit(0))):
        assert (
            matcher.among_few(*inputs).count() == matcher.for_few(*inputs).count() == 0
        )


@parametrize_matchers
def test_physical_plan_contains_no_join(sides, matcher):
    assert "Join" not in physical_plan(matcher.among_few(*sides))


def test_matcher_rejects_zero_k():
    with pytest.raises(ValueError, match="at least one place"):
        TopKMatcher(0)


def test_rank_one_recommendations_respect_user_factor_sign(odd):
    model = odd.old_model
    expected = brute_force.top_k_matches(
        vectors_of(model.users), vectors_of(model.movies), k=3
    )
    assert_rows(
        recommend_rank_one(model, 3).drop("user_factor", "movie_factor"), expected
    )


def test_early_stopping_search_meets_recall_and_score_bounds(spark):
    rng = np.random.default_rng(1)
    users = rng.normal(size=(3000, 3))
    movies = rng.normal(size=(400, 3))
    model = FactorModel(
        create_vector_df(spark, schemas.USER_FACTORS, users),
        create_vector_df(spark, schemas.MOVIE_FACTORS, movies),
    )
    recommendations_df = recommend_approximate(model)
    assert_approx_top_k(
        recommendations_df,
        dict(enumerate(users)),
        dict(enumerate(movies)),
        min_hits=0.95,
    )
    normalized_movies_df = create_vector_df(
        spark,
        schemas.MOVIE_FACTORS,
        movies / np.linalg.norm(movies, axis=1, keepdims=True),
    )
    recommenders = (
        build_recommender(normalized_movies_df, slack=slack) for slack in (0.15, 0.0)
    )
    approx_scores, exact_scores = (
        np.array(sorted(collect_rows(recommender(model.users))))[:, 3]
        for recommender in recommenders
    )
    assert (approx_scores < exact_scores).any() and (
        approx_scores >= 0.85 * exact_scores
    ).all()


def test_approximate_neighbours_handle_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 6))
    vectors[::3] = vectors[0]
    unit_vectors = dict(
        enumerate(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    )
    with_zero_vector_df = create_vector_df(
        spark, schemas.USER_FACTORS, np.vstack([vectors, np.zeros(6)])
    )
    neighbours_df = find_approximate_neighbours(
        with_zero_vector_df, "user_id", window=40
    )
    assert_approx_top_k(neighbours_df, unit_vectors, unit_vectors, min_hits=0.8)
    with pytest.raises(ValueError, match="do not reach a recall"):
        find_approximate_neighbours(
            with_zero_vector_df, "user_id", window=6, max_curves=4
        )


@pytest.mark.parametrize("n_vectors", [1, 3])
def test_small_input_does_not_fall_back_to_exact_search(spark, monkeypatch, n_vectors):
    monkeypatch.setattr(TopKMatcher, "against", fail)
    neighbours_df = find_approximate_neighbours(
        create_vector_df(spark, schemas.USER_FACTORS, np.eye(n_vectors)), "user_id"
    )
    assert neighbours_df.count() == n_vectors * (n_vectors - 1)


def test_exact_neighbours_include_parallel_vectors_and_exclude_self(spark):
    vectors_df = create_vector_df(
        spark, schemas.MOVIE_FACTORS, np.outer([0, 1, 3, 7, 0.1], [0.3, 0.7])
    )
    neighbours_df = find_exact_neighbours(vectors_df, "movie_id", k=1)
    assert_rows(
        neighbours_df, [(1, 1, 2, 1.0), (2, 1, 1, 1.0), (3, 1, 1, 1.0), (4, 1, 1, 1.0)]
    )


@pytest.mark.parametrize(("position", "user_id"), [(1, 0), (3, 20), (139, 40)])
def test_get_nth_user_clamps_to_last_user(spark, position, user_id):
    users_df = spark.range(5).select((40 - col("id") * 10).alias("user_id"))
    assert collect_rows(get_nth_user(users_df, position)) == [(user_id,)]
