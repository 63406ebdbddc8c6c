"""Tests for connected components and co-rating similarity on the user-movie graph."""

import pytest

from matinee.operators import co_rating, components
from matinee.operators.components import find_rating_components
from tests import brute_force
from tests.helpers import assert_rows, create_df, collect_rows

EDGE_SCHEMA = "user_id BIGINT, movie_id BIGINT"


@pytest.mark.parametrize("edges_per_task", [20, 1000])
def test_long_chain_forms_single_component(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr(components, "_EDGES_PER_TASK", edges_per_task)
    edges = [(i // 2, (i + 1) // 2) for i in range(300)]
    assert_rows(
        find_rating_components(create_df(spark, EDGE_SCHEMA, edges)),
        brute_force.components(edges),
    )


def test_user_and_movie_with_same_id_are_distinct_vertices(spark):
    components_df = find_rating_components(
        create_df(spark, EDGE_SCHEMA, [(1, 2), (2, 1), (2, 1)])
    )
    assert_rows(
        components_df,
        [
            ("user", 1, 1, 1, 1),
            ("movie", 2, 1, 1, 1),
            ("user", 2, 2, 1, 1),
            ("movie", 1, 2, 1, 1),
        ],
    )


@pytest.mark.parametrize(
    ("links_per_cohort", "movies_per_shelf"), [(10**6, 15), (100, 10**6), (100, 15)]
)
def test_similarity_is_exact_regardless_of_partitioning(
    odd, monkeypatch, links_per_cohort, movies_per_shelf
):
    monkeypatch.setattr(co_rating, "_COHORTS_PER_MERGE", 2)
    neighbours_df = co_rating.compute_co_rating_similarity(
        odd.ratings, 3, links_per_cohort, movies_per_shelf
    )
    assert_rows(
        neighbours_df, brute_force.co_rating_neighbours(collect_rows(odd.ratings), 3)
    )


def test_skewed_user_basket_is_split_across_tasks(spark, monkeypatch):
    edges = [(0, movie) for movie in range(200)]
    count_overlaps = co_rating.count_overlaps
    edges += [(1 + i // 2, i % 199) for i in range(400)]

    def count_with_basket_size_check(baskets):
        assert max(len(movie_ids) for movie_ids in baskets["own_ids"]) <= 200 / 5
        return count_overlaps(baskets)

    monkeypatch.setattr(co_rating, "count_overlaps", count_with_basket_size_check)
    assert_rows(
        co_rating.compute_co_rating_similarity(create_df(spark, EDGE_SCHEMA, edges), 3),
        brute_force.co_rating_neighbours(edges, 3),
    )


def test_rater_counts_are_sent_once_per_task_not_per_basket(spark, monkeypatch):
    edges = [(user, 2**40 + movie) for user in range(30) for movie in range(9)]
    count_overlaps = co_rating.count_overlaps

    def count_with_rater_count_check(baskets):
        assert sum(len(rater_counts) for rater_counts in baskets["sizes"]) == 9
        return count_overlaps(baskets)

    monkeypatch.setattr(co_rating, "count_overlaps", count_with_rater_count_check)
    assert_rows(
        co_rating.compute_co_rating_similarity(create_df(spark, EDGE_SCHEMA, edges), 3),
        brute_force.co_rating_neighbours(edges, 3),
    )


@pytest.mark.parametrize(("links_per_cohort", "movies_per_shelf"), [(100, 100), (4, 2)])
def test_null_user_counts_as_rater_but_not_as_overlap(
    spark, no_broadcasts, links_per_cohort, movies_per_shelf
):
    edges = [
        (1, 7),
        (1, 7),
        (1, -8),
        (1, None),
        (2, None),
        (3, 9),
        (None, 7),
        (None, 7),
        (None, -8),
        (None, 10),
    ]
    neighbours_df = co_rating.compute_co_rating_similarity(
        create_df(spark, EDGE_SCHEMA, edges), 3, links_per_cohort, movies_per_shelf
    )
    assert_rows(neighbours_df, [(7, 1, -8, 1, 1 / 3), (-8, 1, 7, 1, 1 / 3)])


@pytest.mark.parametrize("links", [[], [(1, None)]])
def test_input_without_movies_returns_no_neighbours(spark, links):
    assert_rows(
        co_rating.compute_co_rating_similarity(create_df(spark, EDGE_SCHEMA, links)), []
    )
