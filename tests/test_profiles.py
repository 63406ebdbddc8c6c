"""Tests for user profile aggregation."""

import re

import pytest

from matinee import schemas
from matinee.operators import profiles
from tests.helpers import assert_rows, create_df, physical_plan


def shuffles_by_user_and_movie(df):
    return bool(
        re.search(r"hashpartitioning\(user_id#\w+, movie_id#", physical_plan(df))
    )


def test_shuffles_by_user_and_movie_only_for_large_catalog(odd, monkeypatch):
    assert not shuffles_by_user_and_movie(
        profiles.build_user_profiles(odd.ratings, odd.tags, odd.movies)
    )
    monkeypatch.setattr(profiles, "_SMALL_CATALOG_BYTES", 0)
    assert shuffles_by_user_and_movie(
        profiles.build_user_profiles(odd.ratings, odd.tags, odd.movies)
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_profiles_handle_nulls_and_duplicate_rows(spark, monkeypatch, is_large):
    if is_large:
        monkeypatch.setattr(profiles, "_SMALL_CATALOG_BYTES", 0)
    ratings = [
        *(
            (1, 10, 4.0, 5),
            (1, 10, 4.0, 5),
            (1, 11, 1.0, 7),
            (1, None, None, None),
            (1, 99, 3.0, 6),
        ),
        *((2, None, None, None), (None, 11, 2.0, 1)),
    ]
    tags = [(1, 10, None, 1), (3, 10, "slow", 1), (None, 10, "slow", 1)]
    movies = [(10, None, "War|War|"), (11, None, "Drama"), (12, None, None)]
    input_dfs = create_df(spark, schemas.RATINGS, ratings), create_df(
        spark, schemas.TAGS, tags
    )
    assert_rows(
        profiles.build_user_profiles(
            *input_dfs, create_df(spark, schemas.MOVIES, movies)
        ),
        [
            (1, 5, 3, 1, 3.0, 7, "War"),
            (2, 1, 0, 0, None, None, None),
            (3, 0, 0, 1, None, None, None),
            (None, 1, 1, 0, 2.0, 1, None),
            (None, 0, 0, 1, None, None, None),
        ],
    )
