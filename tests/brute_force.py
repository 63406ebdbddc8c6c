"""Brute-force reference implementations for results that cannot be expressed in SQL.

Ratings are tuples that start with (user, movie, rating). Vectors are dictionaries that map ids to arrays.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from itertools import islice

import numpy as np

Vectors = Mapping[int, np.ndarray]


def sort_by_time(ratings: Iterable[tuple]) -> list[tuple]:
    return sorted(ratings, key=lambda row: (row[3], *row[:3]))


def split(ratings: Sequence[tuple]) -> tuple[list[tuple], list[tuple]]:
    ordered = sort_by_time(ratings)
    size = len(ratings)
    return ordered[: size * 6 // 10], ordered[size - size * 4 // 10 :]


def solve_users(
    ratings: Iterable[tuple], movie_factors: Vectors, reg: float
) -> Vectors:
    ratings_by_user = defaultdict(list)
    for user, movie, rating, *_ in ratings:
        if movie in movie_factors:
            ratings_by_user[user].append((movie_factors[movie], rating))
    user_factors = {}
    for user, rows in ratings_by_user.items():
        vectors, targets = map(np.array, zip(*rows))
        penalty = reg * len(rows) * np.eye(vectors.shape[1])
        user_factors[user] = np.linalg.solve(
            vectors.T @ vectors + penalty, vectors.T @ targets
        )
    return user_factors


def solve_movies(
    ratings: Iterable[tuple], user_factors: Vectors, reg: float
) -> Vectors:
    return solve_users(
        ((movie, user, rating) for user, movie, rating, *_ in ratings),
        user_factors,
        reg,
    )


def als_iterations(
    ratings: Sequence[tuple], rank: int, reg: float
) -> Iterator[tuple[Vectors, Vectors]]:
    """Yield the user and movie factors after each ALS iteration, indefinitely."""
    user_factors = {
        row[0]: np.cos(row[0] % (2**31 - 1) * np.arange(rank)) for row in ratings
    }
    while True:
        movie_factors = solve_movies(ratings, user_factors, reg)
        user_factors = solve_users(ratings, movie_factors, reg)
        yield user_factors, movie_factors


def als(
    ratings: Sequence[tuple], rank: int, reg: float, iterations: int
) -> tuple[Vectors, Vectors]:
    return next(islice(als_iterations(ratings, rank, reg), iterations - 1, None))


def errors(
    ratings: Iterable[tuple], user_factors: Vectors, movie_factors: Vectors
) -> list[float]:
    scorable = (
        row for row in ratings if row[0] in user_factors and row[1] in movie_factors
    )
    return [
        rating - dot(user_factors[user], movie_factors[movie])
        for user, movie, rating, *_ in scorable
    ]


def count_and_rmse(
    ratings: Iterable[tuple], user_factors: Vectors, movie_factors: Vectors
) -> tuple[int, float | None]:
    residuals = errors(ratings, user_factors, movie_factors)
    return len(residuals), (
        math.sqrt(np.mean(np.square(residuals))) if residuals else None
    )


def dot(left: np.ndarray, right: np.ndarray) -> float:
    total = 0.0
    for a, b in zip(left.tolist(), right.tolist()):
        total += a * b
    return total


def top_k_matches(
    queries: Vectors,
    candidates: Vectors,
    k: int = 5,
    barred: Container[tuple] = (),
    decimals: int = 300,
) -> list[tuple]:
    """Return (query id, rank, candidate id, score) for each query's top ``k`` candidates by dot product."""
    matches = []
    for query_id, query in queries.items():
        scored = [
            (candidate_id, dot(query, vector))
            for candidate_id, vector in candidates.items()
            if (query_id, candidate_id) not in barred
        ]
        scored.sort(key=lambda match: (-round(match[1], decimals), match[0]))
        matches += [
            (query_id, rank, *match) for rank, match in enumerate(scored[:k], start=1)
        ]
    return matches


def co_rating_neighbours(ratings: Iterable[tuple], k: int = 5) -> list[tuple]:
    users_by_movie = defaultdict(set)
    for user, movie, *_ in ratings:
        users_by_movie[movie].add(user)
    neighbours = []
    for movie, users in users_by_movie.items():
        overlaps = [
            (
                other_movie,
                len(users & other_users),
                len(users & other_users) / len(users | other_users),
            )
            for other_movie, other_users in users_by_movie.items()
            if other_movie != movie and users & other_users
        ]
        overlaps.sort(key=lambda overlap: (-overlap[2], overlap[0]))
        neighbours += [
            (movie, rank, *overlap)
            for rank, overlap in enumerate(overlaps[:k], start=1)
        ]
    return neighbours


def components(ratings: Iterable[tuple]) -> list[tuple]:
    groups: list[set] = []
    for user, movie, *_ in ratings:
        endpoints = {("user", user), ("movie", movie)}
        merged = endpoints.union(*(group for group in groups if group & endpoints))
        groups = [merged, *(group for group in groups if not group & endpoints)]
    members = []
    for group in groups:
        users = [node_id for node_type, node_id in group if node_type == "user"]
        members += [
            (*member, min(users), len(users), len(group) - len(users))
            for member in group
        ]
    return members
