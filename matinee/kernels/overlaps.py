"""Shared-user counts for movie pairs, computed one row of the co-occurrence matrix at a time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import flatten

_MIN_SPARSITY_RATIO = 8


class NeighborOverlaps(NamedTuple):
    """A movie's neighbors: their ids, their user counts and the number of users each shares with the movie."""

    ids: np.ndarray
    sizes: np.ndarray
    shared: np.ndarray

    def closest(self, movie_id: int, n_users: int, k: int) -> NeighborOverlaps:
        """Return the top ``k`` other movies by Jaccard similarity, breaking ties by smaller id."""
        similarity = np.where(
            self.ids == movie_id,
            0.0,
            self.shared / (n_users + self.sizes - self.shared),
        )
        threshold = np.partition(similarity, -k)[-k] if len(similarity) > k else 0.0
        candidate_idx = np.flatnonzero((similarity >= threshold) & (similarity > 0))
        top_k_idx = candidate_idx[
            np.lexsort((self.ids[candidate_idx], -similarity[candidate_idx]))[:k]
        ]
        return NeighborOverlaps(*(column[top_k_idx] for column in self))


def count_overlaps(baskets: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each movie in ``own_ids``, yield its id, the co-occurring movies in ``ids`` and their shared-user counts.

    ``baskets`` has one row per user. Its ids are zero-based indices local to a block of movies.
    """
    (ids, lengths), (own_ids, own_lengths) = flatten(baskets["ids"]), flatten(
        baskets["own_ids"]
    )
    end_offsets = np.cumsum(lengths)
    n_ids = ids.max() + 1
    users_by_movie = np.repeat(np.arange(len(baskets)), own_lengths)[
        np.argsort(own_ids, kind="stable")
    ]
    for own_id, user_rows in enumerate(
        np.split(users_by_movie, np.cumsum(np.bincount(own_ids))[:-1])
    ):
        if len(user_rows):
            cum_lengths = np.cumsum(lengths[user_rows])
            gather_idx = np.repeat(
                end_offsets[user_rows] - cum_lengths, lengths[user_rows]
            ) + np.arange(cum_lengths[-1])
            yield own_id, *_count_slots(ids[gather_idx], n_ids)


def merge_overlaps(
    partial_counts: pa.Table, block: pa.Table
) -> Iterator[tuple[int, int, NeighborOverlaps]]:
    """Sum partial counts from disjoint sets of users, yielding each movie's id, user count and neighbors.

    ``block`` holds the ``movie_ids`` and ``sizes`` of all neighbors.
    """
    partial_counts = partial_counts.sort_by("movie_id")
    ids = flatten(block["movie_ids"])[0]
    sizes = flatten(block["sizes"])[0]
    shared_counts, lengths = flatten(partial_counts["shared"])
    neighbor_idx = np.asarray(
        pc.index_in(pc.list_flatten(partial_counts["ids"]), pa.array(ids))
    )
    movie_ids, group_starts = np.unique(partial_counts["movie_id"], return_index=True)
    split_points = (np.cumsum(lengths) - lengths)[group_starts[1:]]
    by_movie = zip(
        movie_ids,
        np.asarray(partial_counts["size"])[group_starts],
        np.split(neighbor_idx, split_points),
        np.split(shared_counts, split_points),
    )
    for movie_id, n_users, group_idx, group_counts in by_movie:
        totals = np.bincount(group_idx, group_counts).astype(np.int64)
        nonzero_idx = np.flatnonzero(totals)
        yield movie_id, n_users, NeighborOverlaps(
            ids[nonzero_idx], sizes[nonzero_idx], totals[nonzero_idx]
        )


def _count_slots(local_ids: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids and their counts. For rarely rated movies, sorting is faster than a dense bincount."""
    if len(local_ids) * _MIN_SPARSITY_RATIO < n_ids:
        return np.unique(local_ids, return_counts=True)
    counts = np.bincount(local_ids)
    distinct_ids = np.flatnonzero(counts > 0)
    return distinct_ids, counts[distinct_ids]
