"""User rating pairs, packed once into blocks so that each training pass reads them at memory speed."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.kernels.normal_equations import accumulate_normal_equations, solve

# Entry i of a user's initial factor vector is cos(i * angle), where the angle is the user id modulo this prime.
INIT_ANGLE_MODULUS = 2**31 - 1


class RatingPairs(NamedTuple):
    """Columns with one entry per user-movie pair, sorted by period. Users and movies are block-local indices."""

    users: np.ndarray
    movies: np.ndarray
    periods: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    squares: np.ndarray


class RatingBlock(NamedTuple):
    """All rating pairs for ``user_ids``. ``movie_slots`` maps block-local movie indices to global ones."""

    user_ids: np.ndarray
    movie_slots: np.ndarray
    pairs: RatingPairs

    def through(self, period: int) -> RatingBlock:
        """Return the block filtered to pairs up to and including ``period``."""
        end = np.searchsorted(self.pairs.periods, period, side="right")
        return self._replace(
            pairs=RatingPairs(*(column[:end] for column in self.pairs))
        )

    def start_vectors(self, rank: int) -> np.ndarray:
        return np.cos(np.outer(self.user_ids % INIT_ANGLE_MODULUS, np.arange(rank)))

    def user_vectors(self, movie_factors: np.ndarray, reg: float) -> np.ndarray:
        """Solve for the block's user factors, given the full movie factor matrix."""
        user_idx, movie_idx, _, counts, totals, _ = self.pairs
        sums = accumulate_normal_equations(
            user_idx,
            len(self.user_ids),
            movie_idx,
            movie_factors[self.movie_slots],
            counts,
            totals,
        )
        return solve(sums, movie_factors.shape[1], reg)

    def movie_sums(self, user_factors: np.ndarray) -> np.ndarray:
        """Return the block's contribution to the normal equations of the movies at ``movie_slots``."""
        user_idx, movie_idx, _, counts, totals, _ = self.pairs
        return accumulate_normal_equations(
            movie_idx, len(self.movie_slots), user_idx, user_factors, counts, totals
        )

    def period_errors(
        self, user_factors: np.ndarray, movie_factors: np.ndarray
    ) -> list[np.ndarray]:
        """Return, per period, the number of ratings that the factors can score and their total squared error."""
        pairs = self.pairs
        scores = np.einsum(
            "ij,ij->i",
            user_factors.take(pairs.users, 0),
            movie_factors[self.movie_slots].take(pairs.movies, 0),
        )
        errors = pairs.squares + scores * (pairs.counts * scores - 2 * pairs.totals)
        return [
            np.bincount(pairs.periods, np.where(np.isnan(scores), 0.0, terms))
            for terms in (pairs.counts, errors)
        ]


def pack(
    batches: Iterable[pa.RecordBatch], movie_ids: np.ndarray, size: int
) -> Iterator[pa.RecordBatch]:
    """Serialize pairs sorted by user into ``block`` rows of about ``size`` pairs. ``movie_ids`` must be sorted."""
    for user_batch in _rebatch_by_user(batches, size):
        rows = user_batch.sort_by("period")
        users, movies = (
            rows[key].combine_chunks().dictionary_encode()
            for key in ("user_id", "movie_id")
        )
        columns = (
            users.indices,
            movies.indices,
            *rows.select(["period", "n", "total", "squares"]).columns,
        )
        arrays = (
            users.dictionary,
            np.searchsorted(movie_ids, movies.dictionary),
            *columns,
        )
        yield pa.record_batch(
            {
                "block": [
                    pickle.dumps(
                        [_downcast_lossless(np.asarray(array)) for array in arrays]
                    )
                ]
            }
        )


def deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[RatingBlock]:
    for batch in batches:
        for serialized in batch["block"]:
            *keys, counts, totals, squares = pickle.loads(serialized.as_buffer())
            user_ids, movie_slots, *indices = (array.astype(np.int64) for array in keys)
            measures = (array.astype(np.float64) for array in (counts, totals, squares))
            yield RatingBlock(user_ids, movie_slots, RatingPairs(*indices, *measures))


def _downcast_lossless(array: np.ndarray) -> np.ndarray:
    """Downcast to the smallest lossless dtype, which roughly halves the data read per pass."""
    with np.errstate(over="ignore", invalid="ignore"):
        candidates = (
            array.astype(dtype) for dtype in (np.uint8, np.uint16, np.float32)
        )
        return next(
            (
                downcast
                for downcast in candidates
                if np.array_equal(downcast.astype(array.dtype), array)
            ),
            array,
        )


def _rebatch_by_user(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= size:
            pairs = pa.Table.from_batches(buffered)
            user_ids = np.asarray(pairs["user_id"])
            if last_user_start := np.searchsorted(user_ids, user_ids[-1]):
                yield pairs.slice(0, last_user_start)
                buffered = pairs.slice(last_user_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
