"""ALS solver for catalogs small enough to broadcast. Ratings are shuffled only once, before the first iteration."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from matinee import schemas
from matinee.kernels.arrays import to_matrix, to_vectors
from matinee.kernels.normal_equations import solve, sums_width
from matinee.kernels.rating_blocks import pack, deserialize_blocks
from matinee.operators.als.solver import FitState, Solver
from matinee.support.frames import create_local_df
from matinee.support.sizing import count_chunks, compute_task_count

_PAIRS_PER_BLOCK = 100_000
_RATINGS_PER_TASK = (200_000, 16_000_000)
_SUMS_PER_SHARD = 4_000_000

_SHARD_SCHEMA = "shard INT, matrix BINARY"
_PARTIAL_SUMS_SCHEMA = f"{_SHARD_SCHEMA}, touched BINARY"
_PARTIAL_ERRORS_SCHEMA = (
    "fit BIGINT, period BIGINT, n_scored DOUBLE, total_error DOUBLE"
)


class BroadcastSolver(Solver):
    """Caches rating pairs partitioned by user and broadcasts the movie factors. ``movie_ids`` must be sorted.

    In each pass, a task solves its users' factors from the broadcast movie factors and accumulates partial
    normal-equation sums per movie. These sums are shuffled by movie shard and solved there. User factors are never
    shuffled. If an executor is lost, its cached partitions are recomputed from the ratings: no pass depends on the
    lineage of an earlier one.
    """

    def __init__(self, pairs: DataFrame, movie_ids: np.ndarray, n_ratings: int):
        self._spark = pairs.sparkSession
        self._movie_ids = movie_ids
        self._n_tasks = compute_task_count(self._spark, n_ratings, *_RATINGS_PER_TASK)
        broadcast_ids = self._spark.sparkContext.broadcast(movie_ids)
        self._blocks = (
            pairs.repartition(self._n_tasks, "user_id")
            .sortWithinPartitions("user_id")
            .mapInArrow(
                lambda batches: pack(batches, broadcast_ids.value, _PAIRS_PER_BLOCK),
                "block BINARY",
            )
            .persist()
        )

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def resume(self, fit: FitState, movies: DataFrame) -> FitState:
        rated_movies = self._spark.createDataFrame(
            pa.table({"movie_id": self._movie_ids})
        )
        saved_factors = movies.join(rated_movies, "movie_id", "left_semi").toArrow()
        matrix = np.full((len(self._movie_ids), fit.rank), np.nan)
        if len(saved_factors):
            matrix[np.searchsorted(self._movie_ids, saved_factors["movie_id"])] = (
                to_matrix(saved_factors["features"])
            )
        return replace(fit, movies=matrix)

    def advance(self, fits: Sequence[FitState]) -> list[FitState]:
        n_movies = len(self._movie_ids)
        if n_movies == 0:
            return [replace(fit, movies=np.empty((0, fit.rank))) for fit in fits]
        n_sums = self._n_tasks * n_movies * sum(sums_width(fit.rank) for fit in fits)
        n_shards = min(n_movies, count_chunks(n_sums, _SUMS_PER_SHARD))
        fit_params, broadcast_factors = self._share(fits)
        sums = self._blocks.mapInArrow(
            lambda blocks: _sum_by_movie(
                blocks, fit_params, broadcast_factors.value, n_movies, n_shards
            ),
            _PARTIAL_SUMS_SCHEMA,
        )
        try:
            shards = _solve_movie_shards(sums, fit_params, n_shards)
        finally:
            broadcast_factors.destroy()
        matrix = np.frombuffer(b"".join(shards["matrix"].to_pylist())).reshape(
            n_movies, -1
        )
        factors_per_fit = _columns(matrix, [fit.rank for fit in fits])
        return [
            replace(fit, movies=factors) for fit, factors in zip(fits, factors_per_fit)
        ]

    def movies(self, fit: FitState) -> DataFrame:
        table = pa.Table.from_batches(
            [_build_vector_batch("movie_id", self._movie_ids, fit.movies)]
        )
        if len(table) == 0:
            return create_local_df(self._spark, [], schemas.MOVIE_FACTORS)
        return self._spark.createDataFrame(table).coalesce(
            count_chunks(fit.movies.size, _SUMS_PER_SHARD)
        )

    def users(self, fit: FitState) -> DataFrame:
        fit_params, broadcast_factors = self._share([fit])
        return self._blocks.mapInArrow(
            lambda blocks: _solve_users(
                blocks, fit_params[0], broadcast_factors.value[0]
            ),
            schemas.USER_FACTORS,
        )

    def _partial_errors(self, fits: Sequence[FitState]) -> DataFrame:
        fit_params, broadcast_factors = self._share(fits)
        return self._blocks.mapInArrow(
            lambda blocks: _compute_partial_errors(
                blocks, fit_params, broadcast_factors.value
            ),
            _PARTIAL_ERRORS_SCHEMA,
        )

    def _share(self, fits: Sequence[FitState]) -> tuple[list[FitState], Broadcast]:
        """Return the fits without their movie factors, and a broadcast variable holding those factors."""
        broadcast_factors = self._spark.sparkContext.broadcast(
            [fit.movies for fit in fits]
        )
        return [replace(fit, movies=None) for fit in fits], broadcast_factors


def _sum_by_movie(
    blocks: Iterator[pa.RecordBatch],
    fits: Sequence[FitState],
    movie_factors: Sequence,
    n_movies: int,
    n_shards: int,
) -> Iterator[pa.RecordBatch]:
    """Yield, per shard, a mask of the movies rated in this partition and the partial sums for only those movies."""
    sums = [np.zeros((n_movies, sums_width(fit.rank))) for fit in fits]
    is_rated = np.zeros(n_movies, bool)
    for block in deserialize_blocks(blocks):
        is_rated[block.movie_slots] = True
        for fit, movies, fit_sums in zip(fits, movie_factors, sums):
            train_block = block.through(fit.last_period)
            users = (
                train_block.start_vectors(fit.rank)
                if movies is None
                else train_block.user_vectors(movies, fit.reg)
            )
            fit_sums[block.movie_slots] += train_block.movie_sums(users)
    masks = np.array_split(is_rated, n_shards)
    shards = [
        shard[mask]
        for shard, mask in zip(np.array_split(np.hstack(sums), n_shards), masks)
    ]
    yield _build_shard_batch(dict(enumerate(shards))).append_column(
        "touched", pa.array([mask.tobytes() for mask in masks])
    )


def _solve_movie_shards(
    sums: DataFrame, fits: Sequence[FitState], n_shards: int
) -> pa.Table:
    """Return the new movie factors in shard order. A single shard is solved on the driver, as it is not worth a shuffle."""
    if n_shards == 1:
        return pa.Table.from_batches(_solve_movies(sums.toArrow().to_batches(), fits))
    by_shard = sums.repartitionById(n_shards, "shard")
    return (
        by_shard.mapInArrow(lambda batches: _solve_movies(batches, fits), _SHARD_SCHEMA)
        .toArrow()
        .sort_by("shard")
    )


def _solve_movies(
    batches: Iterable[pa.RecordBatch], fits: Sequence[FitState]
) -> Iterator[pa.RecordBatch]:
    widths = [sums_width(fit.rank) for fit in fits]
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for shard, packed_sums, packed_mask in zip(
            batch["shard"].to_pylist(), batch["matrix"], batch["touched"]
        ):
            is_rated = np.frombuffer(packed_mask.as_buffer(), bool)
            if shard not in totals:
                totals[shard] = np.zeros((len(is_rated), sum(widths)))
            totals[shard][is_rated] += np.frombuffer(packed_sums.as_buffer()).reshape(
                -1, sum(widths)
            )
    for shard, total in totals.items():
        factors = [
            solve(sums, fit.rank, fit.reg)
            for fit, sums in zip(fits, _columns(total, widths))
        ]
        yield _build_shard_batch({shard: np.hstack(factors)})


def _solve_users(
    blocks: Iterator[pa.RecordBatch], fit: FitState, movies: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block in deserialize_blocks(blocks):
        yield _build_vector_batch(
            "user_id",
            block.user_ids,
            block.through(fit.last_period).user_vectors(movies, fit.reg),
        )


def _compute_partial_errors(
    blocks: Iterator[pa.RecordBatch], fits: Sequence[FitState], movie_factors: Sequence
) -> Iterator[pa.RecordBatch]:
    for block in deserialize_blocks(blocks):
        for index, (fit, movies) in enumerate(zip(fits, movie_factors)):
            counts, errors = block.period_errors(
                block.through(fit.last_period).user_vectors(movies, fit.reg), movies
            )
            key = {"fit": np.full(len(counts), index), "period": np.arange(len(counts))}
            yield pa.record_batch({**key, "n_scored": counts, "total_error": errors})


def _build_shard_batch(matrices: dict[int, np.ndarray]) -> pa.RecordBatch:
    packed = [matrix.tobytes() for matrix in matrices.values()]
    return pa.record_batch(
        {"shard": pa.array(list(matrices), pa.int32()), "matrix": packed}
    )


def _build_vector_batch(
    key: str, ids: np.ndarray, matrix: np.ndarray
) -> pa.RecordBatch:
    is_solved = ~np.isnan(matrix[:, 0])
    return pa.record_batch(
        {key: ids[is_solved], "features": to_vectors(matrix[is_solved])}
    )


def _columns(matrix: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    return np.split(matrix, np.cumsum(widths)[:-1], axis=1)
