"""Item-item similarity, computed as the exact Jaccard similarity of the users who rated each movie.

A self-join of ratings on user would be quadratic in each user's movie count. Instead, a user's movies are collected
into one row (a basket), and tasks accumulate co-occurrence counts from the baskets. The work is partitioned three ways:

* Users are hashed into *cohorts*, so a task reads a bounded share of the ratings, however popular a movie is.
* Movies are split into *shards* (the ``shelf`` column), so baskets and counters are bounded, however active a user
  is. Shards are filled in popularity order, so most users have one or two baskets even with a long-tail catalog.
* Query movies are split into *sub-shards* (the ``shard`` column), so no task computes all pairs of a whole basket,
  however large the table is.

Baskets are replicated across sub-shards, so they contain only *short IDs*: zero-based movie indices within a shard.
Each task receives the actual movie IDs and audience sizes (distinct user counts) once, as arrays in short ID order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from matinee.kernels.arrays import flatten
from matinee.kernels.overlaps import NeighborOverlaps, merge_overlaps, count_overlaps
from matinee.operators.joins import lookup_join
from matinee.operators.ordering import add_row_numbers
from matinee.operators.popularity import count_ratings
from matinee.operators.ranking import LIST_LENGTH, top_k_per_group
from matinee.support.scratch import materialize
from matinee.support.sizing import materialize_for_size_estimate, count_chunks

_COUNTS_SCHEMA = "movie_id BIGINT, size BIGINT, shelf BIGINT, cohort BIGINT, ids ARRAY<BIGINT>, shared ARRAY<BIGINT>"
_OWN_COLUMN_ALIASES = {
    name: f"own_{name}" for name in ("shelf", "ids", "movie_ids", "sizes")
}
_ARRAY_COLUMNS = ("own_movie_ids", "own_sizes", "movie_ids", "sizes")
_N_SHARDS = 8
_COHORTS_PER_MERGE = 64
_COUNTS_PER_BATCH = 500_000
_COUNTS_PER_MERGE = 8_000_000


def compute_co_rating_similarity(
    ratings: DataFrame,
    k: int = LIST_LENGTH,
    interactions_per_cohort: int = 8_000_000,
    movies_per_shard: int = 50_000,
) -> DataFrame:
    """Return each movie's ``k`` most similar movies, with the shared user count ``n_shared`` and the ``similarity``."""
    shard_assignments = _assign_shards(
        count_ratings(ratings.filter("movie_id IS NOT NULL"), "movie_id"),
        movies_per_shard,
    )
    sharded_ratings = lookup_join(
        ratings.select("user_id", "movie_id"), shard_assignments, "movie_id", "inner"
    )
    baskets = sharded_ratings.groupBy("user_id", "shelf").agg(
        sort_array(collect_set("short_id")).alias("ids")
    )
    baskets = materialize(baskets, "baskets")

    interactions = baskets.select("shelf", explode("ids").alias("short_id"))
    audience_sizes = interactions.groupBy("shelf", "short_id").agg(
        count("*").alias("size")
    )
    movies = materialize_for_size_estimate(
        shard_assignments.join(audience_sizes, ["shelf", "short_id"]), "audiences"
    )
    n_movies, n_interactions = movies.agg(count("*"), zeroifnull(F.sum("size"))).first()
    n_cohorts = count_chunks(n_interactions, interactions_per_cohort)

    counts = _count_co_ratings(
        _pair_baskets(baskets, count_chunks(n_movies, movies_per_shard)),
        movies,
        n_cohorts,
        k,
    )
    while n_cohorts > 1:
        n_counts = (
            n_movies
            * min(n_movies, movies_per_shard)
            * min(n_cohorts, _COHORTS_PER_MERGE)
        )
        n_cohorts = count_chunks(n_cohorts, _COHORTS_PER_MERGE)
        counts = _merge(
            counts, movies, count_chunks(n_counts, _COUNTS_PER_MERGE), n_cohorts, k
        )

    pairs = counts.select(
        "movie_id",
        "size",
        inline(arrays_zip("ids", "shared")).alias("neighbour_id", "n_shared"),
    )
    neighbour_sizes = movies.select("movie_id", "size").toDF(
        "neighbour_id", "neighbour_size"
    )
    pairs = lookup_join(
        materialize_for_size_estimate(pairs, "closest"), neighbour_sizes, "neighbour_id"
    )
    similarity = col("n_shared") / (
        col("size") + col("neighbour_size") - col("n_shared")
    )
    order_by = [desc("similarity"), "neighbour_id"]
    ranked = top_k_per_group(
        pairs.withColumn("similarity", similarity), ["movie_id"], order_by, k
    )
    return ranked.select("movie_id", "place", "neighbour_id", "n_shared", "similarity")


def _assign_shards(counts: DataFrame, movies_per_shard: int) -> DataFrame:
    """Assign each movie a shard (``shelf``) by popularity, and a ``short_id`` within that shard."""
    ranked = add_row_numbers(counts, [desc("n_ratings"), "movie_id"], "position")
    index = col("position") - 1
    shard_id = floor(index / movies_per_shard)
    short_id = (index % movies_per_shard).cast("int")
    return ranked.select(
        "movie_id", shard_id.alias("shelf"), short_id.alias("short_id")
    )


def _pair_baskets(baskets: DataFrame, n_shards: int) -> DataFrame:
    """Self-join baskets on user, with the left side aliased as ``own_shelf`` and ``own_ids``."""
    baskets = baskets.filter("user_id IS NOT NULL")
    if n_shards == 1:
        return baskets.withColumns({"own_shelf": col("shelf"), "own_ids": col("ids")})
    return baskets.withColumnsRenamed(_OWN_COLUMN_ALIASES).join(
        baskets.hint("merge"), "user_id"
    )


def _count_co_ratings(
    pairs: DataFrame, movies: DataFrame, n_cohorts: int, k: int
) -> DataFrame:
    """Count each movie's co-ratings per shard and cohort from ``pairs`` of baskets."""

    def iter_overlaps(tile: pa.Table) -> Iterator[tuple[int, int, NeighborOverlaps]]:
        own_ids, own_sizes, ids, sizes = (
            flatten(tile[name])[0] for name in _ARRAY_COLUMNS
        )
        for short_id, neighbours, shared_counts in count_overlaps(tile):
            local_index = short_id // _N_SHARDS
            yield own_ids[local_index], own_sizes[local_index], NeighborOverlaps(
                ids[neighbours], sizes[neighbours], shared_counts
            )

    def count_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(list(batches))
        if len(tile) > 1:
            yield from _generate_count_batches(
                iter_overlaps(tile), tile, k if n_cohorts == 1 else None
            )

    sub_shard_ids = array_distinct(transform("own_ids", _sub_shard_id))
    baskets = (
        pairs.select(
            "own_shelf",
            "own_ids",
            "shelf",
            "ids",
            _hash_partition("user_id", n_cohorts).alias("cohort"),
        )
        .withColumn("shard", explode(sub_shard_ids))
        .withColumn(
            "own_ids",
            F.filter(
                "own_ids", lambda short_id: _sub_shard_id(short_id) == col("shard")
            ),
        )
    )
    # Each tile (group) gets one extra row of movie metadata, because a cogroup could not stream its counts in batches.
    movie_metadata = (
        _collect_shard_movies(movies, _sub_shard_id(col("short_id")).alias("shard"))
        .withColumnsRenamed(_OWN_COLUMN_ALIASES)
        .crossJoin(_collect_shard_movies(movies))
        .withColumn("cohort", _explode_partition_ids(n_cohorts))
    )

    # For a given pair of shards, each task handles exactly one cohort and sub-shard.
    n_tasks = n_cohorts * _N_SHARDS
    task_id = pmod(
        col("cohort") * _N_SHARDS + col("shard") + F.hash("own_shelf", "shelf"),
        lit(n_tasks),
    )
    # Spark converts long runs of null arrays to Arrow many times more slowly than empty arrays.
    non_null_arrays = {
        name: coalesce(name, array()) for name in ("own_ids", "ids", *_ARRAY_COLUMNS)
    }
    return (
        baskets.unionByName(movie_metadata, allowMissingColumns=True)
        .withColumn("task", task_id.cast("int"))
        .drop("shard")
        .repartitionById(n_tasks, "task")
        .withColumns(non_null_arrays)
        .groupBy("task", "own_shelf", "shelf")
        .applyInArrow(count_tile, _COUNTS_SCHEMA)
    )


def _merge(
    counts: DataFrame, movies: DataFrame, n_blocks: int, n_cohorts: int, k: int
) -> DataFrame:
    """Merge partial counts down to ``n_cohorts``, with one movie block and a bounded number of cohorts per group.

    Counts are shuffled without their neighbours' audience sizes. Each group receives the sizes for its shard once.
    """

    def merge_group(partial_counts: pa.Table, shard_movies: pa.Table) -> pa.Table:
        batches = _generate_count_batches(
            merge_overlaps(partial_counts, shard_movies),
            partial_counts,
            k if n_cohorts == 1 else None,
        )
        return pa.Table.from_batches(batches) if len(partial_counts) else pa.table({})

    movie_metadata = (
        _collect_shard_movies(movies)
        .withColumn("block", _explode_partition_ids(n_blocks))
        .withColumn("cohort", _explode_partition_ids(n_cohorts))
    )
    bucketed_counts = counts.withColumns(
        {
            "cohort": col("cohort") % n_cohorts,
            "block": _hash_partition("movie_id", n_blocks),
        }
    )
    group_keys = ["shelf", "block", "cohort"]
    return (
        bucketed_counts.groupBy(group_keys)
        .cogroup(movie_metadata.groupBy(group_keys))
        .applyInArrow(merge_group, _COUNTS_SCHEMA)
    )


def _collect_shard_movies(movies: DataFrame, *extra_keys: Column) -> DataFrame:
    """Collect ``movie_ids`` and audience ``sizes`` per shard and any ``extra_keys``, ordered by short ID."""
    entries = sort_array(collect_list(struct("short_id", "movie_id", "size")))
    grouped = movies.groupBy("shelf", *extra_keys).agg(entries.alias("entries"))
    array_columns = {"movie_ids": col("entries.movie_id"), "sizes": col("entries.size")}
    return grouped.withColumns(array_columns).drop("entries")


def _generate_count_batches(
    movies: Iterable[tuple[int, int, NeighborOverlaps]], group: pa.Table, k: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield batches of counts for the shard and cohort of ``group``. Pass ``k`` to prune final counts to the top k."""
    rows, n_counts = [], 0
    for movie_id, size, overlaps in movies:
        candidates = overlaps if k is None else overlaps.closest(movie_id, size, k)
        rows.append((movie_id, size, candidates.ids, candidates.shared))
        n_counts += len(candidates.ids)
        if n_counts >= _COUNTS_PER_BATCH:
            yield _to_record_batch(rows, group)
            rows, n_counts = [], 0
    if rows:
        yield _to_record_batch(rows, group)


def _to_record_batch(
    rows: list[tuple[int, int, np.ndarray, np.ndarray]], group: pa.Table
) -> pa.RecordBatch:
    movie_ids, sizes, neighbour_ids, shared_counts = zip(*rows)
    offsets = np.cumsum([0, *map(len, neighbour_ids)], dtype=np.int32)
    key_columns = {
        name: pa.repeat(group[name][0], len(rows)) for name in ("shelf", "cohort")
    }
    array_columns = {
        "ids": np.concatenate(neighbour_ids),
        "shared": np.concatenate(shared_counts),
    }
    array_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in array_columns.items()
    }
    return pa.record_batch(
        {
            "movie_id": np.array(movie_ids),
            "size": np.array(sizes),
            **key_columns,
            **array_columns,
        }
    )


def _hash_partition(key: str, n_partitions: int) -> Column:
    return pmod(xxhash64(key), lit(n_partitions))


def _sub_shard_id(short_id: Column) -> Column:
    return short_id % _N_SHARDS


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(n_partitions - 1)))
