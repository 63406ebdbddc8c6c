"""Top-k maximum inner product search of query vectors against candidate vectors.

Pairs are scored inside tasks and never materialized as rows: a task emits ``k`` rows per query. All three strategies
are exact when ``slack`` is zero. They take DataFrames of ``id`` and ``features`` and return ``id``, ``place``,
``match_id`` and ``score``, with ties broken by the smaller ``match_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from matinee.kernels.arrays import flatten, to_matrix
from matinee.kernels.leaders import TopKAccumulator, CandidatePool
from matinee.operators.joins import lookup_join
from matinee.operators.ranking import LIST_LENGTH, top_k_per_group
from matinee.support.frames import create_local_df
from matinee.support.sizing import (
    count_chunks,
    get_shuffle_partitions,
    repartition_across_cores,
)

MATCHES_SCHEMA = "id BIGINT, place INT, match_id BIGINT, score DOUBLE"

_ArrowData = pa.RecordBatch | pa.Table


@dataclass(frozen=True)
class TopKMatcher:
    """Finds the top ``k`` matches per query, comparing scores rounded to ``decimals`` places if given.

    Each broadcast and task holds at most about ``max_entries`` vector elements per side. ``slack`` is a relative
    error tolerance: the search stops earlier, and a score may be up to that fraction below the exact one at its rank.
    """

    k: int = LIST_LENGTH
    decimals: int | None = None
    max_entries: int = 8_000_000
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"a list needs at least one place, not {self.k}")

    def among_few(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        exclusions: DataFrame | None = None,
    ) -> DataFrame:
        """Match any number of queries against the candidates, which are broadcast if small enough.

        ``exclusions`` holds ``id`` and ``match_id`` pairs that must not be matched. It may contain duplicates.
        """
        return self.against(candidates)(queries, exclusions)

    def against(
        self, candidates: DataFrame
    ) -> Callable[[DataFrame, DataFrame | None], DataFrame]:
        """Return a reusable ``among_few`` for fixed candidates, which are sized and broadcast only once."""
        n_entries = _count_vector_entries(candidates)
        if n_entries == 0:
            return lambda queries, _: create_local_df(
                queries.sparkSession, [], MATCHES_SCHEMA
            )
        if n_entries > self.max_entries:
            return lambda queries, exclusions: self._in_tiles(
                queries, candidates, exclusions
            )
        candidates_bc = candidates.sparkSession.sparkContext.broadcast(
            _extract_ids_and_vectors(candidates.toArrow())
        )

        def match_queries(
            queries: DataFrame, exclusions: DataFrame | None
        ) -> DataFrame:
            max_copies = self.k if exclusions is None else None

            def match_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                pool = CandidatePool(*candidates_bc.value, max_copies)
                for batch in batches:
                    yield self._from_pool(batch, pool)

            queries = repartition_across_cores(queries, "id")
            if exclusions is not None:
                queries = queries.join(
                    _collect_exclusions(exclusions, candidates), "id", "left"
                )
            return queries.mapInArrow(match_partition, MATCHES_SCHEMA)

        return match_queries

    def for_few(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Match the queries, which are broadcast if small enough, against any number of candidates."""
        n_entries = _count_vector_entries(queries)
        if n_entries == 0:
            return create_local_df(queries.sparkSession, [], MATCHES_SCHEMA)
        if n_entries > self.max_entries:
            return self._in_tiles(queries, candidates, None)
        queries_bc = queries.sparkSession.sparkContext.broadcast(
            _extract_ids_and_vectors(queries.toArrow())
        )

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ids, vectors = queries_bc.value
            accumulator = TopKAccumulator(vectors, self.k, self.decimals, self.slack)
            for batch in batches:
                accumulator.offer(
                    CandidatePool(*_extract_ids_and_vectors(batch), self.k)
                )
            yield _to_record_batch(ids, accumulator)

        return self._merge(
            repartition_across_cores(candidates, "id").mapInArrow(
                match_partition, MATCHES_SCHEMA
            )
        )

    def within_task(
        self, queries: _ArrowData, candidates: _ArrowData
    ) -> pa.RecordBatch:
        """Match Arrow data within one task. An optional ``barred`` query column lists candidate ids to exclude."""
        max_copies = None if "barred" in queries.column_names else self.k
        return self._from_pool(
            queries, CandidatePool(*_extract_ids_and_vectors(candidates), max_copies)
        )

    def _from_pool(self, queries: _ArrowData, pool: CandidatePool) -> pa.RecordBatch:
        ids, vectors = _extract_ids_and_vectors(queries)
        exclusions = None
        if "barred" in queries.column_names:
            excluded_ids, counts = flatten(queries["barred"])
            exclusions = np.repeat(np.arange(len(ids)), counts), pool.positions(
                excluded_ids
            )
        accumulator = TopKAccumulator(vectors, self.k, self.decimals, self.slack)
        accumulator.offer(pool, exclusions)
        return _to_record_batch(ids, accumulator)

    def _in_tiles(
        self, queries: DataFrame, candidates: DataFrame, exclusions: DataFrame | None
    ) -> DataFrame:
        """Hash-partition both sides into blocks and match every block pair. Used when neither side fits in a task."""
        n_query_blocks = count_chunks(_count_vector_entries(queries), self.max_entries)
        n_candidate_blocks = count_chunks(
            _count_vector_entries(candidates), self.max_entries
        )
        queries = queries.withColumn(
            "row", hash_block_id("id", n_query_blocks)
        ).withColumn("column", explode_block_ids(n_candidate_blocks))
        if exclusions is not None:
            block_exclusions = _collect_exclusions(
                exclusions,
                candidates,
                hash_block_id("match_id", n_candidate_blocks).alias("column"),
            )
            queries = queries.join(block_exclusions, ["id", "column"], "left")
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        candidates = candidates.select(
            *(col(name).alias(name) for name in ("id", "features")),
            explode_block_ids(n_query_blocks).alias("row"),
            hash_block_id("id", n_candidate_blocks).alias("column"),
        )

        def match_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            if not (len(tile_queries) and len(tile_candidates)):
                return pa.table({})
            return pa.Table.from_batches(
                [self.within_task(tile_queries, tile_candidates)]
            )

        n_partitions = max(
            get_shuffle_partitions(queries.sparkSession),
            n_query_blocks,
            n_candidate_blocks,
        )
        left, right = (
            df.repartition(n_partitions, "row", "column")
            for df in (queries, candidates)
        )
        tiles = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
        return self._merge(tiles.applyInArrow(match_tile, MATCHES_SCHEMA))

    def _merge(self, partial_matches: DataFrame) -> DataFrame:
        score = (
            col("score") if self.decimals is None else bround("score", self.decimals)
        )
        return top_k_per_group(
            partial_matches, ["id"], [score.desc(), "match_id"], self.k
        )


def _extract_ids_and_vectors(data: _ArrowData) -> tuple[np.ndarray, np.ndarray]:
    return np.asarray(data["id"]), to_matrix(data["features"])


def _to_record_batch(
    query_ids: np.ndarray, accumulator: TopKAccumulator
) -> pa.RecordBatch:
    query_indices, ranks, match_ids, scores = accumulator.entries()
    return pa.record_batch(
        {
            "id": query_ids[query_indices],
            "place": ranks,
            "match_id": match_ids,
            "score": scores,
        }
    )


def _count_vector_entries(vectors: DataFrame) -> int:
    return vectors.agg(F.sum(size("features"))).first()[0] or 0


def hash_block_id(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks)).cast("int")


def explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _collect_exclusions(
    exclusions: DataFrame, candidates: DataFrame, *block_cols: Column
) -> DataFrame:
    """Collect each query's excluded candidate ids, also grouped by ``block_cols`` if given.

    The ids are distinct and limited to existing candidates, so they fit in a task whenever the candidates do.
    """
    valid_exclusions = lookup_join(
        exclusions,
        candidates.select(col("id").alias("match_id")),
        "match_id",
        "left_semi",
    )
    return valid_exclusions.groupBy("id", *block_cols).agg(
        collect_set("match_id").alias("barred")
    )
