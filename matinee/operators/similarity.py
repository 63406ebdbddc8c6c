"""Nearest neighbour search by cosine similarity of factor vectors. Zero vectors have no direction and are excluded."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, lit

from matinee.functions.vectors import is_zero_vector, l2_normalize
from matinee.kernels.arrays import to_matrix
from matinee.kernels.curves import compute_z_order_keys
from matinee.operators.matching import MATCHES_SCHEMA, TopKMatcher
from matinee.operators.ranking import LIST_LENGTH, top_k_per_group
from matinee.operators.sampling import sample_by_hash
from matinee.support.scratch import materialize
from matinee.support.sizing import repartition_across_cores, compute_task_count
from matinee.support.threads import run_concurrently

_COSINE_DECIMALS = 9
_INITIAL_CURVES = 4
_N_PROBE_VECTORS = 400
_MAX_ROWS_PER_TASK = 2_000_000


def find_exact_neighbours(
    vectors: DataFrame, id_col: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each vector in a catalog. Similarities equal to nine decimals tie."""
    unit_vectors = _normalize_vectors(vectors, id_col)
    return _rename_match_columns(
        _drop_self_matches(
            TopKMatcher(k + 1, _COSINE_DECIMALS).among_few(unit_vectors, unit_vectors),
            k,
        ),
        id_col,
    )


def find_approximate_neighbours(
    vectors: DataFrame,
    id_col: str,
    k: int = LIST_LENGTH,
    min_recall: float = 0.9,
    window: int = 1000,
    max_curves: int = 256,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours of each vector, at a cost linear in the number of vectors.

    The vectors are sorted along several random space-filling curves and compared within windows of each
    ordering. Sorting avoids partition skew from clustered or duplicate vectors. Recall is measured against the
    exact neighbours of a small probe sample, and the number of curves is doubled until it reaches ``min_recall``.
    If that would exceed ``max_curves``, a ``ValueError`` is raised instead of returning lower-quality results.
    """
    unit_vectors = materialize(_normalize_vectors(vectors, id_col), "unit-vectors")
    n_vectors, curves = unit_vectors.count(), range(_INITIAL_CURVES)
    probes = sample_by_hash(
        unit_vectors, "id", _N_PROBE_VECTORS / max(n_vectors, _N_PROBE_VECTORS)
    )
    neighbours, ground_truth = run_concurrently(
        unit_vectors.sparkSession,
        [
            lambda: materialize(
                _top_k_distinct_matches(
                    _find_window_matches(unit_vectors, n_vectors, curves, k, window), k
                ),
                "neighbours",
            ),
            lambda: materialize(
                _drop_self_matches(TopKMatcher(k + 1).for_few(probes, unit_vectors), k),
                "probes",
            ),
        ],
    )
    while (
        neighbours.count() < n_vectors * min(k, n_vectors - 1)
        or _compute_recall(neighbours, ground_truth) < min_recall
    ):
        if 2 * curves.stop > max_curves:
            raise ValueError(
                f"{curves.stop} curves do not reach a recall of {min_recall}; widen the window"
            )
        curves = range(curves.stop, 2 * curves.stop)
        new_matches = _find_window_matches(unit_vectors, n_vectors, curves, k, window)
        neighbours = materialize(
            _top_k_distinct_matches(new_matches.unionByName(neighbours), k),
            "neighbours",
        )
    return _rename_match_columns(neighbours, id_col)


def _normalize_vectors(vectors: DataFrame, id_col: str) -> DataFrame:
    features = col("features")
    return vectors.filter(~is_zero_vector(features)).select(
        col(id_col).alias("id"), l2_normalize(features).alias("features")
    )


def _drop_self_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        matches.filter(col("id") != col("match_id")), ["id"], ["place"], k
    )


def _rename_match_columns(matches: DataFrame, id_col: str) -> DataFrame:
    return matches.toDF(id_col, "place", "neighbour_id", "similarity")


def _find_window_matches(
    unit_vectors: DataFrame, n_vectors: int, curves: range, k: int, window: int
) -> DataFrame:
    matcher = TopKMatcher(k + 1)

    def add_curve_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve in curves:
                keys = pa.array(
                    compute_z_order_keys(to_matrix(batch["features"]), curve)
                )
                yield batch.append_column(
                    "curve", pa.repeat(curve, len(batch))
                ).append_column("key", keys)

    def match_in_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices in np.array_split(
                np.arange(len(batch)), max(1, len(batch) // window)
            ):
                # Deduplicate by id: a window that spans two curves can contain the same vector twice.
                window_batch = batch.take(
                    indices[
                        np.unique(np.asarray(batch["id"])[indices], return_index=True)[
                            1
                        ]
                    ]
                )
                yield matcher.within_task(window_batch, window_batch)

    sort_cols = ["curve", "key", "id"]
    n_partitions = compute_task_count(
        unit_vectors.sparkSession,
        n_vectors * len(curves),
        2 * window,
        _MAX_ROWS_PER_TASK,
    )
    return (
        repartition_across_cores(unit_vectors, "id")
        .mapInArrow(
            add_curve_keys,
            "id BIGINT, features ARRAY<DOUBLE>, curve BIGINT, key BINARY",
        )
        .repartitionByRange(n_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("id", "features")
        .mapInArrow(match_in_windows, MATCHES_SCHEMA)
        .filter(col("id") != col("match_id"))
    )


def _top_k_distinct_matches(matches: DataFrame, k: int) -> DataFrame:
    """Deduplicate matches and keep the top ``k`` per vector.

    Partitioning by ``id`` is safe because each vector has only about ``k`` matches per curve.
    """
    deduplicated = matches.repartition("id").dropDuplicates(["id", "match_id"])
    return top_k_per_group(deduplicated, ["id"], [desc("score"), "match_id"], k)


def _compute_recall(neighbours: DataFrame, ground_truth: DataFrame) -> float:
    thresholds = ground_truth.groupBy("id").agg(F.min("score").alias("bar"))
    is_hit = col("score") >= col("bar") - 10.0**-_COSINE_DECIMALS
    return (
        neighbours.join(thresholds, "id")
        .agg(coalesce(avg(is_hit.cast("double")), lit(1.0)))
        .first()[0]
    )
