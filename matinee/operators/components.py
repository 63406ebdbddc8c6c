"""Connected components of the bipartite user-movie graph, in which each rating is an edge."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from matinee.kernels.forests import find_connected_components
from matinee.operators.joins import lookup_join
from matinee.operators.model import union_users_and_movies
from matinee.support.scratch import materialize
from matinee.support.sizing import materialize_for_size_estimate, count_chunks

_EDGES_PER_TASK = 1_000_000


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """Return every user and movie with its ``component_id`` (the component's minimum user ID) and component sizes.

    Each user is first contracted into one of their movies, which leaves a much smaller movie-only graph.
    """
    interactions = ratings.select("user_id", "movie_id")
    user_nodes = materialize(
        interactions.groupBy("user_id").agg(_min_by_hash("movie_id", 0).alias("node")),
        "anchors",
    )
    edges = lookup_join(interactions, user_nodes, "user_id", "inner").select(
        "node", "movie_id"
    )
    movie_nodes = interactions.select(
        "movie_id", col("movie_id").alias("node")
    ).distinct()
    members = materialize(
        relabel_nodes(
            union_users_and_movies(user_nodes, movie_nodes),
            "node",
            connected_nodes(edges),
        ),
        "members",
    )
    is_user = col("side") == "user"
    components = members.groupBy("node").agg(
        F.min(when(is_user, col("entity_id"))).alias("component_id"),
        count_if(is_user).alias("n_users"),
        count_if(~is_user).alias("n_movies"),
    )
    return lookup_join(
        members,
        materialize_for_size_estimate(components, "components"),
        "node",
        "inner",
    ).drop("node")


def connected_nodes(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` of a two-column edge list with the ``label`` of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node is merged into the minimum-hash node
    reachable within any single partition, until no edges remain. Each iteration removes at least a constant fraction
    of the nodes in expectation, so even a long path converges in a logarithmic number of iterations.
    """
    contractions: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while (n_edges := edges.count()) or not contractions:
        hash_columns = {
            f"{endpoint}_hash": xxhash64(lit(len(contractions)), endpoint)
            for endpoint in ("a", "b")
        }
        partitioned_edges = edges.repartition(
            count_chunks(n_edges, _EDGES_PER_TASK)
        ).withColumns(hash_columns)
        local_labels = partitioned_edges.mapInArrow(
            _label_local_components, "node BIGINT, other BIGINT"
        )
        contraction = local_labels.groupBy("node").agg(
            _min_by_hash("other", len(contractions)).alias("label")
        )
        contractions.append(materialize(contraction, "merges"))
        edges = _normalize_edges(
            relabel_nodes(
                relabel_nodes(edges, "a", contractions[-1]), "b", contractions[-1]
            )
        )
    labels = contractions.pop()
    for previous_labels in reversed(contractions):
        labels = materialize_for_size_estimate(
            relabel_nodes(previous_labels, "label", labels), "labels"
        )
    return labels


def _label_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        _, first_indices, endpoints = np.unique(
            [edges["a_hash"], edges["b_hash"]], return_index=True, return_inverse=True
        )
        nodes = np.concatenate([edges["a"], edges["b"]], dtype=np.int64)[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "other": nodes[
                    find_connected_components(*endpoints.reshape(2, -1), len(nodes))
                ],
            }
        )


def _min_by_hash(column: str, seed: int) -> Column:
    return min_by(column, xxhash64(lit(seed), column))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least(*edges.columns).alias("a"), greatest(*edges.columns).alias("b")
    )
    return materialize(canonical_edges.filter(col("a") != col("b")).distinct(), "edges")


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = lookup_join(
        df, labels.select("node", "label").toDF(column, "new_name"), column
    )
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)
