"""Content-based vectors for cold-start movies, inferred from movies with similar genres and tags.

A genre covers a large part of the catalog, so joining movies on term would be close to a cross join. Instead, new
and known movies are split into blocks, and each task compares two blocks and emits only each new movie's top matches.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    log,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
)

from matinee.functions.catalog import folded_tag, genre_names
from matinee.functions.vectors import l2_normalize
from matinee.kernels.terms import top_k_by_term_similarity
from matinee.operators.joins import add_membership_flag, lookup_join
from matinee.operators.matching import hash_block_id, explode_block_ids
from matinee.operators.ranking import LIST_LENGTH, top_k_per_group
from matinee.support.scratch import materialize
from matinee.support.sizing import materialize_for_size_estimate, count_chunks

_DECIMALS = 9


def infer_vectors_from_content(
    movies: DataFrame,
    tags: DataFrame,
    vectors: DataFrame,
    k: int = LIST_LENGTH,
    terms_per_block: int = 200_000,
) -> DataFrame:
    """Infer ``features`` and ``nearest_id`` for each movie that is missing from ``vectors`` but similar to one in it.

    The features are the similarity-weighted mean of the vectors of the ``k`` most similar movies.
    """
    profiles = materialize(
        add_membership_flag(
            compute_term_weights(movies, tags), vectors, "movie_id", "is_known"
        ),
        "term-weights",
    )
    order_by = [desc(F.round("similarity", _DECIMALS)), "neighbour_id"]
    neighbours = top_k_per_group(
        _find_neighbours_blockwise(profiles, k, terms_per_block),
        ["movie_id"],
        order_by,
        k,
    )
    neighbour_vectors = vectors.select(
        col("movie_id").alias("neighbour_id"), "features"
    )
    exploded_factors = lookup_join(
        materialize_for_size_estimate(neighbours, "neighbours"),
        neighbour_vectors,
        "neighbour_id",
    ).select("*", posexplode("features"))
    weighted_means = exploded_factors.groupBy("movie_id", "pos").agg(
        (F.sum(col("col") * col("similarity")) / F.sum("similarity")).alias("factor"),
        min_by("neighbour_id", "place").alias("nearest_id"),
    )
    features = sort_array(collect_list(struct("pos", "factor")))["factor"]
    return weighted_means.groupBy("movie_id").agg(
        features.alias("features"), F.min("nearest_id").alias("nearest_id")
    )


def compute_term_weights(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each movie's genres and tags as ``terms``, with their L2-normalized IDF ``weights``.

    A term that occurs in ``d`` of ``n`` movies has weight ``ln(n / d)``. Movies with no non-zero weight are omitted.
    """
    genre_terms = movies.select(
        "movie_id", explode(genre_names(col("genres"))).alias("name"), lit("genre:")
    )
    tag_terms = tags.select(
        "movie_id", folded_tag(col("tag")).alias("name"), lit("tag:")
    ).filter(col("name") != "")
    raw_terms = genre_terms.union(
        tag_terms.distinct().join(movies, "movie_id", "left_semi")
    ).toDF("movie_id", "name", "kind")
    terms = materialize(
        raw_terms.select("movie_id", concat("kind", "name").alias("term")), "terms"
    )
    n_movies = movies.count()
    doc_frequencies = terms.groupBy("term").count().filter(col("count") < n_movies)
    idf_weights = materialize_for_size_estimate(
        doc_frequencies.select("term", log(n_movies / col("count")).alias("weight")),
        "weights",
    )
    entries = sort_array(collect_list(struct("term", "weight"))).alias("entries")
    profiles = (
        lookup_join(terms, idf_weights, "term", "inner")
        .groupBy("movie_id")
        .agg(entries)
    )
    normalized_weights = l2_normalize(col("entries.weight")).alias("weights")
    return profiles.select(
        "movie_id", col("entries.term").alias("terms"), normalized_weights
    )


def _find_neighbours_blockwise(
    profiles: DataFrame, k: int, terms_per_block: int
) -> DataFrame:
    term_counts = dict(profiles.groupBy("is_known").agg(F.sum(size("terms"))).collect())
    n_row_blocks, n_column_blocks = (
        count_chunks(term_counts.get(is_known, 0), terms_per_block)
        for is_known in (False, True)
    )

    def assign_blocks(
        is_known: bool, row_block: Column, column_block: Column
    ) -> DataFrame:
        # Re-alias the columns to avoid ambiguous references, since both sides derive from the same DataFrame.
        columns = (col(name).alias(name) for name in ("movie_id", "terms", "weights"))
        return profiles.filter(col("is_known") == is_known).select(
            *columns, row_block.alias("row"), column_block.alias("column")
        )

    def compare_blocks(new_block: pa.Table, known_block: pa.Table) -> pa.Table:
        return (
            top_k_by_term_similarity(new_block, known_block, k, _DECIMALS)
            if len(new_block) and len(known_block)
            else pa.table({})
        )

    new_movies = assign_blocks(
        False,
        hash_block_id("movie_id", n_row_blocks),
        explode_block_ids(n_column_blocks),
    )
    known_movies = assign_blocks(
        True,
        explode_block_ids(n_row_blocks),
        hash_block_id("movie_id", n_column_blocks),
    )
    block_pairs = new_movies.groupBy("row", "column").cogroup(
        known_movies.groupBy("row", "column")
    )
    return block_pairs.applyInArrow(
        compare_blocks, "movie_id BIGINT, neighbour_id BIGINT, similarity DOUBLE"
    )
