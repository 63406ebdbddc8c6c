"""Cosine similarity between sparse term-weight vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import flatten


def top_k_by_term_similarity(
    queries: pa.Table, catalog: pa.Table, k: int, decimals: int
) -> pa.Table:
    """Return the ``k`` most similar ``catalog`` movies that share a term with each movie in ``queries``.

    Ties go to the smaller id. Both tables have a ``movie_id``, its distinct ``terms`` and L2-normalized ``weights``.
    """
    ids, (weights, lengths) = np.asarray(catalog["movie_id"]), flatten(
        catalog["weights"]
    )
    terms = pc.list_flatten(catalog["terms"]).combine_chunks().dictionary_encode()
    row_indices = np.repeat(np.arange(len(ids)), lengths)
    term_order = np.argsort(terms.indices, kind="stable")
    postings = dict(
        zip(
            terms.dictionary.to_pylist(),
            np.split(term_order, np.cumsum(np.bincount(terms.indices))),
        )
    )

    rows = []
    for movie in queries.select(["movie_id", "terms", "weights"]).to_pylist():
        similarities = np.zeros(len(ids))
        for term, weight in zip(movie["terms"], movie["weights"]):
            if term in postings:
                similarities[row_indices[postings[term]]] += (
                    weight * weights[postings[term]]
                )
        rounded = similarities.round(decimals)
        candidates = np.flatnonzero(
            (similarities > 0)
            & (rounded >= np.partition(rounded, -min(k, len(ids)))[-min(k, len(ids))])
        )
        top_k = candidates[np.lexsort((ids[candidates], -rounded[candidates]))[:k]]
        rows.append(
            (np.full(len(top_k), movie["movie_id"]), ids[top_k], similarities[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*rows)],
        ["movie_id", "neighbour_id", "similarity"],
    )
