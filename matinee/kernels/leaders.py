"""Top-k maximum inner product search for a batch of query vectors."""

from __future__ import annotations

import numpy as np

_FIRST_CHUNK, _LARGEST_CHUNK = 128, 2048
_MAX_SCORES_PER_BATCH = 1 << 19


class CandidatePool:
    """Candidate vectors sorted by descending L2 norm.

    Identical vectors always tie, so only the ``max_copies`` duplicates with the smallest ids can appear in a
    result of that size. If ``max_copies`` is set, the remaining duplicates are dropped.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, max_copies: int | None = None
    ):
        norms = _lengths(vectors)
        order = np.lexsort((ids, *vectors.T, -norms))
        if max_copies:
            is_excess_duplicate = (
                vectors[order[max_copies:]] == vectors[order[:-max_copies]]
            ).all(axis=1)
            order = np.delete(order, max_copies + np.flatnonzero(is_excess_duplicate))
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.lengths = norms[order]
        self._by_id = np.argsort(self.ids)

    def positions(self, ids: np.ndarray) -> np.ndarray:
        """Return the pool index of each id. All ids must be in the pool."""
        return self._by_id[np.searchsorted(self.ids, ids, sorter=self._by_id)]


class TopKAccumulator:
    """Track the top-k candidates per query, ordered by score descending and then id ascending.

    A score is bounded by the product of the two vectors' norms, so a query stops scanning a pool once the
    remaining norms are too small to enter its top k. Matrix products are only used to shortlist candidates:
    their rounding error depends on a vector's position in the matrix, so the shortlist is rescored term by term
    to make identical vectors tie exactly. If ``decimals`` is set, scores are compared at that precision.

    A non-zero ``slack`` makes the search approximate by shrinking the bound by that fraction. Each returned score
    is then at least ``1 - slack`` times the exact score at the same rank.
    """

    def __init__(
        self,
        queries: np.ndarray,
        k: int,
        decimals: int | None = None,
        slack: float = 0.0,
    ):
        self._queries = queries
        self._k = k
        self._decimals = decimals
        self._slack = slack
        self._lengths = _lengths(queries)
        self._scores = np.full((len(queries), k), -np.inf)
        self._ids = np.zeros((len(queries), k), dtype=np.int64)

    def offer(
        self, pool: CandidatePool, excluded: tuple[np.ndarray, np.ndarray] | None = None
    ) -> None:
        """Update the top k from a pool, skipping the ``excluded`` (query row, pool index) pairs."""
        tolerance = (
            4
            * self._queries.shape[1]
            * np.finfo(float).eps
            * self._lengths
            * pool.lengths[0]
        )
        if self._decimals is not None:
            tolerance += 2 * 10.0**-self._decimals
        start = 0
        while start < len(pool.ids):
            stop = start + min(max(start, _FIRST_CHUNK), _LARGEST_CHUNK)
            upper_bounds = (
                self._lengths * pool.lengths[start] * (1 - self._slack) + tolerance
            )
            active_rows = np.flatnonzero(upper_bounds >= self._scores[:, -1])
            if not len(active_rows):
                return
            chunk_excluded = excluded and tuple(
                indices[(excluded[1] >= start) & (excluded[1] < stop)]
                for indices in excluded
            )
            batch_size = _MAX_SCORES_PER_BATCH // (stop - start)
            for batch_start in range(0, len(active_rows), batch_size):
                rows = active_rows[batch_start : batch_start + batch_size]
                self._compare(
                    rows, pool, slice(start, stop), tolerance[rows], chunk_excluded
                )
            start = stop

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row, 1-based rank, candidate id and score of every top-k entry."""
        rows, cols = np.nonzero(self._scores > -np.inf)
        return (
            rows,
            (cols + 1).astype(np.int32),
            self._ids[rows, cols],
            self._scores[rows, cols],
        )

    def _compare(
        self,
        rows: np.ndarray,
        pool: CandidatePool,
        chunk: slice,
        tolerance: np.ndarray,
        excluded: tuple | None,
    ) -> None:
        scores = self._queries[rows] @ pool.vectors[chunk].T
        if excluded:
            local_rows = np.minimum(np.searchsorted(rows, excluded[0]), len(rows) - 1)
            in_batch = rows[local_rows] == excluded[0]
            scores[local_rows[in_batch], excluded[1][in_batch] - chunk.start] = -np.inf
        thresholds = self._scores[rows, -1]
        if scores.shape[1] > self._k and np.isinf(thresholds).any():
            thresholds = np.maximum(
                thresholds, np.partition(scores, -self._k, axis=1)[:, -self._k]
            )
        is_shortlisted = (
            scores >= np.maximum(thresholds - tolerance, np.finfo(float).min)[:, None]
        )
        # All candidates tie for a zero query vector, so once its top k is full only smaller ids can enter.
        is_full_zero_query = (self._lengths[rows] == 0) & (self._scores[rows, -1] == 0)
        is_shortlisted[is_full_zero_query] &= (
            pool.ids[chunk] < self._ids[rows[is_full_zero_query], -1:]
        )
        local_rows, offsets = np.divmod(np.flatnonzero(is_shortlisted), scores.shape[1])
        exact_scores = np.zeros(len(local_rows))
        for terms in (self._queries[rows[local_rows]] * pool.vectors[chunk][offsets]).T:
            exact_scores += terms
        self._admit(rows[local_rows], pool.ids[chunk][offsets], exact_scores)

    def _admit(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_rows = np.unique(rows)
        rows = np.concatenate([np.repeat(updated_rows, self._k), rows])
        ids = np.concatenate([self._ids[updated_rows].ravel(), ids])
        scores = np.concatenate([self._scores[updated_rows].ravel(), scores])
        sort_scores = scores if self._decimals is None else scores.round(self._decimals)
        order = np.lexsort((ids, -sort_scores, rows))
        top_k_idx = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(self._k)
        ]
        self._ids[updated_rows], self._scores[updated_rows] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0.0)
