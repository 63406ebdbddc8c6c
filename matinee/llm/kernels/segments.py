"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

import numpy as np


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the ``(start, end, score)`` of every maximal scoring segment, ordered by position.

    These are the highest-scoring segment and, recursively, the highest-scoring segments to its left and right.
    Each candidate tracks the prefix sums at its start (``start_sum``) and end (``end_sum``), and the index of the
    nearest earlier candidate with a lower ``start_sum`` (``prev_index``). If that candidate also has a lower
    ``end_sum``, the two are merged, along with all candidates between them.
    """
    prefix_sums = np.concatenate([np.zeros(1, scores.dtype), scores.cumsum()])
    positive_indices = (scores > 0).nonzero()[0]
    candidates: list[tuple[int, int, float, float, int]] = []
    for start, start_sum, end_sum in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        end, prev_index = start + 1, len(candidates) - 1
        while prev_index >= 0:
            prev_start, _, prev_start_sum, prev_end_sum, prev_link = candidates[
                prev_index
            ]
            if prev_start_sum < start_sum:
                if prev_end_sum >= end_sum:
                    break
                start, start_sum = prev_start, prev_start_sum
                del candidates[prev_index:]
            prev_index = prev_link
        candidates.append((start, end, start_sum, end_sum, prev_index))
    return [
        (start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum, _ in candidates
    ]
