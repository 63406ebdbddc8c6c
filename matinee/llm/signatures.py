"""Prefix-filter signatures for shingle sets, using combinations of frequent tokens (Wang et al., 2016).

All sets order their tokens by ascending global frequency. Two sufficiently similar sets differ in only a few tokens,
so their prefixes must share a token. A rare token is a selective signature by itself. Frequent tokens would produce
too many candidate pairs, so they are indexed in pairs or triples, and the prefix is extended until the allowed number
of missing tokens can no longer eliminate all its signatures. To limit the number of combinations, they are only formed
within hash buckets of the token space, and the bucket count scales with the size of the sets being compared.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.llm.kernels.arrays import (
    lengths_to_bounds,
    mark_run_starts,
    mix,
    bounds_to_row_indices,
)
from matinee.llm.kernels.words import split_on_whitespace
from matinee.llm.shards import Shard

PARITY_WORDS = 4
PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.string(),
        "tokens": pa.list_(pa.int64()),
        "parity": pa.list_(pa.int64()),
        "signature": pa.list_(pa.int64()),
        "max_partner": pa.list_(pa.int64()),
    }
)

# Document frequencies above which tokens are indexed in pairs and in triples, respectively.
FREQUENCY_THRESHOLDS = (32, 1024)

_HASH_MASK = (1 << 64) - 1


class ShingleSets(NamedTuple):
    """Each text's distinct shingle hashes in ascending order, as a ragged array."""

    keys: np.ndarray
    bounds: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles. A shorter text has one shingle, or none if it has no words."""
    words = split_on_whitespace(texts)
    n_words = np.diff(words.bounds)
    bounds = lengths_to_bounds(np.maximum(n_words - width + 1, np.minimum(n_words, 1)))
    text_indices = bounds_to_row_indices(bounds)
    keys = np.zeros(bounds[-1], np.uint64)
    keys[(n_words >= width)[text_indices]] = words.shingles(width)[1]
    for index in range(width - 1):
        short_texts = np.flatnonzero((index < n_words) & (n_words < width))
        keys[bounds[short_texts]] = mix(
            keys[bounds[short_texts]] + words.hashes[words.bounds[short_texts] + index]
        )
    for start, end in pairwise(bounds.tolist()):
        keys[start:end].sort()
    distinct = mark_run_starts(keys, text_indices)
    return ShingleSets(keys[distinct], lengths_to_bounds(distinct)[bounds])


def build_profiles(
    shard: Shard,
    sets: ShingleSets,
    counts: np.ndarray,
    threshold: Fraction,
    frequency_thresholds: tuple[int, int],
) -> pa.Table:
    """Return one ``PROFILE_SCHEMA`` row per document, with the ``size`` and ``digest`` of its shingle set.

    The other columns are null for later duplicates within the shard and for sets with too many unique tokens to reach
    ``threshold``. ``tokens`` holds the tokens that also occur in other sets. ``parity`` has one bit per token bucket,
    set if the bucket's token count is odd, so the Hamming distance between two bitmaps is a lower bound on the size
    of the sets' symmetric difference.
    """
    sizes = np.diff(sets.bounds)
    n_shared = np.diff(lengths_to_bounds(counts > 1)[sets.bounds])
    can_match = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    spans = [slice(*span) for span in pairwise(sets.bounds.tolist())]
    digests = [
        hashlib.blake2b(sets.keys[span], digest_size=16).hexdigest() for span in spans
    ]
    rows = []
    for doc_id, text_index, is_duplicate in zip(
        shard.doc_ids.tolist(), shard.text_index.tolist(), shard.is_copy.tolist()
    ):
        row = {
            "doc_id": doc_id,
            "size": sizes[text_index],
            "digest": digests[text_index] if sizes[text_index] else None,
        }
        if can_match[text_index] and not is_duplicate:
            tokens = sets.keys[spans[text_index]]
            frequencies = counts[spans[text_index]]
            bucket_counts = np.bincount(
                (tokens % (64 * PARITY_WORDS)).astype(np.int64),
                minlength=64 * PARITY_WORDS,
            )
            row["tokens"] = tokens[frequencies > 1].view(np.int64)
            row["parity"] = np.packbits(bucket_counts % 2).view(np.int64)
            row["signature"], row["max_partner"] = compute_prefix_signatures(
                tokens, frequencies, threshold, frequency_thresholds
            )
        rows.append(row)
    return pa.Table.from_pylist(rows, PROFILE_SCHEMA)


def compute_prefix_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
    frequency_thresholds: tuple[int, int] = FREQUENCY_THRESHOLDS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of the sorted ``tokens`` and, for each, the largest set size it can be the first match for.

    Two sets whose similarity reaches ``threshold`` share a signature for which each is within the other's size limit.
    They match at the scale of the smaller set, which is its size rounded down to a power of two.
    """
    size = len(tokens)
    min_overlap = math.ceil(threshold * len(tokens))
    order = np.argsort(frequencies, kind="stable")[np.count_nonzero(frequencies == 1) :]
    shared_tokens = list(
        zip(
            tokens[order].tolist(),
            (np.searchsorted(frequency_thresholds, frequencies[order]) + 1).tolist(),
        )
    )
    signatures, overlaps = [], []
    for scale in range(min_overlap.bit_length() - 1, size.bit_length()):
        # Keep the bucket count low enough that tokens not yet forming a full combination cannot exhaust the set.
        n_buckets = math.floor(min(1 - threshold, threshold / 4) * (1 << scale))
        buckets: dict[tuple[int, int], list[int]] = defaultdict(list)
        max_overlap = len(shared_tokens)
        for token, arity in shared_tokens:
            if max_overlap < min_overlap:
                break
            bucket, n_others = (
                (buckets[arity, token % n_buckets], arity - 1) if n_buckets else ([], 0)
            )
            for others in combinations(bucket, n_others):
                signatures.append(sum(others, token + scale) & _HASH_MASK)
                overlaps.append(max_overlap)
            # A candidate set that shares no signature so far must be missing one more token.
            max_overlap -= len(bucket) >= n_others
            bucket.append(token)
    ratio_sum = threshold.numerator + threshold.denominator
    max_candidate_sizes = (
        np.array(overlaps, np.int64) * ratio_sum // threshold.numerator - size
    )
    return np.array(signatures, np.uint64).view(np.int64), max_candidate_sizes
