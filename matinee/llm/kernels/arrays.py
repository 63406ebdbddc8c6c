"""NumPy utilities for ragged arrays, ranking and hashing.

A ragged array is stored as flat ``values`` plus ``bounds`` offsets: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
from numpy.typing import ArrayLike

# 2^64 divided by the golden ratio: an odd multiplier that propagates every bit into the higher bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Hashes per chunk, small enough to stay in the CPU cache between steps of a computation.
HASH_CHUNK_SIZE = 1 << 14


def lengths_to_bounds(lengths: ArrayLike) -> np.ndarray:
    lengths = np.asarray(lengths)
    bounds = np.zeros(len(lengths) + 1, np.int64)
    lengths.cumsum(dtype=np.int64, out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    values = (starts - bounds[:-1]).repeat(lengths)
    values += np.arange(bounds[-1])
    return values


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always marked."""
    is_run_start = np.ones(len(columns[0]), bool)
    np.not_equal(columns[0][1:], columns[0][:-1], out=is_run_start[1:])
    for column in columns[1:]:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` on integers."""
    values = np.sort(values)
    return values[mark_run_starts(values)]


def stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort unsigned keys and return the sort indices and the sorted keys.

    Sorting values is several times faster than an argsort, so the index is packed into the low bits of each key. If
    keys must be truncated to make room, those that differ only in the dropped bits are re-sorted afterwards.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    prefixes, order = keys.astype(np.uint64), np.arange(len(keys))
    prefixes >>= dropped_bits
    prefixes <<= index_bits
    prefixes |= order.view(np.uint64)
    prefixes.sort()
    np.bitwise_and(prefixes.view(np.int64), (1 << index_bits) - 1, out=order)
    prefixes >>= index_bits
    if not dropped_bits:
        return order, prefixes.astype(keys.dtype, copy=False)
    keys = keys.take(order)
    if len(colliding_prefixes := prefixes[1:][keys[1:] < keys[:-1]]):
        starts, ends = (
            prefixes.searchsorted(distinct(colliding_prefixes), side)
            for side in ("left", "right")
        )
        tied_indices = concat_ranges(starts, ends - starts)
        sorted_indices = tied_indices[np.argsort(keys[tied_indices], kind="stable")]
        order[tied_indices], keys[tied_indices] = (
            order[sorted_indices],
            keys[sorted_indices],
        )
    return order, keys


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's dense rank and the index of each rank's first occurrence. Keys must be unsigned."""
    return dense_ranks_from_sorted(*stable_sort(keys))


def dense_ranks_from_sorted(
    order: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``dense_ranks`` from the output of ``stable_sort``."""
    is_run_start = mark_run_starts(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(is_run_start, dtype=np.int32)
    ranks -= 1
    return ranks, order.compress(is_run_start)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = values * HASH_MULTIPLIER
    mixed ^= mixed >> 32
    mixed *= HASH_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of ``width`` consecutive hashes."""
    window_hashes = np.empty(max(len(hashes) - width + 1, 0), np.uint64)
    steps = doubling_steps(1, width)
    for start in range(0, len(window_hashes), HASH_CHUNK_SIZE):
        chunk = hashes[start : start + HASH_CHUNK_SIZE + width - 1]
        for step in steps:
            chunk = mix(chunk[:-step]) + chunk[step:]
        window_hashes[start : start + HASH_CHUNK_SIZE] = chunk
    return window_hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    for step in doubling_steps(1, width):
        values = np.minimum(values[:-step], values[step:])
    return values


def doubling_steps(length: int, target: int) -> list[int]:
    """Return the increments that repeatedly double ``length``, with the last one capped to reach exactly ``target``."""
    steps = []
    while length < target:
        steps.append(min(length, target - length))
        length += steps[-1]
    return steps
