"""Vectorized word tokenization and hashing for batches of UTF-8 texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from matinee.llm.kernels.arrays import (
    HASH_CHUNK_SIZE,
    HASH_MULTIPLIER,
    lengths_to_bounds,
    mix,
    concat_ranges,
    rolling_hashes,
)
from matinee.llm.kernels.columns import BinaryColumn, unpack

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Words as byte spans in the concatenated texts. Text ``i`` contains the words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each ``width``-word shingle. Shingles never cross text boundaries."""
        start_indices = concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0)
        )
        return start_indices, rolling_hashes(self.hashes, width)[start_indices]


def split_on_whitespace(texts: BinaryColumn) -> WordSpans:
    """Split texts on ASCII whitespace. Word hashes are case-insensitive for ASCII letters only."""
    data, bounds = unpack(texts)
    lowercased = data | (data - ord("A") < 26).view(np.uint8) * (ord("a") - ord("A"))
    return find_words(lowercased, bounds, (data != ord(" ")) & (data - ord("\t") > 4))


def find_words(
    data: np.ndarray, bounds: np.ndarray, is_word_byte: np.ndarray
) -> WordSpans:
    """Return each run of bytes flagged in ``is_word_byte`` as a word. Words never cross text boundaries."""
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte ^ continues_word[:-1])
    ends = np.flatnonzero(is_word_byte ^ continues_word[1:])
    ends += 1
    return WordSpans(
        starts,
        ends,
        hash_spans(data, starts, ends - starts),
        np.searchsorted(starts, bounds),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte lanes."""
    uint64_view = sliding_uint64_view(data)
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), HASH_CHUNK_SIZE):
        chunk = slice(chunk_start, chunk_start + HASH_CHUNK_SIZE)
        hashes[chunk] = _hash_lanes(uint64_view, starts[chunk], lengths[chunk])
    return hashes


def _hash_lanes(
    uint64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    hashes = mix(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_lanes = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_lanes)
    offsets = 8 * concat_ranges(1, n_extra_lanes)
    lanes = (
        uint64_view[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    np.add.at(
        hashes, span_indices, mix(lanes + offsets.astype(np.uint64) * HASH_MULTIPLIER)
    )
    return mix(hashes)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of ``data``."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
