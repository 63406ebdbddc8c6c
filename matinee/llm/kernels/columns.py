"""Vectorized conversions between Arrow columns and ragged NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

from matinee.llm.kernels.arrays import lengths_to_bounds

BinaryColumn = pa.Array | pa.ChunkedArray

_VARINT_LIMITS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def unpack(
    column: BinaryColumn, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row bounds of a binary or string column. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize a ragged array to a binary column with one value per row."""
    offsets = bounds.astype(np.int64) * values.itemsize
    data = np.ascontiguousarray(values).view(np.uint8)
    column = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return column.cast(pa.binary())


def pack_delta_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Like ``pack``, but with delta and varint encoding. Rows must be non-empty and hold ascending unsigned integers."""
    deltas = np.diff(values, prepend=np.uint64(0))
    deltas[bounds[:-1]] = values[bounds[:-1]]
    offsets = lengths_to_bounds(
        np.searchsorted(_VARINT_LIMITS, deltas, side="right") + 1
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(deltas):
        has_more = deltas > 127
        data[positions] = deltas.astype(np.uint8) | has_more.view(np.uint8) << 7
        deltas = deltas[has_more] >> 7
        positions = positions[has_more] + 1
    return pack(data, offsets[bounds])


def unpack_delta_varints(column: BinaryColumn) -> tuple[np.ndarray, np.ndarray]:
    data, byte_bounds = unpack(column)
    offsets = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    widths = np.diff(offsets)
    deltas = (data[offsets[:-1]] & 127).astype(np.uint64)
    pending = np.arange(len(deltas))
    for byte_index in range(1, int(widths.max(initial=0))):
        pending = pending[widths[pending] > byte_index]
        deltas[pending] |= (data[offsets[pending] + byte_index] & 127).astype(
            np.uint64
        ) << 7 * byte_index
    bounds = np.searchsorted(offsets, byte_bounds)
    prefix_sums = np.cumulative_sum(deltas, include_initial=True)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        bounds,
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def split_ranges_by_size(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Return row ranges whose sizes sum to roughly ``target_size``. Oversized rows are never split."""
    starts = np.flatnonzero(
        np.diff(lengths_to_bounds(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return list(zip(starts, [*starts[1:], len(sizes)]))


def estimate_byte_sizes(column: BinaryColumn) -> np.ndarray:
    """Return the byte length of each value plus a fixed overhead, so that empty values have a nonzero size."""
    return pc.binary_length(column).to_numpy().astype(np.int64) + 16


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to roughly ``target_bytes`` of ``column`` data. Every batch but the last has at least two rows."""
    buffer, buffered_rows, buffered_bytes = [], 0, 0
    for batch in batches:
        sizes = estimate_byte_sizes(batch[column])
        for start, end in split_ranges_by_size(sizes, max(1, target_bytes // 8)):
            buffer.append(batch[start:end])
            buffered_rows = buffered_rows + end - start
            buffered_bytes = buffered_bytes + sizes[start:end].sum()
            if buffered_bytes >= target_bytes and buffered_rows > 1:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows, buffered_bytes = [], 0, 0
    if buffer:
        yield pa.concat_batches(buffer)
