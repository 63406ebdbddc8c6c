"""A request-response shuffle between shards and key ranges, for corpus-wide counts, ranks and first occurrences.

One Spark row per word or byte would be too expensive. Instead, each shard sorts its distinct keys and sends one request
row of packed columns per key range. Spark groups the requests by range, one task computes the results for all keys in
a range, and Spark groups the responses back by shard. Results arrive in key order, so responses do not need to include
the keys. Each key is sent once per shard, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from matinee.llm.kernels.columns import (
    BinaryColumn,
    pack,
    pack_delta_varints,
    unpack,
    unpack_delta_varints,
)

# Used in place of a dtype for ascending unsigned integers, which are sent delta-encoded.
DELTA_ENCODED = "ascending"


@dataclass(frozen=True)
class Exchange:
    """Defines the ``fields`` that shards send per key and the ``answer`` dtype they get back.

    ``solve`` takes a key range index and these fields, and returns one result per key.
    """

    fields: Mapping[str, DTypeLike]
    answer: DTypeLike
    solve: Callable[..., np.ndarray]

    @property
    def schema(self) -> str:
        return ", ".join(
            [
                "shard long",
                "key_range long",
                *(f"{name} binary" for name in self.fields),
            ]
        )

    def questions(
        self, shard: int, range_bounds: np.ndarray, **fields: np.ndarray
    ) -> pa.Table:
        """Build a shard's request rows in ``schema``. Range ``i`` has keys ``range_bounds[i]:range_bounds[i + 1]``."""
        nonempty_ranges = np.flatnonzero(np.diff(range_bounds))
        bounds = np.append(range_bounds[nonempty_ranges], range_bounds[-1])
        packed = {
            name: _pack_field(fields[name], bounds, dtype)
            for name, dtype in self.fields.items()
        }
        return pa.table(
            {
                "shard": np.full(len(nonempty_ranges), shard),
                "key_range": nonempty_ranges,
                **packed,
            }
        )

    def deliver(
        self,
        requests: DataFrame,
        shards: DataFrame,
        finalize: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Process the requests, then call ``finalize`` with each shard's rows and the results for its keys."""
        cogrouped = shards.groupBy("shard").cogroup(
            self.replies(requests).groupBy("shard")
        )
        return cogrouped.applyInArrow(
            lambda rows, responses: finalize(rows, self.answers(responses)), schema
        )

    def replies(self, requests: DataFrame) -> DataFrame:
        """Return one response row per request row, with ``shard``, ``key_range`` and the packed ``answers``."""
        return requests.groupBy("key_range").applyInArrow(
            lambda range_requests: self._reply(range_requests),
            "shard long, key_range long, answers binary",
        )

    def answers(self, responses: pa.Table) -> np.ndarray:
        """Unpack one shard's responses into an array of results in key order."""
        return _unpack_field(responses.sort_by("key_range")["answers"], self.answer)[0]

    def _reply(self, requests: pa.Table) -> pa.Table:
        fields = {}
        for name, dtype in self.fields.items():
            fields[name], bounds = _unpack_field(requests[name], dtype)
        results = self.solve(requests["key_range"][0].as_py(), **fields)
        return requests.select(["shard", "key_range"]).append_column(
            "answers", _pack_field(results, bounds, self.answer)
        )


def hash_partition_bounds(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Return the offsets that partition sorted 64-bit hashes into ``n_ranges`` equal-width ranges."""
    return np.searchsorted(
        (hashes >> 32) * np.uint64(n_ranges) >> 32,
        np.arange(n_ranges + 1, dtype=np.uint64),
    )


def find_earliest_positions(
    ranks: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, return the earliest position with the same rank, ordered by document id, then start offset."""
    min_doc_ids = _min_by_rank(ranks, doc_ids)
    return min_doc_ids, _min_by_rank(
        ranks, np.where(doc_ids == min_doc_ids, starts, np.iinfo(starts.dtype).max)
    )


def _min_by_rank(ranks: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(len(ranks), np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(min_values, ranks, values)
    return min_values[ranks]


def _pack_field(values: np.ndarray, bounds: np.ndarray, dtype: DTypeLike) -> pa.Array:
    return (
        pack_delta_varints(values, bounds)
        if isinstance(dtype, str)
        else pack(values.astype(dtype, copy=False), bounds)
    )


def _unpack_field(
    column: BinaryColumn, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    return (
        unpack_delta_varints(column)
        if isinstance(dtype, str)
        else unpack(column, dtype)
    )
