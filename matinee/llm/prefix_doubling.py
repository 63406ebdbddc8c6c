"""Distributed suffix sorting by prefix doubling (Manber and Myers, 1993; Dementiev et al., 2008).

Each position holds the rank of the suffix that starts there, initially based on its first few bytes. Each pass pairs
that rank with the rank at a given offset, range-partitions and sorts the pairs, and reranks them, which doubles the
prefix length that a rank represents. Suffixes with a unique rank are dropped, and iteration stops at the target
length. Suffixes that still share a rank have identical prefixes; the comparison is exact and uses no hashing.

Positions never leave their shard. Similar regions are co-located, and each shard deduplicates its pairs before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, monotonically_increasing_id, size

from matinee.llm.exchange import DELTA_ENCODED, Exchange, find_earliest_positions
from matinee.llm.kernels.arrays import (
    lengths_to_bounds,
    dense_ranks,
    doubling_steps,
    concat_ranges,
    merge_spans,
)
from matinee.llm.kernels.columns import (
    pack,
    pack_delta_varints,
    rebatch_by_bytes,
    unpack,
    unpack_delta_varints,
)
from matinee.llm.kernels.words import sliding_uint64_view
from matinee.support.scratch import ScratchTable
from matinee.support.sizing import count_chunks

_INITIAL_PREFIX_BYTES = 7
_INACTIVE_CODE = -1
_SAMPLE_STRIDE = 1024
_MAX_SAMPLE_SIZE = 1 << 20
_LOCATION_DTYPE = np.dtype(
    [("doc_id", np.int64), ("start", np.int64), ("length", np.int64)]
)
_STATE_SCHEMA = (
    "places binary, ranks binary, codes binary, n_ranks long, sample array<binary>"
)


class _RankPairs(NamedTuple):
    """The active positions, the index of each position's rank pair, and the first position of each distinct pair."""

    positions: np.ndarray
    index: np.ndarray
    firsts: np.ndarray


class _ShardSuffixes:
    """Suffix ranks for a shard's regions, concatenated with one separator position between them.

    The rank of the suffix at ``position`` is ``ranks[codes[position]]``.
    """

    def __init__(self, places: np.ndarray, ranks: np.ndarray, codes: np.ndarray):
        self.places = places
        self.ranks = ranks
        self.codes = codes
        self._origins = lengths_to_bounds(places["length"] + 1)

    @classmethod
    def of(cls, regions: pa.RecordBatch) -> _ShardSuffixes:
        """Build the initial state, using the leading bytes of each suffix as its rank."""
        data, bounds = unpack(regions["text"])
        columns = [
            regions["doc_id"].to_numpy(),
            regions["start"].to_numpy(),
            np.diff(bounds),
        ]
        n_starts = np.diff(bounds) - _INITIAL_PREFIX_BYTES + 1
        prefixes = sliding_uint64_view(data)[
            concat_ranges(bounds[:-1], n_starts)
        ].byteswap() >> 8 * (8 - _INITIAL_PREFIX_BYTES)
        codes = np.full(len(data) + len(regions), _INACTIVE_CODE, np.int32)
        (
            codes[concat_ranges(bounds[:-1] + np.arange(len(regions)), n_starts)],
            first_indices,
        ) = dense_ranks(prefixes)
        return cls(
            np.rec.fromarrays(columns, _LOCATION_DTYPE), prefixes[first_indices], codes
        )

    @classmethod
    def load(cls, row: pa.Table | pa.RecordBatch) -> _ShardSuffixes:
        places = unpack(row["places"], _LOCATION_DTYPE)[0]
        codes = pa.decompress(
            row["codes"][0].as_buffer(), 4 * int((places["length"] + 1).sum()), "zstd"
        )
        return cls(
            places,
            unpack_delta_varints(row["ranks"])[0],
            np.frombuffer(codes, np.int32),
        )

    def save(self, next_offset: int, stride: int) -> pa.RecordBatch:
        """Serialize to one ``_STATE_SCHEMA`` row, with a sample of the next pass's pairs for range partitioning."""
        # Sample every stride-th rank. The starting offset varies by shard and never selects inactive positions.
        sampled = np.flatnonzero(
            self.codes[: len(self.codes) - next_offset] % stride
            == len(self.ranks) % (stride - 1)
        )
        sampled = sampled[self.codes[sampled + next_offset] != _INACTIVE_CODE]
        sample = np.unique(_build_sort_keys(*self.rank_pairs(sampled, next_offset)))
        ranks = (
            pack_delta_varints(self.ranks, np.array([0, len(self.ranks)]))
            if len(self.ranks)
            else [b""]
        )
        return pa.record_batch(
            {
                "places": [self.places.tobytes()],
                "ranks": ranks,
                "codes": [pa.compress(self.codes, "zstd", asbytes=True)],
                "n_ranks": [len(self.ranks)],
                "sample": pa.ListArray.from_arrays(
                    [0, len(sample)], pack(sample, np.arange(len(sample) + 1))
                ),
            }
        )

    def pairs(self, offset: int) -> _RankPairs:
        """Return the rank pairs at ``offset``, with positions in corpus order and distinct pairs indexed ascending."""
        order = np.argsort(self.places, order=["doc_id", "start"])
        positions = concat_ranges(
            self._origins[order], self.places["length"][order] - offset
        )
        left = self.codes[positions]
        right = self.codes[positions + offset]
        is_active = (left != _INACTIVE_CODE) & (right != _INACTIVE_CODE)
        positions = positions[is_active]
        index, first_indices = dense_ranks(
            left[is_active].astype(np.int64) * len(self.codes) + right[is_active]
        )
        return _RankPairs(positions, index, positions[first_indices])

    def rank_pairs(
        self, positions: np.ndarray, offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            self.ranks[self.codes[positions]],
            self.ranks[self.codes[positions + offset]],
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map shard positions to document ids and byte offsets within those documents."""
        region = np.searchsorted(self._origins, positions, side="right") - 1
        return (
            self.places["doc_id"][region],
            self.places["start"][region] + positions - self._origins[region],
        )


def find_repeated_spans(regions: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return spans (``doc_id``, ``start``, ``end``) covering every ``length``-byte substring that also starts earlier.

    ``regions`` must have ``doc_id``, ``start``, a ``text`` of at least ``length`` bytes, and a ``family`` key that
    co-locates similar regions. Regions must not overlap by ``length`` bytes or more.
    """
    offsets = doubling_steps(_INITIAL_PREFIX_BYTES, length)
    stride = max(2, min(_SAMPLE_STRIDE, shard_bytes // 64))

    def init_state(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _ShardSuffixes.of(batch).save(offsets[0], stride)
            for batch in rebatch_by_bytes(batches, "text", shard_bytes)
        )

    shards = regions.orderBy("family", "doc_id", "start").mapInArrow(
        init_state, _STATE_SCHEMA
    )
    state = ScratchTable(
        shards.withColumn("shard", monotonically_increasing_id()), "ranks"
    )
    for offset, next_offset in zip(offsets, [*offsets[1:], None]):
        splitters = _splitters(state.rows, shard_bytes)
        if next_offset:
            next_state = _rerank(state.rows, offset, splitters, next_offset, stride)
        else:
            next_state = _find_later_occurrences(state.rows, offset, splitters, length)
        previous_state = state
        state = ScratchTable(next_state, "ranks")
        previous_state.drop()
    return state.rows


def _splitters(state: DataFrame, range_pairs: int) -> np.ndarray:
    """Choose range partition boundaries from a bounded sample, targeting about ``range_pairs`` pairs per range."""
    n_ranks, n_sampled = (
        total or 1
        for total in state.agg(F.sum("n_ranks"), F.sum(size("sample"))).first()
    )
    sample = (
        state.select(explode("sample"))
        .sample(min(1.0, _MAX_SAMPLE_SIZE / n_sampled), seed=0)
        .toArrow()
    )
    keys = np.sort(unpack(sample[0], "S16")[0])
    step = count_chunks(len(keys), count_chunks(n_ranks, range_pairs))
    return keys[step::step]


def _rerank(
    state: DataFrame, offset: int, splitters: np.ndarray, next_offset: int, stride: int
) -> DataFrame:
    def update_ranks(row: pa.Table, responses: np.ndarray) -> pa.Table:
        suffixes = _ShardSuffixes.load(row)
        pairs = suffixes.pairs(offset)
        is_tied = (responses & 1 == 1) | (
            np.bincount(pairs.index, minlength=len(responses)) > 1
        )
        codes = np.full_like(suffixes.codes, _INACTIVE_CODE)
        codes[pairs.positions] = np.where(
            is_tied, np.cumsum(is_tied, dtype=np.int32) - 1, _INACTIVE_CODE
        )[pairs.index]
        serialized = _ShardSuffixes(
            suffixes.places, responses[is_tied] >> 1, codes
        ).save(next_offset, stride)
        return pa.Table.from_batches([serialized]).append_column("shard", row["shard"])

    return _sort_pairs(
        state,
        offset,
        splitters,
        _RANK_EXCHANGE,
        update_ranks,
        f"{_STATE_SCHEMA}, shard long",
    )


def _find_later_occurrences(
    state: DataFrame, offset: int, splitters: np.ndarray, length: int
) -> DataFrame:
    def build_spans(row: pa.Table, is_earliest: np.ndarray) -> pa.Table:
        suffixes = _ShardSuffixes.load(row)
        pairs = suffixes.pairs(offset)
        repeat_starts = pairs.positions[
            np.where(is_earliest, pairs.firsts, _INACTIVE_CODE)[pairs.index]
            != pairs.positions
        ]
        starts, ends = merge_spans(repeat_starts, repeat_starts + length)
        doc_ids, offsets = suffixes.locate(starts)
        return pa.table(
            {"doc_id": doc_ids, "start": offsets, "end": offsets + ends - starts}
        )

    return _sort_pairs(
        state,
        offset,
        splitters,
        _EARLIEST_EXCHANGE,
        build_spans,
        "doc_id long, start long, end long",
    )


def _sort_pairs(
    state: DataFrame,
    offset: int,
    splitters: np.ndarray,
    exchange: Exchange,
    finalize: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle each shard's distinct pairs to their range partitions and pass the responses to ``finalize``."""

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            suffixes = _ShardSuffixes.load(row)
            first_positions = suffixes.pairs(offset).firsts
            fields = dict(
                zip(("heads", "tails"), suffixes.rank_pairs(first_positions, offset))
            )
            bounds = np.concatenate(
                [
                    [0],
                    np.searchsorted(_build_sort_keys(**fields), splitters),
                    [len(first_positions)],
                ]
            )
            if "doc_ids" in exchange.fields:
                fields["doc_ids"], fields["starts"] = suffixes.locate(first_positions)
            yield from exchange.questions(
                row["shard"][0].as_py(), bounds, **fields
            ).to_batches()

    requests = state.select("shard", "places", "ranks", "codes").mapInArrow(
        build_requests, exchange.schema
    )
    without_old_ranks = state.select(
        "shard", "places", lit(b"").alias("ranks"), "codes"
    )
    return exchange.deliver(requests, without_old_ranks, finalize, schema)


def _build_sort_keys(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
    return np.column_stack([heads, tails]).astype(">u8").view("S16").ravel()


def _dense_rank_pairs(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
    return dense_ranks(
        dense_ranks(heads)[0].astype(np.int64) * len(tails) + dense_ranks(tails)[0]
    )[0]


def _assign_global_ranks(
    key_range: int, heads: np.ndarray, tails: np.ndarray
) -> np.ndarray:
    """Pack each pair's range and local rank into a global rank, with the low bit set if another shard has the pair."""
    ranks = _dense_rank_pairs(heads, tails)
    return (ranks.astype(np.uint64) | np.uint64(key_range << 32)) << 1 | (
        np.bincount(ranks) > 1
    )[ranks]


def _is_earliest(
    _: int,
    heads: np.ndarray,
    tails: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    first_ids, first_starts = find_earliest_positions(
        _dense_rank_pairs(heads, tails), doc_ids, starts
    )
    return (doc_ids == first_ids) & (starts == first_starts)


_RANK_EXCHANGE = Exchange(
    {"heads": DELTA_ENCODED, "tails": np.uint64}, DELTA_ENCODED, _assign_global_ranks
)
_EARLIEST_EXCHANGE = Exchange(
    {**_RANK_EXCHANGE.fields, "doc_ids": np.int64, "starts": np.int32},
    np.bool_,
    _is_earliest,
)
