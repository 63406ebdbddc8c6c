"""Exact substring deduplication by suffix sorting (Lee et al., 2022).

Most of a corpus is not repeated, so sorting all its suffixes would be wasted work. A prefilter first samples short
content-defined substrings (syncmers) and counts them across the corpus: a repeated substring cannot contain a syncmer
that occurs only once. The candidate regions between unique syncmers go to ``prefix_doubling``, which finds the repeats
by exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from matinee.llm.kernels.arrays import (
    HASH_MULTIPLIER,
    lengths_to_bounds,
    mix,
    concat_ranges,
    merge_spans,
    rolling_min,
)
from matinee.llm.kernels.columns import to_list_array, pack, rebatch_by_bytes, unpack
from matinee.llm.kernels.words import sliding_uint64_view
from matinee.llm.prefix_doubling import find_repeated_spans
from matinee.llm.shards import SHARD_BYTES, Shard, ShardedCorpus
from matinee.support.scratch import ScratchTable, materialize

MIN_REPEAT_BYTES = 100

_MAX_PROBE_BYTES = 40
_CANDIDATE_REGION_SCHEMA = "doc_id long, start long, end long, family long, text binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class _Syncmers(NamedTuple):
    starts: np.ndarray
    keys: np.ndarray
    length: int


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    A byte is removed if it is part of a ``min_bytes``-long substring that also starts earlier, either in a document
    with a smaller id or in the same document. Spans are maximal, sorted, and may split a UTF-8 character. Matches never
    cross document boundaries, and texts may be of any length. Null text is treated as empty. Rows with the same id are
    deduplicated, keeping the greatest text. Rows with a null id are excluded from matching and kept intact. Empty input
    produces empty output. Other columns are ignored, regardless of their names.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    corpus = ShardedCorpus(docs, shard_bytes)
    syncmer_bytes = max(8, min(_MAX_PROBE_BYTES, 2 * min_bytes // 5))
    candidates = corpus.with_counts(
        lambda texts: _find_syncmers(texts, syncmer_bytes),
        lambda shard, syncmers, counts: _find_candidate_regions(
            shard, syncmers, counts, min_bytes, shard_bytes // 16
        ),
        _CANDIDATE_REGION_SCHEMA,
    )
    regions = ScratchTable(candidates, "stretches")
    duplicates = materialize(
        regions.rows.filter(col("family").isNull()).select("doc_id", "start", "end"),
        "copies",
    )
    spans = find_repeated_spans(
        regions.rows.dropna(subset="family"), min_bytes, shard_bytes // 4
    ).unionByName(duplicates)
    regions.drop()
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    return corpus.documents.join(spans_by_doc, "doc_id", "left").mapInArrow(
        lambda batches: _remove_spans(batches, shard_bytes), _RESULT_SCHEMA
    )


def _find_syncmers(texts: pa.Array, length: int) -> _Syncmers:
    """Find closed syncmers (Edgar, 2021): ``length``-byte substrings whose first or last 8-gram has the minimum hash.

    Selection depends only on a substring's own bytes, and consecutive syncmers start less than ``length`` bytes apart.
    """
    data, bounds = unpack(texts)
    windows = sliding_uint64_view(data)
    hashes = (windows * HASH_MULTIPLIER >> 32).astype(np.uint32)
    min_hashes = rolling_min(hashes, length - 7)
    starts = np.flatnonzero(
        (min_hashes == hashes[: len(min_hashes)]) | (min_hashes == hashes[length - 8 :])
    )
    starts = starts[
        starts + length <= bounds[np.searchsorted(bounds, starts, side="right")]
    ]
    keys = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        keys = mix(keys + windows[starts + offset])
    return _Syncmers(starts, keys, length)


def _find_candidate_regions(
    shard: Shard,
    syncmers: _Syncmers,
    counts: np.ndarray,
    min_bytes: int,
    max_starts: int,
) -> pa.Table:
    """Find the maximal regions of a shard's texts that do not fully contain a unique syncmer.

    Regions are split into chunks of at most ``max_starts`` start positions. A region's ``family`` is its minimum
    syncmer hash, which similar regions tend to share. A later duplicate of a whole text in the shard needs no sorting
    and is emitted as a row with null ``family`` and ``text``.
    """
    data, bounds = unpack(shard.texts)
    unique_starts = syncmers.starts[counts == 1]
    starts = np.sort(np.concatenate([bounds[:-1], unique_starts + 1]))
    ends = np.sort(np.concatenate([bounds[1:], unique_starts + syncmers.length - 1]))
    n_chunks = np.maximum((ends - starts - min_bytes) // max_starts + 1, 0)
    starts = np.repeat(starts, n_chunks) + max_starts * concat_ranges(0, n_chunks)
    ends = np.minimum(np.repeat(ends, n_chunks), starts + max_starts + min_bytes - 1)

    lo, hi = np.searchsorted(syncmers.starts, [starts, ends - syncmers.length + 1])
    min_keys = np.full(len(starts), np.iinfo(np.int64).max)
    region_keys = syncmers.keys[concat_ranges(lo, hi - lo)].view(np.int64)
    np.minimum.at(min_keys, np.repeat(np.arange(len(starts)), hi - lo), region_keys)

    text_indices = np.searchsorted(bounds, starts, side="right") - 1
    candidates = {
        "doc_id": shard.first_ids[text_indices],
        "start": starts - bounds[text_indices],
        "end": ends - bounds[text_indices],
        "family": min_keys,
        "text": pack(
            data[concat_ranges(starts, ends - starts)], lengths_to_bounds(ends - starts)
        ),
    }
    sizes = np.diff(bounds)[shard.text_index]
    is_duplicate = shard.is_copy & (sizes >= min_bytes)
    duplicates = {
        "doc_id": shard.doc_ids[is_duplicate],
        "start": np.zeros_like(sizes[is_duplicate]),
        "end": sizes[is_duplicate],
    }
    return pa.concat_tables(
        [pa.table(candidates), pa.table(duplicates)], promote_options="default"
    ).combine_chunks()


def _remove_spans(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", batch_bytes):
        data, bounds = unpack(batch["text"])
        spans, text_indices = (
            batch["spans"].flatten(),
            pc.list_parent_indices(batch["spans"]).to_numpy(),
        )
        # Leave a one-position gap between texts so that spans from adjacent texts are not merged.
        text_offsets = bounds + np.arange(len(bounds))
        starts, ends = merge_spans(
            *(
                text_offsets[text_indices] + spans.field(name).to_numpy()
                for name in ("start", "end")
            )
        )
        text_indices = np.searchsorted(text_offsets, starts, side="right") - 1
        keep_mask = np.ones(len(data), bool)
        keep_mask[concat_ranges(starts - text_indices, ends - starts)] = False
        span_bounds = np.searchsorted(starts, text_offsets)
        merged = pa.StructArray.from_arrays(
            [starts - text_offsets[text_indices], ends - text_offsets[text_indices]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(bounds),
                "spans": to_list_array(merged, span_bounds),
                "kept": pack(
                    data[keep_mask],
                    bounds - lengths_to_bounds(ends - starts)[span_bounds],
                ),
            }
        )
