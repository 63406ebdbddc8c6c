"""Exact deduplication by Grace hashing (Kitsuregawa, Tanaka and Moto-oka, 1983).

Records are spilled to the shared directory and hash-partitioned by content. A bucket that fits in memory is
deduplicated with an open-addressing hash table that compares full contents, so hash collisions cannot merge different
texts. Oversized buckets are spilled and repartitioned with a new hash seed, recursively, until all fit. Before each
spill, duplicates within a batch are combined into one record. This handles skew: even a text that makes up a third of
the corpus shrinks at each level, and its copies are never all sent to a single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from matinee.llm.corpus import doc_id, assign_row_refs, text_bytes
from matinee.llm.kernels.columns import rebatch_by_bytes
from matinee.operators.joins import add_membership_flag
from matinee.support.scratch import ScratchTable, materialize
from matinee.support.sizing import count_chunks

BUCKET_BYTES = 16 << 20

_WHITESPACE_BYTES = b" \t\n\v\f\r"
_RECORD_OVERHEAD_BYTES = 128
_KEEP_PRIORITY_ORDER = [
    ("n_chars", "descending"),
    ("doc_id", "ascending"),
    ("ref", "ascending"),
]
_RECORD_COLUMNS = ["ref", "doc_id", "n_chars", "n_rows", "content"]
_SPILL_SCHEMA = (
    "ref long, doc_id long, n_chars long, leader long, n_rows long, content binary"
)
_DEDUP_RESULT_SCHEMA = (
    "leader long, keep_ref long, keep_id long, group_size long, text_sha256 string"
)


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if they are identical after removing ASCII whitespace; the digest covers this normalized
    content. Null, empty and blank texts form one group. Exactly one row is kept per group, even among fully identical
    rows: the one with the most code points, then the smallest id, nulls last. Empty input gives empty output.
    ``bucket_bytes`` limits the content a task holds in memory, though a single text may exceed it. Other columns are
    ignored, regardless of name.
    """
    rows = docs.select(monotonically_increasing_id().alias("ref"), "doc_id", "text")
    is_kept = (col("ref") == col("keep_ref")).alias("kept")
    return _settle(_records(rows), bucket_bytes).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    rows = assign_row_refs(docs)
    results = _settle(
        _records(rows.select("ref", "row.doc_id", "row.text")), bucket_bytes
    )
    duplicate_refs = results.filter(col("ref") != col("keep_ref")).select("ref")
    return rows.join(materialize(duplicate_refs, "copies"), "ref", "left_anti").select(
        "row.*"
    )


def find_first_occurrences(contents: list[bytes]) -> np.ndarray:
    """Return the index of each value's first occurrence, using linear probing with a load factor of at most 0.5."""
    mask = (2 << len(contents).bit_length()) - 1
    slots = [-1] * (mask + 1)
    first_indices = np.empty(len(contents), np.int64)
    for index, content in enumerate(contents):
        slot = hash(content) & mask
        while slots[slot] >= 0 and contents[slots[slot]] != content:
            slot = (slot + 1) & mask
        if slots[slot] < 0:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


def _records(rows: DataFrame) -> DataFrame:
    n_chars = coalesce(length("text"), lit(0)).cast("long")
    return rows.select(
        "ref", doc_id(), n_chars, lit(1).cast("long"), text_bytes()
    ).toDF(*_RECORD_COLUMNS)


def _settle(records: DataFrame, bucket_bytes: int, level: int = 0) -> DataFrame:
    """Return the deduplication result for each record. A record may already represent ``n_rows`` duplicate rows."""
    combined = records.mapInArrow(
        lambda batches: _deduplicate_within_batches(batches, bucket_bytes),
        _SPILL_SCHEMA,
    )
    bucketing_columns = {
        "hash": xxhash64(lit(level), "content"),
        "n_bytes": octet_length("content") + _RECORD_OVERHEAD_BYTES,
    }
    spill = ScratchTable(combined.withColumns(bucketing_columns), "spill")
    leaders = spill.rows.filter(col("ref") == col("leader"))
    n_buckets = count_chunks(
        2 * (leaders.agg(F.sum("n_bytes")).first()[0] or 0), bucket_bytes
    )
    leaders = leaders.withColumn("bucket", pmod("hash", lit(n_buckets)))

    bucket_sizes = leaders.groupBy("bucket").agg(
        F.sum("n_bytes").alias("n_bytes"), count("*").alias("n_records")
    )
    oversized_buckets = materialize(
        bucket_sizes.filter((col("n_bytes") > bucket_bytes) & (col("n_records") > 1)),
        "overfull",
    )
    n_bytes, n_records = oversized_buckets.agg(
        F.sum("n_bytes"), F.sum("n_records")
    ).first()
    leaders = add_membership_flag(leaders, oversized_buckets, "bucket", "overflows")

    within_limit = leaders.filter(~col("overflows")).select("bucket", *_RECORD_COLUMNS)
    results = within_limit.groupBy("bucket").applyInArrow(
        _settle_bucket, _DEDUP_RESULT_SCHEMA
    )
    if n_records:
        n_tasks = min(
            count_chunks(n_bytes, 4 * bucket_bytes), count_chunks(n_records, 4)
        )
        overflow = (
            leaders.filter("overflows")
            .repartitionByRange(n_tasks, "hash", "ref")
            .sortWithinPartitions("hash")
        )
        overflow_results = _settle(
            overflow.select(*_RECORD_COLUMNS), bucket_bytes, level + 1
        )
        results = results.unionByName(
            overflow_results.withColumnRenamed("ref", "leader").drop("doc_id")
        )
    leader_mapping = spill.rows.select("ref", "doc_id", "leader")
    result_table = ScratchTable(
        leader_mapping.join(results, "leader").drop("leader"), "verdicts"
    )
    spill.drop()
    return result_table.rows


def _deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch], bucket_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Map each record to its ``leader``, the highest-priority duplicate in its batch. Only leaders keep their content."""
    for batch in rebatch_by_bytes(batches, "content", bucket_bytes):
        batch = batch.sort_by(_KEEP_PRIORITY_ORDER)
        contents = [
            content.translate(None, _WHITESPACE_BYTES)
            for content in batch["content"].to_pylist()
        ]
        first_indices = find_first_occurrences(contents)
        leader_contents = pa.array(
            contents, pa.binary(), mask=first_indices != np.arange(len(first_indices))
        )
        new_columns = {
            "leader": batch["ref"].take(first_indices),
            "n_rows": _compute_group_sizes(batch["n_rows"], first_indices),
            "content": leader_contents,
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("ref", "doc_id", "n_chars")} | new_columns
        )


def _settle_bucket(records: pa.Table) -> pa.Table:
    records = records.sort_by(_KEEP_PRIORITY_ORDER)
    contents = records["content"].to_pylist()
    first_indices = find_first_occurrences(contents)
    return pa.table(
        {
            "leader": records["ref"],
            "keep_ref": records["ref"].take(first_indices),
            "keep_id": records["doc_id"].take(first_indices),
            "group_size": _compute_group_sizes(records["n_rows"], first_indices),
            "text_sha256": [
                hashlib.sha256(content).hexdigest() for content in contents
            ],
        }
    )


def _compute_group_sizes(
    n_rows: pa.Array | pa.ChunkedArray, first_indices: np.ndarray
) -> pa.Array:
    return pc.cast(
        pa.array(np.bincount(first_indices, n_rows.to_numpy())[first_indices]),
        pa.int64(),
    )
