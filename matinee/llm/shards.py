"""Partition a corpus into shards of a few megabytes and look up corpus-wide counts for each shard's keys."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, when, xxhash64

from matinee.llm.corpus import doc_id, deduplicate_by_id, text_bytes
from matinee.llm.exchange import Exchange, hash_partition_bounds
from matinee.llm.kernels.arrays import dense_ranks
from matinee.operators.joins import add_membership_flag
from matinee.support.scratch import materialize
from matinee.support.sizing import count_chunks

SHARD_BYTES = 4 << 20
MAX_COUNT = np.iinfo(np.uint16).max

_ROW_OVERHEAD_BYTES = 64


class HasKeys(Protocol):
    keys: np.ndarray


K = TypeVar("K", bound=HasKeys)


class Shard:
    """A shard loaded in a task. ``text_index`` maps each of the ``doc_ids`` to its entry in the distinct ``texts``."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("doc_id")
        encoded = rows["text"].combine_chunks().dictionary_encode()
        self.number: int = rows["shard"][0].as_py()
        self.doc_ids = rows["doc_id"].to_numpy()
        self.texts = encoded.dictionary
        self.text_index = encoded.indices.to_numpy()
        self.first_ids = self.doc_ids[dense_ranks(self.text_index)[1]]
        self.is_copy = self.doc_ids != self.first_ids[self.text_index]


class ShardedCorpus:
    """A corpus hash-partitioned into shards.

    ``documents`` has one row per id, with its text as bytes. ``rows`` holds those with a non-null id, partitioned by
    ``shard``. Identical texts are co-located so they are processed once. A text whose duplicates would skew a shard
    is distributed across all shards by document id instead.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        self.documents = deduplicate_by_id(docs.select(doc_id(), "text")).select(
            "doc_id", text_bytes()
        )
        rows = self.documents.dropna(subset="doc_id").withColumn(
            "text_hash", xxhash64("text")
        )
        text_sizes = rows.groupBy("text_hash").agg(
            F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES).alias("n_bytes")
        )
        text_sizes = materialize(text_sizes, "text-weights")
        self.n_shards = count_chunks(
            text_sizes.agg(F.sum("n_bytes")).first()[0] or 0, shard_bytes
        )
        skewed_texts = materialize(
            text_sizes.filter(col("n_bytes") > shard_bytes // 2), "crowding-texts"
        )
        rows = add_membership_flag(rows, skewed_texts, "text_hash", "crowds")
        shard_key = when(col("crowds"), xxhash64("doc_id")).otherwise(col("text_hash"))
        self.rows = rows.select(
            pmod(shard_key, lit(self.n_shards)).alias("shard"), "doc_id", "text"
        ).repartition("shard")

    def with_counts(
        self,
        extract: Callable[[pa.Array], K],
        finalize: Callable[[Shard, K, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``finalize`` with each shard, the result of ``extract`` on its texts, and each key's corpus-wide count.

        Keys are 64-bit hashes. Duplicate texts within a shard count once, and counts saturate at ``MAX_COUNT``. Only
        32 bits of each key are shuffled to its partition, so collisions can occasionally inflate a count. A count of
        1 guarantees that the key is unique.
        """
        n_partitions = self.n_shards

        def build_requests(rows: pa.Table) -> pa.Table:
            shard = Shard(rows)
            keys, counts = np.unique(extract(shard.texts).keys, return_counts=True)
            bounds = hash_partition_bounds(keys, n_partitions)
            return COUNT_EXCHANGE.questions(
                shard.number, bounds, keys=keys, counts=np.minimum(counts, MAX_COUNT)
            )

        def apply_counts(rows: pa.Table, counts: np.ndarray) -> pa.Table:
            shard = Shard(rows)
            extracted = extract(shard.texts)
            return finalize(shard, extracted, counts[dense_ranks(extracted.keys)[0]])

        return COUNT_EXCHANGE.deliver(
            self.rows.groupBy("shard").applyInArrow(
                build_requests, COUNT_EXCHANGE.schema
            ),
            self.rows,
            apply_counts,
            schema,
        )


def _sum_counts_by_key(_: int, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    ranks = dense_ranks(keys)[0]
    return np.minimum(np.bincount(ranks, counts), MAX_COUNT)[ranks]


COUNT_EXCHANGE = Exchange(
    {"keys": np.uint32, "counts": np.uint16}, np.uint16, _sum_counts_by_key
)
