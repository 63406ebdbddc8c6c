"""Exact Jaccard self-join of word shingle sets, returning matching pairs or their connected components.

Identical sets are deduplicated before the join. Candidates are sets that share a prefix signature (see ``signatures``),
and each candidate pair is verified against the full sets. Thousands of near-duplicates can share the same signatures,
and enumerating all their pairs would not change the components. To compute components, the sets with a given signature
are therefore first compared with one hub set among them. After that, only sets that are still in different components
are compared, so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    floor,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.llm.corpus import deduplicate_by_id
from matinee.llm.kernels.columns import rebatch_by_bytes
from matinee.llm.shards import SHARD_BYTES, ShardedCorpus
from matinee.llm.signatures import (
    FREQUENCY_THRESHOLDS,
    PARITY_WORDS,
    PROFILE_SCHEMA,
    build_profiles,
    build_shingle_sets,
)
from matinee.operators.components import connected_nodes, relabel_nodes
from matinee.operators.joins import lookup_join
from matinee.support.scratch import ScratchTable, materialize

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

_SMALL_CANDIDATE_COUNT = 8


class JaccardJoin:
    """Matches documents whose full shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text with too
    few words is a single shingle; null, empty and blank texts have no shingles and never match. Rows with the same id
    are treated as one document with the lexicographically greatest text, and rows with a null id never match. Empty
    input gives empty output. Other columns are ignored, regardless of name.

    ``members`` has each document's ``doc_id``, ``n_shingles`` and ``set_id``, the smallest id with an identical set.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = JACCARD_THRESHOLD,
        frequent: tuple[int, int] = FREQUENCY_THRESHOLDS,
        shard_bytes: int = SHARD_BYTES,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must lie above 0 and not above 1")
        threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
        corpus = ShardedCorpus(docs, shard_bytes)
        profiles = corpus.with_counts(
            lambda texts: build_shingle_sets(texts, shingle_words),
            lambda shard, sets, counts: build_profiles(
                shard, sets, counts, threshold_ratio, frequent
            ),
            from_arrow_schema(PROFILE_SCHEMA).toDDL(),
        )
        profiles = ScratchTable(profiles, "profiles").rows
        canonical_ids = (
            profiles.dropna(subset="digest")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("id"))
        )
        canonical_ids = materialize(canonical_ids, "sets")
        sets = profiles.dropna(subset="parity").withColumnRenamed("doc_id", "id")

        def count_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, "text", shard_bytes):
                yield pa.record_batch(
                    {
                        "n_shingles": np.diff(
                            build_shingle_sets(batch["text"], shingle_words).bounds
                        )
                    }
                )

        self.members = lookup_join(
            profiles.select("doc_id", "size", "digest"), canonical_ids, "digest"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("id", "doc_id").alias("set_id"),
        )
        self._nameless = corpus.documents.where(col("doc_id").isNull()).mapInArrow(
            count_shingles, "n_shingles long"
        )
        self._postings = _postings(sets.join(canonical_ids, "id", "left_semi"))
        self._tokens = sets.select("id", "tokens")
        self._threshold = threshold_ratio

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

        Rows with a null id have a null ``component_id``.
        """
        members = self.members.withColumnRenamed("set_id", "label")
        for label_mapping in _merges(self._postings, self._tokens, self._threshold):
            members = materialize(
                relabel_nodes(members, "label", label_mapping), "members"
            )
        component_ids = materialize(
            members.groupBy("label").agg(F.min("doc_id").alias("component_id")),
            "components",
        )
        return (
            lookup_join(members, component_ids, "label")
            .drop("label")
            .unionByName(self._nameless, allowMissingColumns=True)
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets: ``set_id``, the larger ``other_set_id`` and their ``similarity``.

        The output is quadratic in the size of a cluster of mutual near-duplicates; ``components`` avoids this.
        """
        candidates = _generate_cross_component_pairs(
            self._postings.withColumn("main_label", lit(None).cast("long"))
        )
        return _verify_candidate_pairs(candidates, self._tokens, self._threshold).toDF(
            "set_id", "other_set_id", "similarity"
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Keep the document with the smallest id in each component and all rows with a null id, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = (
        JaccardJoin(docs, shingle_words, threshold)
        .components()
        .where(col("doc_id") != col("component_id"))
    )
    duplicate_ids = materialize(duplicates.select("doc_id"), "near-copies")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _postings(sets: DataFrame) -> DataFrame:
    """Explode each set into one row per signature, with its component ``label`` and the fields used for filtering."""
    exploded = sets.select(
        "id", "size", "parity", inline(arrays_zip("signature", "max_partner"))
    )
    parity_columns = [
        col("parity")[word].alias(f"parity_{word}") for word in range(PARITY_WORDS)
    ]
    set_struct = struct("id", "size", "max_partner", *parity_columns).alias("set")
    return exploded.select("signature", col("id").alias("label"), set_struct)


def _merges(
    postings: DataFrame, tokens: DataFrame, threshold: Fraction
) -> Iterator[DataFrame]:
    """Yield label mappings that merge components, to be applied in order.

    Hub comparisons repeat while many pairs are unresolved and each attempt at least halves their number. A final
    pass then compares all remaining pairs.
    """
    pair_counts = []
    for attempt in count():
        unresolved = ScratchTable(
            _find_unresolved_postings(postings, attempt), "postings"
        ).rows
        n_postings, n_pairs = unresolved.agg(F.count("*"), F.sum("n_outsiders")).first()
        if not n_postings:
            return
        is_stalled = attempt > 1 and 2 * n_pairs > pair_counts[-1]
        is_last = (
            is_stalled or attempt > 0 and n_pairs <= _SMALL_CANDIDATE_COUNT * n_postings
        )
        pair_counts.append(n_pairs)
        pairs = _generate_cross_component_pairs(unresolved) if is_last else unresolved
        edges = ScratchTable(
            _verify_candidate_pairs(pairs, tokens, threshold), "links"
        ).rows
        postings = unresolved.where(col("set.id") != col("other.set.id")).select(
            "signature", "label", "set"
        )
        if not edges.isEmpty():
            label_mapping = connected_nodes(edges.drop("similarity"))
            postings = relabel_nodes(postings, "label", label_mapping)
            yield label_mapping
        if is_last:
            return


def _find_unresolved_postings(postings: DataFrame, attempt: int) -> DataFrame:
    """Return postings that may still match a set in another component, with their signature's hub as ``other``.

    The first hub is the set with the lowest fraction of rare tokens, since most near-duplicates are closest to it.
    Later hubs are chosen pseudo-randomly. ``n_outsiders`` counts the sets outside the signature's largest component.
    """
    size = col("set.size")
    max_partner = col("set.max_partner")
    hub_score = (
        xxhash64("signature", "set.id", lit(attempt)) if attempt else max_partner / size
    )
    component_stats = postings.groupBy("signature", "label").agg(
        F.count("*").alias("n_sets"),
        F.min(size).alias("least_size"),
        F.max(max_partner).alias("most_size"),
        F.max(struct(hub_score.alias("merit"), "set", "label")).alias("other"),
    )
    signature_stats = component_stats.groupBy("signature").agg(
        (F.sum("n_sets") - F.max("n_sets")).alias("n_outsiders"),
        F.max(struct("n_sets", "label"))["label"].alias("main_label"),
        F.min("least_size").alias("least_size"),
        F.max("most_size").alias("most_size"),
        F.max("other").alias("other"),
    )
    signature_stats = ScratchTable(
        signature_stats.where(col("n_outsiders") > 0), "signatures"
    ).rows
    passes_size_filter = (max_partner >= col("least_size")) & (size <= col("most_size"))
    return (
        lookup_join(postings, signature_stats, "signature", "inner")
        .where(passes_size_filter)
        .drop("least_size", "most_size")
    )


def _generate_cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Pair postings that share a signature but are in different components, emitting each pair once per signature."""
    is_outside_main = ~col("label").eqNullSafe(col("main_label"))
    non_main_postings = postings.where(is_outside_main).select(
        "signature", struct("set", "label").alias("other")
    )
    pairs = lookup_join(postings.drop("other"), non_main_postings, "signature", "inner")
    return pairs.where(~is_outside_main | (col("label") < col("other.label")))


def _verify_candidate_pairs(
    pairs: DataFrame, tokens: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the labels and Jaccard similarity of the (``set``, ``other``) pairs that meet the threshold."""
    left, right = col("set"), col("other.set")
    total = left["size"] + right["size"]
    parity_diffs = (
        left[f"parity_{word}"].bitwiseXOR(right[f"parity_{word}"])
        for word in range(PARITY_WORDS)
    )
    passes_filters = (
        (left["id"] != right["id"])
        & (left["size"] <= right["max_partner"])
        & (right["size"] <= left["max_partner"])
        & _meets_jaccard_threshold(
            floor((total - sum(map(bit_count, parity_diffs))) / 2), total, threshold
        )
    )
    candidates = (
        pairs.where(passes_filters)
        .select(left["id"], right["id"], "label", "other.label", total)
        .distinct()
    )
    candidates = materialize(
        candidates.toDF("id", "other_id", "label", "other_label", "total"), "candidates"
    )
    candidates = lookup_join(
        candidates, tokens.toDF("other_id", "other_tokens"), "other_id", "inner"
    ).join(tokens, "id")
    overlap = F.size(array_intersect("tokens", "other_tokens")).cast("long")
    similarity = (overlap / (col("total") - overlap)).alias("similarity")
    return candidates.where(
        _meets_jaccard_threshold(overlap, col("total"), threshold)
    ).select("label", "other_label", similarity)


def _meets_jaccard_threshold(
    overlap: Column, total: Column, threshold: Fraction
) -> Column:
    return overlap * threshold.denominator >= (total - overlap) * threshold.numerator
