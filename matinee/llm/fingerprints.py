"""Document fingerprints as bottom-k sketches (Broder, 1997; Beyer et al., 2007), using only built-in Spark functions.

A sketch is the sorted array of the ``k`` smallest distinct 64-bit hashes of a text's word shingles, and therefore a
uniform sample of them. The sketch of a union is the ``k`` smallest hashes across the input sketches. Estimates are
exact when the sets involved have fewer than ``k`` shingles; otherwise the error is about ``1 / sqrt(k)``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from matinee.llm.corpus import WORD_PATTERN, doc_id

_HASH_RANGE = 2.0**64


@dataclass(frozen=True)
class ShingleSketcher:
    """Builds bottom-``k`` sketches of ``shingle_words``-word shingles. Long texts are sketched in chunks and merged."""

    k: int = 128
    shingle_words: int = 5
    part_words: int = 4096

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``sketch``, ``fingerprint`` and ``n_shingles`` for each input row, regardless of its id.

        Texts with the same word sequence have the same fingerprint. Empty input gives empty output, and no shuffle is
        required. Texts are never truncated. Other columns are ignored, regardless of name.
        """
        sketches = docs.select(doc_id(), self.sketch(col("text")).alias("sketch"))
        sketch = col("sketch")
        return sketches.withColumns(
            {
                "fingerprint": sketch_to_hex(sketch),
                "n_shingles": self.distinct_count(sketch),
            }
        )

    def sketch(self, text: Column) -> Column:
        """Sketch a text. One with too few words is a single shingle; null, empty and blank texts give an empty sketch."""
        return _evaluate_once(
            regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0),
            self._sketch_words,
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Return the sketch of the union of both shingle sets."""
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def merge_groups(self, sketches: DataFrame, key: str) -> DataFrame:
        """Merge sketches into one ``sketch`` per value of ``key``, such as a source or a multi-part document.

        Spark keeps only the ``k`` smallest hashes per group and task before the shuffle, so groups can be any size.
        """
        hashes = sketches.select(
            col(key).alias("group"), explode_outer("sketch").alias("hash")
        ).distinct()
        row_number = F.row_number().over(
            Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
        )
        bottom_k = hashes.withColumn("place", row_number).filter(col("place") <= self.k)
        return (
            bottom_k.groupBy("group")
            .agg(sort_array(collect_list("hash")))
            .toDF(key, "sketch")
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of the merged sketch found in both inputs, or 1 if both are empty."""
        merged = self.merge(left, right)
        return _share(array_intersect(merged, array_intersect(left, right)), merged)

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query`` shingles in ``reference``, using hashes up to the reference's k-th hash.

        Returns 1 for an empty query, and null if ``reference`` is so much larger that no query hash is in that range.
        """
        kth_hash = get(reference, self.k - 1)
        in_range = F.filter(
            query, lambda value: kth_hash.isNull() | (value <= kth_hash)
        )
        return when(
            (size(query) == 0) | (size(in_range) > 0),
            _share(array_intersect(in_range, reference), in_range),
        )

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash (the KMV estimator)."""
        normalized_kth_hash = get(sketch, self.k - 1) / _HASH_RANGE + 0.5
        return coalesce(
            try_divide(lit(self.k - 1), normalized_kth_hash),
            size(sketch).cast("double"),
        )

    def _sketch_words(self, words: Column) -> Column:
        last_start = greatest(size(words) - self.shingle_words + 1, lit(1))

        def merge_chunk(sketch: Column, chunk_start: Column) -> Column:
            starts = sequence(
                chunk_start, least(chunk_start + self.part_words - 1, last_start)
            )
            hashes = transform(
                starts,
                lambda start: xxhash64(F.slice(words, start, self.shingle_words)),
            )
            return self.merge(sketch, hashes)

        empty_sketch = array().cast("array<bigint>")
        chunk_starts = sequence(lit(1), last_start, lit(self.part_words))
        return when(
            size(words) > 0, aggregate(chunk_starts, empty_sketch, merge_chunk)
        ).otherwise(empty_sketch)


def sketch_to_hex(sketch: Column) -> Column:
    """Format a sketch as a hex string with 16 digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def _share(subset: Column, superset: Column) -> Column:
    return coalesce(try_divide(size(subset), size(superset)), lit(1.0))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. A lambda would otherwise re-evaluate it for each element."""
    return transform(array(value), lambda x: func(x))[0]
