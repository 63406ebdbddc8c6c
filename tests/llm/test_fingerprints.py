"""Test bottom-k sketch estimates against exact metrics computed from the shingle sets."""

from random import Random

import pytest
from pyspark.sql.functions import col

from matinee.llm.fingerprints import ShingleSketcher
from tests.helpers import assert_rows, create_df, physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    build_shingles,
    split_words,
)


def compute_sketch_estimates(spark, sketcher, pairs):
    sketches = create_df(spark, "a STRING, b STRING", pairs).select(
        *(sketcher.sketch(col(c)).alias(c) for c in "ab")
    )
    a, b = col("a"), col("b")
    return collect_rows(
        sketches.select(
            sketcher.resemblance(a, b),
            sketcher.containment(a, b),
            sketcher.distinct_count(a),
        )
    )


def compute_exact_metrics(first, second):
    a, b = (build_shingles(split_words(text), 5) for text in (first, second))
    return (
        len(a & b) / len(a | b) if a | b else 1.0,
        len(a & b) / len(a) if a else 1.0,
        float(len(a)),
    )


def test_estimates_are_exact_for_small_sets(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d e f g", "a  b c d e f\nh", "a b c d e " * 9]
    pairs = [(first, second) for first in texts for second in texts]
    assert compute_sketch_estimates(spark, ShingleSketcher(), pairs) == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_estimates_are_within_sampling_error_for_large_sets(spark):
    rng = Random(4)
    originals = [random_words(rng, n_words) for n_words in (2000, 3000, 5000, 200_000)]
    pairs = [
        (
            " ".join(words),
            " ".join(apply_random_edits(rng, words[len(words) // 4 :], 60)),
        )
        for words in originals
    ]
    for (*similarities, distinct_count), pair in zip(
        compute_sketch_estimates(spark, ShingleSketcher(k=512), pairs), pairs
    ):
        assert similarities == pytest.approx(compute_exact_metrics(*pair)[:2], abs=0.07)
        assert distinct_count == pytest.approx(
            compute_exact_metrics(*pair)[2], rel=0.14
        )


def test_merged_partial_sketches_match_full_document_sketch(spark):
    words = random_words(Random(5), 900)
    sketcher = ShingleSketcher(k=16)
    parts = [
        (doc_id, " ".join(words[start : start + 104]))
        for doc_id in (1, None)
        for start in range(0, 900, 100)
    ]
    merged = sketcher.merge_groups(
        sketcher.fingerprints(documents(spark, [*parts, (2, None)])), "doc_id"
    )
    full_docs = documents(
        spark, [(1, " ".join(words)), (None, "\n".join(words)), (2, "")]
    )
    for part_words in (7, 10**6):
        sketches = ShingleSketcher(k=16, part_words=part_words).fingerprints(full_docs)
        assert_rows(sketches.select("doc_id", "sketch"), collect_rows(merged))


def test_fingerprints_every_row_without_python_udf_or_shuffle(spark):
    fingerprints = ShingleSketcher().fingerprints(
        documents(spark, [(1, "a b"), (1, "a b"), (None, "a c"), (2, None)])
    )
    assert not any(
        operator in physical_plan(fingerprints)
        for operator in ("Python", "Arrow", "Exchange")
    )
    original, duplicate, different, empty = (
        row.fingerprint for row in fingerprints.collect()
    )
    assert original == duplicate != different and (len(original), empty) == (16, "")
    assert ShingleSketcher().fingerprints(documents(spark, [])).isEmpty()
