"""Tests for the prefix filter guarantee and for the Jaccard join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from matinee.llm import jaccard_join
from matinee.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from matinee.llm.signatures import compute_prefix_signatures
from tests.helpers import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    hypothesis_settings,
    random_words,
    build_shingles,
)


def brute_force_jaccard_join(rows, width, threshold):
    """Return each document's connected component and the similar pairs, using the lowest ID per distinct shingle set."""
    shingles = {
        doc_id: frozenset(build_shingles((text or "").encode().lower().split(), width))
        for doc_id, text in rows
    }
    labels, min_ids, pairs = (
        {doc_id: doc_id for doc_id in shingles},
        {shingles[key]: key for key in sorted(shingles)[::-1]},
        [],
    )
    for a, b in combinations(sorted(shingles), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and (
                similarity := Fraction(
                    overlap, len(shingles[a]) + len(shingles[b]) - overlap
                )
            )
            >= threshold
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
            if (a, b) == (min_ids[shingles[a]], min_ids[shingles[b]]):
                pairs.append((a, b, float(similarity)))
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles
    ], pairs


@hypothesis_settings
@given(
    st.integers(0, 2**32),
    st.integers(1, 300),
    st.sampled_from(["0.3", "0.5", "0.8", "0.9", "1"]),
    st.booleans(),
)
def test_sets_at_threshold_share_a_signature(
    seed, overlap, threshold, unshared_tokens_first
):
    rng = np.random.default_rng(seed)
    threshold = Fraction(threshold)
    n_unshared = int(overlap / threshold) - overlap
    tokens = rng.integers(0, 2**64, n_unshared + overlap, np.uint64)
    frequencies = rng.integers(2, 30, n_unshared + overlap)
    frequencies = np.sort(frequencies) if unshared_tokens_first else frequencies
    frequency_bounds = tuple(np.sort(rng.integers(0, 12, 2)))
    sides = []
    for unshared in np.split(np.arange(n_unshared), [rng.integers(n_unshared + 1)]):
        indices = np.append(unshared, np.arange(n_unshared, n_unshared + overlap))
        indices = indices[np.argsort(tokens[indices])]
        sides.append(
            (
                len(indices),
                *compute_prefix_signatures(
                    tokens[indices], frequencies[indices], threshold, frequency_bounds
                ),
            )
        )
    (left_size, left_signatures, left_max_sizes), (
        right_size,
        right_signatures,
        right_max_sizes,
    ) = sides
    assert set(left_signatures[left_max_sizes >= right_size]) & set(
        right_signatures[right_max_sizes >= left_size]
    )


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (1, "0.6")])
def test_components_and_pairs_match_brute_force(spark, width, threshold):
    rng = Random(width)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "A",
        "a b",
        "A\tB",
        "b a",
        "É",
        "é",
        "a a a",
        "a a a a",
    ]
    for n_words in (12, 40, 150, 150, 400, 5000):
        base = edited = random_words(rng, n_words)
        for _ in range(3 if n_words > 1000 else 14):
            edited = apply_random_edits(rng, edited, 1 + n_words // 90)
            texts += [
                " ".join(
                    apply_random_edits(rng, base, rng.randint(0, 1 + n_words // 30))
                ),
                " ".join(edited),
            ]
    texts += [
        " ".join(random_words(rng, rng.randint(1, 14), vocabulary=24))
        for _ in range(120)
    ]
    texts += [" ".join(map(str, range(n_words))) for n_words in (19, 20, 22, 25)] + [
        texts[20]
    ] * 100
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    join = JaccardJoin(
        documents(spark, rows),
        width,
        float(threshold),
        frequent=(2, 9),
        shard_bytes=9000,
    )
    expected_components, expected_pairs = brute_force_jaccard_join(
        rows, width, Fraction(threshold)
    )
    assert_rows(join.components(), expected_components)
    assert_rows(join.pairs(), expected_pairs)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch, no_broadcasts
):
    base = " ".join(random_words(Random(1), 200))
    materialize = jaccard_join.materialize
    candidate_counts = []

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        candidate_counts.append(materialized_df.count() if label == "candidates" else 0)
        return materialized_df

    monkeypatch.setattr(jaccard_join, "materialize", materialize_spy)
    join = JaccardJoin(
        documents(spark, [(doc_id, f"{base} {doc_id}") for doc_id in range(2000)])
    )
    assert_rows(join.components(), [(doc_id, 197, 0) for doc_id in range(2000)])
    assert sum(candidate_counts) < 2 * 2000


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (3, "c"),
        (3, None),
        (None, "a b"),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows)
    expected = [(1, 1, 1), (2, 1, 1), (3, 1, 3), (None, 1, None), (4, 0, 4), (5, 0, 5)]
    assert_rows(JaccardJoin(docs).components(), expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "A b"), (3, "c"), (None, "a b"), (4, None), (5, "")],
    )


def test_empty_input_returns_no_components(spark):
    assert_rows(JaccardJoin(documents(spark, [])).components(), [])
