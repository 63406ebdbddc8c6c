"""Tests for mixing targets against exact arithmetic, and for balanced, unbiased sampling with the cube method."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from random import Random

import numpy as np
import pytest

from matinee.llm import mixing
from matinee.llm.kernels.cube import (
    MAX_LANDING_UNITS,
    draw,
    fly,
    is_fractional,
    run_landing_phase,
)
from matinee.llm.mixing import SourceMixer, assign_cyclic_weights
from tests.helpers import assert_rows, create_df, collect_rows
from tests.llm.corpora import documents, split_words

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def exact_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while capped_sources := [
        s for s in weights if budget * weights[s] / sum(weights.values()) > 2 * sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


@pytest.mark.parametrize(
    "sizes", [np.arange(40.0) ** 2, np.ones(40), np.append(np.zeros(39), 1e6)]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    probabilities = np.linspace(0, 1, 40)
    rng = np.random.default_rng(0)
    flight_results = np.array([fly(probabilities, sizes, rng) for _ in range(400)])
    assert is_fractional(flight_results).sum(axis=1).max() <= MAX_LANDING_UNITS
    np.testing.assert_allclose(flight_results.sum(axis=1), probabilities.sum())
    np.testing.assert_allclose(flight_results @ sizes, probabilities @ sizes)
    np.testing.assert_allclose(flight_results.mean(axis=0), probabilities, atol=0.1)
    assert not is_fractional(run_landing_phase(flight_results[0], sizes, rng)).any()


def test_sample_is_balanced_when_one_unit_is_a_quarter_of_total_size():
    probabilities = np.full(50, 0.55)
    rng = np.random.default_rng(1)
    for _ in range(20):
        sizes = np.sort(rng.lognormal(5, 0.7, 50))
        sizes[-1] = sizes[:-1].sum() / 3
        assert draw(probabilities, sizes, rng) @ sizes == pytest.approx(
            probabilities @ sizes, rel=0.02
        )


def test_sources_meet_targets_regardless_of_row_order_and_partitioning(spark):
    rng = Random(3)
    sources = ["hot"] * 5 + ["", "B", "a", "é", "😀", "￮", None]
    rows = [
        (n, "word " * int(rng.lognormvariate(3, 1)), rng.choice(sources))
        for n in range(3000)
    ]
    rows += [(3000, None, "hot"), (3001, "", "wordless"), (3002, "word " * 2000, "hot")]
    docs = documents(spark, rows, SCHEMA)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    mixer = SourceMixer(assign_cyclic_weights(docs, [5, 2, 1]), block_docs=64)
    targets = exact_targets(sizes)

    plan = mixer.plan(docs)
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        _, text, source = rows[row.doc_id]
        assert (row.size, row.source_size) == (len(split_words(text)), sizes[source])
        assert row.target == pytest.approx(float(targets[source]))
        assert row.taken == row.copies * row.size <= 2 * row.size
        rows_by_source[source].append(row)
    for source, source_rows in rows_by_source.items():
        # The longest document is larger than the rest of its block combined, so allow an error of half its size.
        word_tolerance, doc_tolerance = (
            (2000 / 2, 64) if source == "hot" else (0.002 * targets[source], 2)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= word_tolerance
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - len(source_rows) * targets[source] / max(sizes[source], 1)
            )
            < doc_tolerance
        )
    assert_rows(
        mixer.plan(documents(spark, rows[::-1], SCHEMA).repartition(5)),
        collect_rows(plan),
        tolerance=1e-12,
    )


def test_rows_with_same_id_and_size_do_not_skew_blocks(spark, monkeypatch):
    materialize, block_sizes = mixing.materialize, []

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        if label == "flight":
            block_sizes.extend(
                size for _, size in materialized_df.groupBy("block").count().collect()
            )
        return materialized_df

    monkeypatch.setattr(mixing, "materialize", materialize_spy)
    rows = (
        [(7, "a b", "x")] * 300
        + [(None, "c d", "x")] * 300
        + [(n, "e f", "x") for n in range(100, 400)]
    )
    docs = documents(spark, rows, SCHEMA)
    weights = create_df(spark, "source STRING, weight INT", [("x", 1)])
    plan = SourceMixer(weights, block_docs=100).plan(docs)
    assert max(block_sizes) <= 100
    assert Counter(row.copies for row in plan.collect()) == {1: 450, 2: 450}


def test_mix_repeats_full_rows_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c " * 200_000, None),
        (2, "unweighted", "y"),
    ]
    docs = documents(spark, rows, SCHEMA)
    weights = create_df(spark, "source STRING, weight INT", [("x", 1), (None, 3)])
    mixed_df = SourceMixer(weights, share=5).mix(docs)
    assert mixed_df.columns == docs.columns
    assert_rows(mixed_df.select("doc_id", "text", "source"), rows[:3] * 2)


def test_empty_input_returns_empty_plan(spark):
    docs = documents(spark, [], SCHEMA)
    assert_rows(SourceMixer(assign_cyclic_weights(docs, [1])).plan(docs), [])
