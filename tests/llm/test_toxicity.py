"""Tests for segment search against brute force, and for the model on held-out documents. The toxic words are made up."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from matinee.llm.kernels.segments import find_maximal_segments
from matinee.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ExtremeValueDistribution,
    fit_toxicity_model,
)
from tests.helpers import assert_rows, create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    hypothesis_settings,
    random_words,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["grobnik", "grobnar", "fläxel", "snurd"]


def max_scoring_segments(scores, start, end):
    """Find the highest-scoring positive segment (the shortest on a tie), then recurse on both sides of it."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    score, _, a, b = max(candidates, default=(0, 0, 0, 0))
    return (
        [
            *max_scoring_segments(scores, start, a),
            (a, b, score),
            *max_scoring_segments(scores, b, end),
        ]
        if score > 0
        else []
    )


def generate_text(rng, is_toxic):
    words = random_words(rng, rng.randint(10, 300))
    for _ in range(rng.randint(2, 5) * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(6)
    rows = [(doc_id, generate_text(rng, doc_id % 6 == 0)) for doc_id in range(600)]
    rows += [
        (600 + 6 * i, "harmless but widely copied snurd grobnik") for i in range(100)
    ]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows] + [
        (1, None),
        (None, 1),
        (2, 0),
        (-1, 0),
    ]
    return fit_toxicity_model(
        documents(spark, [*rows, (-1, None), (None, "nameless")]),
        create_df(spark, LABELS_SCHEMA, labels),
    )


@hypothesis_settings
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, float)) == max_scoring_segments(
        scores, 0, len(scores)
    )


def test_surprisal_increases_with_score_and_decreases_with_length():
    distribution = ExtremeValueDistribution(rate=0.01, decay=1.0)
    scores = np.array([2.0, 5.0, 50.0, 5000.0])
    short = distribution.surprise(scores, 10)
    long = distribution.surprise(scores, 10**9)
    assert short[0] == pytest.approx(-np.log(1 - np.exp(-0.1)))
    assert (np.diff(short) > 0).all() and (long < short).all() and (long >= 0).all()


def test_classifies_held_out_documents(spark, model):
    rng = Random(7)
    scored_df = model.score(
        documents(
            spark, [(doc_id, generate_text(rng, doc_id % 2)) for doc_id in range(200)]
        )
    )
    assert (
        sum(
            (row.score >= TOXICITY_THRESHOLD) == row.doc_id % 2
            for row in scored_df.collect()
        )
        >= 198
    )


def test_finds_all_toxic_passages_in_long_document(spark, model):
    filler = "é " + " ".join(random_words(Random(8), 100_000))
    passages = ["SNURD”, grobnik", "Fläxel grobnixes snurd"]
    text = f"{filler} “{passages[0]}! {filler} {passages[1]}"
    row = model.score(documents(spark, [(1, text)])).first()
    assert row.score >= TOXICITY_THRESHOLD
    assert [text[passage.start : passage.end] for passage in row.passages] == passages


def test_drop_toxic_preserves_clean_edge_case_rows_and_columns(spark, model):
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "a"),
        (None, "harmless but widely copied"),
    ]
    docs = documents(spark, [*clean, (None, "snurd grobnik"), (3, "grobnar snurd")])
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean)
    assert model.score(documents(spark, [])).isEmpty()


def test_consecutive_mildly_toxic_words_form_toxic_passage(spark):
    rng = Random(9)
    mild_words = [f"m{i}ugh" for i in range(12)]

    def generate_mild_text(is_toxic):
        words = random_words(rng, 300, vocabulary=400)
        if is_toxic:
            words[100:112] = rng.sample(mild_words, 12)
        else:
            words[::75] = rng.sample(mild_words, 4)
            words[50] = "kindly"
        return " ".join(words)

    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(600)]
    docs = documents(
        spark, [(doc_id, generate_mild_text(is_toxic)) for doc_id, is_toxic in labels]
    )
    model = fit_toxicity_model(docs, create_df(spark, LABELS_SCHEMA, labels))
    clean, toxic = sorted(
        model.score(
            documents(spark, enumerate(map(generate_mild_text, (0, 1))))
        ).collect()
    )
    assert clean.score < TOXICITY_THRESHOLD <= toxic.score and len(toxic.passages) == 1
    assert model.lexicon.log_odds.min() < 0 < model.lexicon.log_odds.max() < 2


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_toxicity_model(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert_rows(
        model.score(documents(spark, [(1, "snurd"), (2, None)])),
        [(1, 0.5, []), (2, 0.5, [])],
    )
