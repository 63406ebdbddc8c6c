"""Tests for prefix-doubling deduplication against a brute-force reference that stores every substring seen."""

import re
from random import Random

import pytest

from matinee.llm import prefix_doubling
from matinee.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import assert_rows, simulate_executor_loss
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
)


def remove_repeated_substrings(rows, length):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def test_removes_later_occurrences_at_exact_byte_offsets(spark, monkeypatch):
    rng = Random(9)
    splitters = prefix_doubling._splitters
    base = random_words(rng, 300)
    passage = " ".join(random_words(rng, 40))
    boundary = "".join(random_words(rng, 40))
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(apply_random_edits(rng, base, n_edits)) for n_edits in range(12)),
        *(
            f"{' '.join(random_words(rng, 30))} é{passage}{rng.choice('éè')}"
            for _ in range(40)
        ),
        *[passage] * 90,
        *(
            boundary[:99],
            boundary[:99],
            f"<{boundary[:99]}>",
            f"({boundary[20:120]})",
            f"[{boundary[20:120]}]",
            boundary[:60],
            boundary[60:],
        ),
        *("z" * 100, "y" * 101, "abc" * 5000, " ".join(random_words(rng, 8000) * 2)),
    ]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    monkeypatch.setattr(
        prefix_doubling,
        "_splitters",
        lambda *args: simulate_executor_loss(spark) or splitters(*args),
    )
    assert_rows(
        remove_repeated_bytes(documents(spark, rows), shard_bytes=16_000),
        remove_repeated_substrings(rows, 100),
    )


@pytest.mark.parametrize("length", [8, 21])
def test_suffix_sort_resolves_repeats_in_binary_alphabet_texts(spark, length):
    rng = Random(length)
    rows = [
        (doc_id, "".join(rng.choices("a\0", k=rng.randrange(2 * length**2))))
        for doc_id in range(40)
    ]
    assert_rows(
        remove_repeated_bytes(documents(spark, rows), length, shard_bytes=2000),
        remove_repeated_substrings(rows, length),
    )


def test_collapses_duplicate_ids_and_leaves_null_id_rows_unchanged(spark):
    rows = [
        (1, "0123456789"),
        (1, "0123456789"),
        (2, "0123456789"),
        (2, "0"),
        (None, "0123456789"),
        (None, None),
    ]
    cleaned_df = remove_repeated_bytes(documents(spark, rows), min_bytes=10).select(
        "doc_id", "kept"
    )
    assert_rows(
        cleaned_df, [(1, b"0123456789"), (2, b""), (None, b"0123456789"), (None, b"")]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no bytes"])
def test_handles_empty_input(spark, rows):
    assert_rows(
        remove_repeated_bytes(documents(spark, rows), min_bytes=20),
        remove_repeated_substrings(rows, 20),
    )
