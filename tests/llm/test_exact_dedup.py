"""Test Grace hash deduplication against a dictionary-based reference implementation."""

from collections import defaultdict
from hashlib import sha256

import pytest

from matinee.llm import exact_dedup
from matinee.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_first_occurrences,
)
from tests.helpers import assert_rows, simulate_executor_loss
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, split_words

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, "ab c"),
    (21, "a  b\tc"),
    (22, "a b\n\nc"),
    (23, "ab c"),
    (24, "twice"),
    (24, "twice"),
    (24, "other"),
    (None, "twice"),
    (None, "nameless"),
    (None, None),
    (30, "long " * 300_000),
    (-(2**63), "long" * 300_000),
    *((100 + i, f"text {i % 50}" if i % 3 else "hot") for i in range(300)),
]


def expected_dedup_results(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    for content, members in groups.items():
        members.sort(key=lambda member: member[:3])
        for rank, (*_, doc_id) in enumerate(members):
            yield doc_id, members[0][-1], len(members), rank == 0, sha256(
                content.encode()
            ).hexdigest()


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_maps_every_row_to_its_canonical_document(spark, rows):
    assert_rows(
        find_exact_duplicates(documents(spark, rows)), expected_dedup_results(rows)
    )


def test_recursively_repartitions_oversized_buckets(spark, monkeypatch):
    original_settle_bucket = exact_dedup._settle_bucket
    original_settle = exact_dedup._settle
    levels = []

    def settle_bucket_with_size_check(records):
        assert len(records) <= 1000 // 128
        return original_settle_bucket(records)

    def settle_after_executor_loss(records, bucket_bytes, level=0):
        levels.append(level)
        simulate_executor_loss(spark)
        return original_settle(records, bucket_bytes, level)

    monkeypatch.setattr(exact_dedup, "_settle_bucket", settle_bucket_with_size_check)
    monkeypatch.setattr(exact_dedup, "_settle", settle_after_executor_loss)
    rows = [row for row in ROWS if len(row[1] or "") < 1000] + [(40, "x" * 2000)] * 5
    assert_rows(
        find_exact_duplicates(documents(spark, rows), bucket_bytes=1000),
        expected_dedup_results(rows),
    )
    assert max(levels) >= 1


def test_hash_collisions_do_not_merge_distinct_values():
    class CollidingBytes(bytes):
        def __hash__(self):
            return 7

    assert find_first_occurrences(
        [CollidingBytes(word) for word in (b"a", b"b", b"a", b"", b"b")]
    ).tolist() == [0, 1, 0, 3, 1]


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs = documents(
        spark,
        [(1, "a b"), (2, "ab"), (3, "c"), (3, "c"), (None, "d"), (4, None), (5, "")],
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(1, "a b"), (3, "c"), (None, "d"), (4, None)],
    )
