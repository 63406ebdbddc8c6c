"""Tests for the corpus queries on the sample tables, using SQL, a library, brute force or held-out labels as reference."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pytest
from tokenizers import Tokenizer

from matinee.llm import queries, sql
from tests.helpers import assert_rows
from tests.llm.test_suffix_dedup import remove_repeated_substrings
from tests.llm.test_token_counts import exact_token_counts


@pytest.fixture(scope="module")
def duck(sample_dir):
    connection = duckdb.connect()
    for table in ("documents", "labels"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    return connection


@pytest.fixture(scope="module")
def texts(duck):
    return dict(
        duck.sql(
            "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
        ).fetchall()
    )


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query",
    [queries.exact_dedup, queries.jaccard_join],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql(spark, sample_dir, duck, query):
    result = query(spark, sample_dir)
    expected = duck.sql(sql.statement(query.__name__))
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(
        queries.tokenizer_path(queries.ENCODING_TOKENIZER_FILE)
    )
    encoded = zip(
        texts,
        (
            enc.ids
            for enc in tokenizer.encode_batch_fast(
                list(texts.values()), add_special_tokens=False
            )
        ),
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded
    ]
    assert_rows(queries.bpe_round_trip(spark, sample_dir), expected)


def test_source_mix_meets_targets_within_tolerance(spark, sample_dir, duck):
    sources = dict(duck.sql("SELECT doc_id, source FROM documents").fetchall())
    sampled_sizes = Counter()
    targets = {}
    plan = queries.source_mix(spark, sample_dir).collect()
    for row in plan:
        sampled_sizes[sources[row.doc_id]] += row.taken
        targets[sources[row.doc_id]] = row.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.02)


def test_toxicity_predicts_held_out_labels(spark, sample_dir, duck):
    labels = dict(duck.sql("SELECT doc_id, toxic FROM labels").fetchall())
    scored_df = queries.toxicity(spark, sample_dir)
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    # The sample labels are noisy: about one in five documents labeled toxic has no toxic content.
    assert (
        confusion[1, 1] >= 0.75 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )


def test_token_counts_match_sentencepiece(spark, sample_dir, texts):
    expected = [(*row, row[-1] > 4096) for row in exact_token_counts(texts.items())]
    assert_rows(queries.token_counts(spark, sample_dir), expected)


def test_suffix_dedup_matches_brute_force(spark, sample_dir, texts):
    cleaned = remove_repeated_substrings(texts.items(), 100)
    expected = [
        (doc_id, n, n - len(data), len(spans), sha256(data).hexdigest())
        for doc_id, n, spans, data in cleaned
    ]
    assert_rows(queries.suffix_dedup(spark, sample_dir), expected)
