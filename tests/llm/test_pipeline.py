"""End-to-end tests for the corpus pipeline stages. The toxic words are made up."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.helpers import create_df
from tests.llm.corpora import documents, random_words

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def write_tables(spark, data_dir, rows, labels):
    documents(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(11)
    clean = [
        (doc_id, " ".join(random_words(rng, 100)), "ab"[doc_id % 2])
        for doc_id in range(200)
    ]
    toxic = [
        (doc_id, f"snurd {' '.join(random_words(rng, 60))} grobnik", "a")
        for doc_id in range(200, 260)
    ]
    duplicates = [
        clean[0],
        (300, clean[1][1].replace(" ", "", 1), "a"),
        (311, "", None),
    ]
    near_duplicates = [(301, f"{clean[2][1]} more", "b")]
    edge_cases = [
        (310, None, None),
        (None, "nameless words", "a"),
        (312, " ".join(random_words(rng, 50_000)), None),
    ]
    labels = [(row[0], int(row in toxic)) for row in clean + toxic]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean + toxic + duplicates + near_duplicates + edge_cases,
        labels,
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        result = spark.read.parquet(f"{data_dir}/{name}")
        assert result.columns == docs.columns or name == corpus_pipeline.STAGES[-1][0]
        docs = result
        results.append(result.collect())

    non_toxic, exact_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in results
    )
    assert non_toxic == Counter(
        row[0] for row in clean + duplicates + near_duplicates + edge_cases
    )
    assert exact_deduped == Counter(
        row[0] for row in clean + near_duplicates + edge_cases
    )
    assert near_deduped == Counter(row[0] for row in clean + edge_cases)
    assert (
        set(mixed.values()) == {1, 2}
        and mixed.keys() <= near_deduped.keys()
        and encoded == mixed
    )
    words_before, words_after = (
        sum(len((row.text or "").split()) for row in rows if row.source)
        for rows in results[2:4]
    )
    assert words_after == pytest.approx(2 * words_before)


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert encoded_df.isEmpty() and "ids" in encoded_df.columns
