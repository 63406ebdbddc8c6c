"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, source mixing and tokenization.

Each stage consumes the full output of the previous one. All stages except the last preserve the input columns,
regardless of their names. Null text is treated as empty, text length is unbounded, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.llm import queries
from matinee.llm.exact_dedup import drop_exact_duplicates
from matinee.llm.jaccard_join import drop_near_duplicates
from matinee.support.scratch import ScratchTable


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on ``labels`` in ``sf_dir``. Rows are classified by text only."""
    return queries.train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Keep the longest text, then the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, breaking ties by greatest text. Rows with a null id are kept.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target. Each row appears zero, one or two times with its original id."""
    return queries.build_source_mixer(docs).mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, regardless of its id, and return the token ids with digests of them and of the decoded text."""
    return queries.compute_round_trip_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_round_trip", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each stage's output is kept as Parquet until the next is written."""
    docs = queries.documents(spark, sf_dir)
    previous_table = None
    for name, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.drop()
        docs = stage_table.rows
        previous_table = stage_table
    return docs
