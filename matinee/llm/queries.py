"""Corpus queries: the operators with their production settings, each taking a SparkSession and a data directory.

The directory contains the ``documents`` table and, for toxicity, ``labels``. Tokenizer vocabularies are read from the
directory given by the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from matinee.llm import bpe
from matinee.llm.exact_dedup import find_exact_duplicates
from matinee.llm.jaccard_join import JaccardJoin
from matinee.llm.mixing import SourceMixer, assign_cyclic_weights
from matinee.llm.pii.detector import fit_detector
from matinee.llm.pii.examples import generate_synthetic_examples
from matinee.llm.pii.rules import RULE_KINDS
from matinee.llm.suffix_dedup import remove_repeated_bytes
from matinee.llm.token_counts import count_tokens
from matinee.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, fit_toxicity_model
from matinee.llm.vocabulary import Vocabulary
from matinee.sources.warehouse import Warehouse

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 4096
ENCODING_TOKENIZER_FILE = "word_bpe_49k.json"
COUNTING_TOKENIZER_FILE = "piece_bpe_32k.model"


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return compute_round_trip_digests(documents(spark, data_dir)).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document for a source mix 1.5 times the size of the corpus."""
    docs = documents(spark, data_dir)
    return build_source_mixer(docs).plan(docs)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its toxic passages, and whether its label was held out of training."""
    docs = documents(spark, data_dir)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = train_toxicity_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "passages"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        documents(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER_FILE)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 100+ bytes and return per-document counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII: counts and a digest of the rule-based matches, plus all detected spans."""
    docs = documents(spark, data_dir)
    redacted = fit_detector(generate_synthetic_examples(docs)).redact(docs)
    counts = [
        size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in RULE_KINDS
    ]
    return redacted.select(
        "doc_id",
        *counts,
        sha2(_format_spans(_filter_spans_by_kind(*RULE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    return JaccardJoin(
        documents(spark, data_dir), shingle_words=3, threshold=0.9
    ).components()


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("documents")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    labels = Warehouse(docs.sparkSession, data_dir).read("labels")
    return fit_toxicity_model(
        docs.filter(~_is_held_out()), labels.filter(~_is_held_out())
    )


def build_source_mixer(docs: DataFrame) -> SourceMixer:
    return SourceMixer(assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def compute_round_trip_digests(docs: DataFrame) -> DataFrame:
    """Return each row's token ``ids``, token count, and the SHA-256 digests of the ids and the decoded text."""
    return bpe.encode_and_decode(
        docs, Vocabulary(tokenizer_path(ENCODING_TOKENIZER_FILE))
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
