"""Toxicity scoring based on the maximal scoring segments of a text's token log-odds.

A single insult barely changes the mean score of a long document, but it forms a high-scoring segment. Long clean
documents also contain high scores by chance, so each segment is tested against the extreme-value distribution of
Karlin and Altschul (1990): among ``n`` clean tokens, some segment reaches score ``s`` with probability
``1 - exp(-K n exp(-λ s))``. A document's evidence is the total surprisal of its segments, which a logistic
calibration curve maps to a probability. ``K``, ``λ`` and the curve are fitted on out-of-fold lexicon scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from matinee.llm.corpus import doc_id, valid_utf8_text
from matinee.llm.kernels.calibration import CalibrationCurve, fit_platt_scaling
from matinee.llm.kernels.columns import (
    estimate_byte_sizes,
    split_ranges_by_size,
    rebatch_by_bytes,
)
from matinee.llm.kernels.segments import find_maximal_segments
from matinee.llm.lexicon import (
    BATCH_BYTES,
    N_FOLDS,
    Lexicon,
    TokenizedTexts,
    fit_lexicons,
)
from matinee.operators.joins import lookup_join
from matinee.support.scratch import ScratchTable, materialize

TOXICITY_THRESHOLD = 0.7
SIGNIFICANCE_LEVEL = 0.05

# The extreme-value distribution only models the tail of the segment scores, so lower scores are excluded from the fit.
_TAIL_SCORE_THRESHOLD = 2.0
_CLUSTER_SHINGLE_WORDS = 5
_MAX_BROADCAST_LABELS = 1_000_000
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
)


class ExtremeValueDistribution(NamedTuple):
    """Null model of clean text: ``rate`` segments per token, with an exponential ``decay`` above the tail threshold."""

    rate: float
    decay: float

    def surprise(self, scores: np.ndarray, n_tokens: np.ndarray | int) -> np.ndarray:
        """Return the negative log probability that a clean text of this length has a segment scoring at least this high."""
        log_expected = np.log(self.rate * n_tokens) - self.decay * (
            scores - _TAIL_SCORE_THRESHOLD
        )
        clipped = np.maximum(log_expected, -30)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    law: ExtremeValueDistribution
    curve: CalibrationCurve

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` in [0, 1] and significant ``passages`` for every row, regardless of its id.

        Each passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and a ``p_value``. The score depends
        only on the text, which is never truncated. Null and empty texts get the lowest score, and empty input gives
        empty output. Other columns are ignored, regardless of their names.
        """
        return docs.select(doc_id(), self._verdict().alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return docs.where(self._verdict()["score"] < threshold)

    def _verdict(self) -> Column:
        def predict(texts: pa.Array) -> pa.Array:
            ranges = split_ranges_by_size(estimate_byte_sizes(texts), BATCH_BYTES)
            return pa.array(
                [
                    prediction
                    for start, end in ranges
                    for prediction in self._judge(texts[start:end])
                ],
                _PREDICTION_TYPE,
            )

        return arrow_udf(predict, from_arrow_type(_PREDICTION_TYPE))(valid_utf8_text())

    def _judge(self, texts: pa.Array) -> list[tuple[float, list[tuple]]]:
        tokens = TokenizedTexts(texts)
        n_tokens = np.diff(tokens.words.bounds)
        evidence = np.zeros(len(texts))
        passages: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_index, segments in _find_tail_segments(
            self.lexicon.scores(tokens), tokens.words.bounds
        ).items():
            scores = np.array([score for *_, score in segments])
            surprisal = self.law.surprise(scores, n_tokens[text_index])
            spans = tokens.characters(text_index, [segment[:2] for segment in segments])
            candidates = zip(spans, scores.tolist(), np.exp(-surprisal).tolist())
            passages[text_index] = [
                (*span, score, p_value)
                for span, score, p_value in candidates
                if p_value <= SIGNIFICANCE_LEVEL
            ]
            evidence[text_index] = surprisal.sum()
        return list(zip(self.curve(np.log1p(evidence)).tolist(), passages))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_tokens: int | None = None
) -> ToxicityModel:
    """Fit a model on all documents labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``); an id with both is toxic.

    The lexicon keeps every token significantly associated with a class, or the ``max_tokens`` with the strongest
    evidence if that is set. With no labels, every text scores 0.5.
    """
    valid_labels = labels.select(doc_id(), col("toxic").cast("long")).where(
        col("toxic").isin(0, 1)
    )
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    labeled_docs = _join_labels(docs.select(doc_id(), "text"), valid_labels).select(
        valid_utf8_text(), "toxic"
    )
    labeled_table = ScratchTable(
        labeled_docs.mapInArrow(
            _add_cluster_keys, "text string, toxic long, family long"
        ),
        "labelled",
    )
    examples = _assign_weights_and_folds(labeled_table.rows)
    lexicon, out_of_fold_lexicons = fit_lexicons(examples, max_tokens)
    out_of_fold_scores = examples.mapInArrow(
        lambda batches: _score_out_of_fold(batches, out_of_fold_lexicons),
        "toxic long, weight double, n_tokens long, scores array<double>",
    )
    out_of_fold_scores = ScratchTable(out_of_fold_scores, "segments").rows
    labeled_table.drop()
    null_distribution = _fit_null_distribution(
        out_of_fold_scores.where(col("toxic") == 0)
    )
    return ToxicityModel(
        lexicon,
        null_distribution,
        _fit_calibration_curve(out_of_fold_scores, null_distribution),
    )


def _find_tail_segments(
    scores: np.ndarray, bounds: np.ndarray
) -> dict[int, list[tuple[int, int, float]]]:
    """Return the maximal segments whose total score reaches the tail threshold, keyed by text index."""
    text_indices = np.unique(
        np.searchsorted(bounds, np.flatnonzero(scores > 0), side="right") - 1
    )
    candidates = (
        (i, find_maximal_segments(scores[bounds[i] : bounds[i + 1]]))
        for i in text_indices.tolist()
    )
    return {
        i: [segment for segment in segments if segment[2] >= _TAIL_SCORE_THRESHOLD]
        for i, segments in candidates
    }


def _join_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels to texts. Labels are far smaller, so they are worth broadcasting beyond Spark's default threshold."""
    if labels.count() <= _MAX_BROADCAST_LABELS:
        return texts.join(broadcast(labels), "doc_id")
    return lookup_join(texts, labels, "doc_id", "inner")


def _add_cluster_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each text's minimum shingle hash (MinHash), which its duplicates and most near-duplicates share."""
    for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
        words = TokenizedTexts(batch["text"]).words
        prefix_sums = np.cumulative_sum(words.hashes, include_initial=True)
        cluster_keys = np.diff(prefix_sums[words.bounds])
        shingle_starts, shingle_hashes = words.shingles(_CLUSTER_SHINGLE_WORDS)
        np.minimum.at(
            cluster_keys,
            np.searchsorted(words.bounds, shingle_starts, side="right") - 1,
            shingle_hashes,
        )
        yield batch.append_column("family", pa.array(cluster_keys.view(np.int64)))


def _assign_weights_and_folds(labeled_docs: DataFrame) -> DataFrame:
    """Weight each duplicate cluster as one document and keep it in one fold, so its rare words do not appear toxic."""
    key = xxhash64("family", "toxic").alias("key")
    cluster_sizes = materialize(
        labeled_docs.groupBy(key).count().where(col("count") > 1), "families"
    )
    weight = (1 / coalesce("count", lit(1))).alias("weight")
    fold = pmod("family", lit(N_FOLDS)).alias("fold")
    return lookup_join(labeled_docs.select("*", key), cluster_sizes, "key").select(
        "text", "toxic", fold, weight
    )


def _score_out_of_fold(
    batches: Iterable[pa.RecordBatch], out_of_fold_lexicons: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
        for fold in batch["fold"].unique().to_pylist():
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            tokens = TokenizedTexts(fold_batch["text"])
            segments_by_text = _find_tail_segments(
                out_of_fold_lexicons[fold].scores(tokens), tokens.words.bounds
            )
            scores = [
                [score for *_, score in segments_by_text.get(i, [])]
                for i in range(len(fold_batch))
            ]
            rows = fold_batch.select(["toxic", "weight"]).append_column(
                "n_tokens", pa.array(np.diff(tokens.words.bounds))
            )
            yield rows.append_column("scores", pa.array(scores, pa.list_(pa.float64())))


def _fit_null_distribution(clean_scores: DataFrame) -> ExtremeValueDistribution:
    """Fit by maximum likelihood on all clean segments, plus a pseudo-observation with the decay of true log-odds (1)."""
    excess = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + score - _TAIL_SCORE_THRESHOLD
    )
    sums = clean_scores.agg(
        *(
            F.sum(col("weight") * value)
            for value in (size("scores"), col("n_tokens"), excess)
        )
    )
    n_segments, n_tokens, total_excess = (1 + (value or 0) for value in sums.first())
    return ExtremeValueDistribution(n_segments / n_tokens, n_segments / total_excess)


def _fit_calibration_curve(
    out_of_fold_scores: DataFrame, null_distribution: ExtremeValueDistribution
) -> CalibrationCurve:
    """Fit Platt scaling on a log-evidence histogram, so at most a few thousand rows are collected to the driver."""

    def compute_log_evidence(scores: pa.Array, n_tokens: pa.Array) -> pa.Array:
        text_indices = pc.list_parent_indices(scores).to_numpy()
        surprisal = null_distribution.surprise(
            scores.flatten().to_numpy(), n_tokens.to_numpy()[text_indices]
        )
        return pa.array(
            np.log1p(np.bincount(text_indices, surprisal, len(scores))).round(2)
        )

    log_evidence = arrow_udf(compute_log_evidence, "double")(
        "scores", "n_tokens"
    ).alias("level")
    histogram = sorted(
        out_of_fold_scores.select(log_evidence, "toxic", "weight")
        .groupBy("level", "toxic")
        .sum("weight")
        .collect()
    )
    return fit_platt_scaling(*np.array(histogram, float).reshape(-1, 3).T)
