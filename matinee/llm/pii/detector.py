"""Classify candidate PII spans with boosted trees and redact them from texts.

Candidate generators produce overlapping spans with high recall, and the trees score each span by its format and
context. Scores are calibrated to probabilities on held-out examples, and each PII kind gets the lowest threshold that
meets the target precision. Overlaps between accepted spans are resolved by maximizing the expected number of PII
characters redacted.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.llm.corpus import doc_id, valid_utf8_text
from matinee.llm.kernels.arrays import lengths_to_bounds
from matinee.llm.kernels.boosting import DecisionTree, fit_boosted_trees, predict_scores
from matinee.llm.kernels.calibration import CalibrationCurve, fit_platt_scaling
from matinee.llm.kernels.columns import rebatch_by_bytes
from matinee.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    PREFILTER_PATTERN,
    generate_candidates,
)
from matinee.llm.pii.rules import RULE_KINDS, Span, find_rule_spans

MAX_CANDIDATES = 50_000
TARGET_PRECISION = 0.95
PII_KINDS = (*RULE_KINDS, *CONTEXT_KEYWORDS)

_BATCH_BYTES = 2 << 20
_CALIBRATION_FOLDS = 4
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "confidence": pa.float64(),
    }
)
_DETECTION_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()}
)
_LABELED_CANDIDATE_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "kind": pa.string(),
        "label": pa.int64(),
        "features": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class PiiDetector:
    trees: list[DecisionTree]
    curve: CalibrationCurve
    thresholds: dict[str, float]

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the PII ``spans`` and the ``redacted`` text for each input row, regardless of its id.

        Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``confidence``. Spans are sorted
        by start, then by ``PII_KINDS`` order. Rule-based spans are always kept; the trees add spans of the other kinds.
        Texts are scanned in full regardless of length. Null and empty texts produce no spans and an empty string. Empty
        input produces empty output. Other columns are ignored, regardless of their names.
        """

        def redact_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
                spans = self._find(batch["text"])
                replacements = [
                    _redact_spans(text.as_py(), text_spans) if text_spans else None
                    for text, text_spans in zip(batch["text"], spans)
                ]
                redacted = pc.coalesce(
                    pa.array(replacements, pa.string()), batch["text"]
                )
                yield pa.record_batch(
                    [batch["doc_id"], pa.array(spans, pa.list_(_SPAN_TYPE)), redacted],
                    _DETECTION_SCHEMA,
                )

        return docs.select(doc_id(), valid_utf8_text()).mapInArrow(
            redact_partition, from_arrow_schema(_DETECTION_SCHEMA)
        )

    def _find(self, texts: pa.Array) -> list[list[Span]]:
        spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
        lines = _find_candidate_lines(texts)
        if not lines:
            return spans_by_text
        candidates, features = zip(*(generate_candidates(line) for *_, line in lines))
        probs = iter(
            self.curve(predict_scores(self.trees, np.concatenate(features))).tolist()
        )
        for (text_index, offset, line), line_candidates in zip(lines, candidates):
            scored_spans = [
                span._replace(confidence=next(probs)) for span in line_candidates
            ]
            spans = _merge_with_rule_spans(
                line,
                [
                    span
                    for span in scored_spans
                    if span.confidence >= self.thresholds[span.kind]
                ],
            )
            spans_by_text[text_index] += [
                span._replace(start=offset + span.start, end=offset + span.end)
                for span in spans
            ]
        return spans_by_text


def fit_detector(
    annotated_docs: DataFrame,
    target_precision: float = TARGET_PRECISION,
    max_candidates: int = MAX_CANDIDATES,
) -> PiiDetector:
    """Train a detector on rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``) with all PII annotated.

    The trees are fitted on the driver, using at most ``max_candidates`` candidates from a sample of the rows.
    A kind is never reported if no threshold reaches ``target_precision``, so empty input gives a rules-only detector.
    """
    rows = annotated_docs.select(valid_utf8_text(), "spans").withColumn(
        "draw", xxhash64("text")
    )
    labeled_candidates = rows.mapInArrow(
        _label_candidates, from_arrow_schema(_LABELED_CANDIDATE_SCHEMA)
    )
    sample = (
        labeled_candidates.orderBy(*_LABELED_CANDIDATE_SCHEMA.names)
        .limit(max_candidates)
        .toArrow()
    )
    if not len(sample):
        return PiiDetector(
            [], CalibrationCurve(0.0, 0.0), dict.fromkeys(CONTEXT_KEYWORDS, np.inf)
        )
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
    labels, held_out = (
        sample["label"].to_numpy(),
        sample["draw"].to_numpy() % _CALIBRATION_FOLDS == 0,
    )
    trees = fit_boosted_trees(features[~held_out], labels[~held_out])
    scores, labels = predict_scores(trees, features[held_out]), labels[held_out]
    curve = fit_platt_scaling(scores, labels, np.ones(len(labels)))
    kinds = sample["kind"].to_numpy()[held_out]
    thresholds = {
        kind: _threshold(
            curve(scores[kinds == kind]), labels[kinds == kind], target_precision
        )
        for kind in CONTEXT_KEYWORDS
    }
    return PiiDetector(trees, curve, thresholds)


def select_non_overlapping_spans(spans: list[Span]) -> list[Span]:
    """Select non-overlapping spans that maximize the expected number of PII characters (weighted interval scheduling)."""
    spans = sorted(spans, key=lambda span: span.end)
    ends = [span.end for span in spans]
    best_scores = [0.0]
    for span in spans:
        best_scores.append(
            max(
                best_scores[-1],
                best_scores[bisect_right(ends, span.start)]
                + span.confidence * (span.end - span.start),
            )
        )
    selected, n_remaining = [], len(spans)
    while n_remaining:
        if best_scores[n_remaining] > best_scores[n_remaining - 1]:
            selected.append(spans[n_remaining - 1])
            n_remaining = bisect_right(ends, selected[-1].start)
        else:
            n_remaining -= 1
    return selected


def _find_candidate_lines(texts: pa.Array) -> list[tuple[int, int, str]]:
    """Return ``(text_index, offset, line)`` for each line that passes the prefilter. Spans never cross line breaks."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    line_starts = lengths_to_bounds(pc.utf8_length(lines).to_numpy() + 1)
    matched_indices = np.flatnonzero(
        pc.match_substring_regex(lines, PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    offsets = (
        line_starts[matched_indices]
        - line_starts[np.searchsorted(text_indices, text_indices[matched_indices])]
    )
    return list(
        zip(
            text_indices[matched_indices].tolist(),
            offsets.tolist(),
            lines.take(matched_indices).to_pylist(),
        )
    )


def _label_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        annotations = [
            {(s["kind"], s["start"], s["end"]) for s in spans or []}
            for spans in batch["spans"].to_pylist()
        ]
        text_hashes, rows = batch["draw"].to_pylist(), []
        for text_index, offset, line in _find_candidate_lines(batch["text"]):
            for (kind, start, end, _), features in zip(*generate_candidates(line)):
                label = int(
                    (kind, offset + start, offset + end) in annotations[text_index]
                )
                rows.append(
                    {
                        "draw": text_hashes[text_index],
                        "kind": kind,
                        "label": label,
                        "features": features,
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, _LABELED_CANDIDATE_SCHEMA)


def _threshold(probs: np.ndarray, labels: np.ndarray, target_precision: float) -> float:
    """Return the lowest threshold of at least 0.5 that reaches ``target_precision``, or infinity if none does."""
    for threshold in [0.5, *np.unique(probs[probs > 0.5]).tolist()]:
        accepted_labels = labels[probs >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= target_precision:
            return threshold
    return np.inf


def _merge_with_rule_spans(line: str, accepted_spans: list[Span]) -> list[Span]:
    """Combine the rule-based spans with the best non-overlapping accepted spans that cover additional characters."""
    spans = find_rule_spans(line)
    is_uncovered = np.ones(len(line), bool)
    for span in spans:
        is_uncovered[span.start : span.end] = False
    spans += select_non_overlapping_spans(
        [span for span in accepted_spans if is_uncovered[span.start : span.end].any()]
    )
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans share the first span's placeholder."""
    parts, end = [], 0
    for span in spans:
        if span.start >= end:
            parts += [text[end : span.start], f"[{span.kind.upper()}]"]
        end = max(end, span.end)
    return "".join([*parts, text[end:]])
