"""Token log-odds between toxic and clean documents, with Dirichlet priors (Monroe, Colaresi and Quinn, 2008)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, greatest, log, when

from matinee.llm.kernels.arrays import (
    mark_run_starts,
    dense_ranks,
    mix,
    bounds_to_row_indices,
)
from matinee.llm.kernels.columns import rebatch_by_bytes, unpack
from matinee.llm.kernels.words import find_words, hash_spans
from matinee.support.scratch import ScratchTable

N_FOLDS = 4
BATCH_BYTES = 4 << 20

_STEM_BYTES = 4
_PRIOR_DOCS = 1.0
_MIN_LOG_LIKELIHOOD_RATIO = 7.0
_DEFAULT_LOG_ODDS = -0.05
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(N_FOLDS) for label in ("clean", "toxic")
]


class TokenizedTexts:
    """A batch of texts split into lowercase alphanumeric tokens, each with a word hash and a stem hash."""

    def __init__(self, texts: pa.Array):
        self._data, self._bounds = unpack(pc.utf8_lower(texts))
        self.words = find_words(self._data, self._bounds, _is_token_byte(self._data))
        stem_lengths = np.minimum(self.words.ends - self.words.starts, _STEM_BYTES)
        self.stems = mix(hash_spans(self._data, self.words.starts, stem_lengths))

    def characters(
        self, text_index: int, token_spans: list[tuple[int, int]]
    ) -> list[list[int]]:
        """Convert token spans within one text to code point spans."""
        first_token = self.words.bounds[text_index]
        byte_offset = self._bounds[text_index]
        byte_spans = [
            (
                self.words.starts[first_token + start],
                self.words.ends[first_token + end - 1],
            )
            for start, end in token_spans
        ]
        leading_bytes = byte_offset + np.flatnonzero(
            self._data[byte_offset : self._bounds[text_index + 1]] >> 6 != 2
        )
        return np.searchsorted(leading_bytes, byte_spans).tolist()


class Lexicon(NamedTuple):
    """Hashes and log-odds of the words and stems significantly associated with toxic or clean documents."""

    keys: np.ndarray
    log_odds: np.ndarray

    def scores(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return the log-odds of each word, falling back to those of its stem.

        Out-of-vocabulary words get a small negative score so that toxic passages do not extend indefinitely.
        """
        vocabulary = pa.array(self.keys)
        indices = pc.coalesce(
            *(
                pc.index_in(pa.array(keys), vocabulary)
                for keys in (tokens.words.hashes, tokens.stems)
            )
        )
        return np.append(self.log_odds, _DEFAULT_LOG_ODDS)[
            indices.fill_null(len(vocabulary)).to_numpy()
        ]


def fit_lexicons(
    examples: DataFrame, max_tokens: int | None
) -> tuple[Lexicon, list[Lexicon]]:
    """Fit one lexicon on all ``examples`` (``text``, ``toxic``, ``fold``, ``weight``) and one per held-out fold.

    Examples are not sampled. Each token is counted once per document, and ``max_tokens``, if set, caps the
    vocabulary size.
    """
    schema = ", ".join(["key long", *(f"{name} float" for name in _COUNT_COLUMNS)])
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    token_counts = ScratchTable(
        examples.mapInArrow(_count_tokens, schema).groupBy("key").agg(*sum_exprs),
        "token-counts",
    )
    totals = token_counts.rows.agg(*sum_exprs).fillna(0.0).first()
    fold_sets = [
        [fold for fold in range(N_FOLDS) if fold != held_out]
        for held_out in (None, *range(N_FOLDS))
    ]
    log_odds, log_likelihood_ratios = zip(
        *(_estimate_log_odds(folds, totals.asDict()) for folds in fold_sets)
    )
    scored_tokens = token_counts.rows.select(
        "key",
        array(*log_odds).alias("log_odds"),
        greatest(*log_likelihood_ratios).alias("evidence"),
    )
    significant_tokens = scored_tokens.filter(
        col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO
    )
    vocabulary = (
        significant_tokens
        if max_tokens is None
        else significant_tokens.sort(desc("evidence"), "key").limit(max_tokens)
    ).toArrow()
    token_counts.drop()
    keys = vocabulary["key"].to_numpy().view(np.uint64)
    columns = (
        pc.list_flatten(vocabulary["log_odds"])
        .to_numpy()
        .reshape(len(keys), len(fold_sets))
        .T
    )
    full_lexicon, *out_of_fold_lexicons = (
        Lexicon(keys[column != 0], column[column != 0]) for column in columns
    )
    return full_lexicon, out_of_fold_lexicons


def _estimate_log_odds(
    folds: list[int], totals: dict[str, float]
) -> tuple[Column, Column]:
    """Return columns for a token's log-odds in ``folds`` (0 if not significant) and its log-likelihood ratio.

    Each class has a symmetric Dirichlet prior proportional to its size, so an unseen token has log-odds of 0.
    """
    toxic_count, clean_count = (
        sum(col(f"{label}_{fold}") for fold in folds) for label in ("toxic", "clean")
    )
    toxic_total, clean_total = (
        1 + sum(totals[f"{label}_{fold}"] for fold in folds)
        for label in ("toxic", "clean")
    )
    class_stats = [
        (toxic_count, toxic_total / (toxic_total + clean_total)),
        (clean_count, clean_total / (toxic_total + clean_total)),
    ]
    toxic_log_freq, clean_log_freq = (
        log(count / share + _PRIOR_DOCS) for count, share in class_stats
    )
    log_likelihood_ratio = sum(
        when(n > 0, n * log(n / (share * (toxic_count + clean_count)))).otherwise(0.0)
        for n, share in class_stats
    )
    log_odds = toxic_log_freq - clean_log_freq
    return (
        when(log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO, log_odds).otherwise(
            0.0
        ),
        log_likelihood_ratio,
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
        tokens = TokenizedTexts(batch["text"])
        column_indices = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        weights = batch["weight"].to_numpy()
        for keys in (tokens.words.hashes, tokens.stems):
            ranks, unique_indices = dense_ranks(keys)
            occurrences = np.sort(
                ranks.astype(np.int64) << 32
                | bounds_to_row_indices(tokens.words.bounds)
            )
            token_ids, doc_indices = np.divmod(
                occurrences[mark_run_starts(occurrences)], 1 << 32
            )
            counts = np.bincount(
                column_indices[doc_indices] * len(unique_indices) + token_ids,
                weights[doc_indices],
                len(_COUNT_COLUMNS) * len(unique_indices),
            )
            columns = counts.astype(np.float32).reshape(
                len(_COUNT_COLUMNS), len(unique_indices)
            )
            yield pa.record_batch(
                [keys[unique_indices].view(np.int64), *columns],
                ["key", *_COUNT_COLUMNS],
            )


def _is_token_byte(data: np.ndarray) -> np.ndarray:
    """Flag lowercase ASCII letters, digits and non-ASCII bytes, except symbols in U+0080-00BF, U+2000-207F and U+3000-303F."""
    in_token = (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
    for lead_byte, min_second_byte, max_second_byte, width in (
        (0xC2, 0x80, 0xBF, 2),
        (0xE2, 0x80, 0x81, 3),
        (0xE3, 0x80, 0x80, 3),
    ):
        symbol_starts = np.flatnonzero(data == lead_byte)
        symbol_starts = symbol_starts[
            (data[symbol_starts + 1] >= min_second_byte)
            & (data[symbol_starts + 1] <= max_second_byte)
        ]
        in_token[symbol_starts[:, None] + np.arange(width)] = False
    return in_token
