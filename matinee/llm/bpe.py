"""Byte-pair encoding and decoding of whole texts, with the same results as the ``tokenizers`` library.

Each task reads its partition in batches of a few megabytes, deduplicates the words in a batch, and applies the merges
to all of them at once using a single index of pair occurrences. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from matinee.llm.corpus import doc_id, valid_utf8_text
from matinee.llm.kernels.arrays import lengths_to_bounds, concat_ranges
from matinee.llm.kernels.columns import (
    split_ranges_by_size,
    to_list_array,
    pack,
    rebatch_by_bytes,
    unpack,
)
from matinee.llm.kernels.pair_index import PairIndex
from matinee.llm.vocabulary import Vocabulary, find_chunk_bounds

INDEX_BYTES = 8 << 20

_OUTPUT_BATCH_ITEMS = 1 << 18
_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text binary"


def encode(
    docs: DataFrame, vocabulary: Vocabulary, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Tokenize each input row, regardless of its id, and return ``doc_id`` and the token ``ids`` of its full text.

    No special tokens are added, but those that appear literally in a text map to their ids. Null and empty texts have
    no tokens, and empty input gives empty output. Each pair index covers about ``index_bytes`` of text; longer texts
    are not split. Among equal pairs, the leftmost is merged first. Other columns are ignored, regardless of name.
    """
    texts = docs.select(doc_id(), valid_utf8_text())
    return texts.mapInArrow(
        lambda batches: _encode_batches(batches, vocabulary, index_bytes),
        _ENCODED_SCHEMA,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for each row of ``encoded``.

    If the vocabulary has no decoder, tokens are joined with spaces. Null and unknown ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    rows = encoded.select(doc_id(), col("ids").cast("array<int>"))
    return _cast_text_to_string(
        rows.mapInArrow(
            lambda batches: _decode_batches(batches, vocabulary), _DECODED_SCHEMA
        )
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Run ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    texts = docs.select(doc_id(), valid_utf8_text())
    decoded = texts.mapInArrow(
        lambda batches: _decode_batches(
            _encode_batches(batches, vocabulary, index_bytes), vocabulary
        ),
        _DECODED_SCHEMA,
    )
    return _cast_text_to_string(decoded)


def _cast_text_to_string(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _encode_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, index_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", index_bytes):
        yield from _encode_batch(batch, vocabulary)
        pa.default_memory_pool().release_unused()


def _decode_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        for start, end in split_ranges_by_size(lengths, _OUTPUT_BATCH_ITEMS):
            ids = batch["ids"][start:end].flatten().fill_null(-1).to_numpy()
            tokens = vocabulary.spellings.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
            )
            bounds = lengths_to_bounds(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[lengths_to_bounds(lengths[start:end])]
            texts = pc.binary_join(
                to_list_array(tokens.drop_null(), bounds), vocabulary.separator
            )
            yield batch[start:end].append_column("text", texts)


def _encode_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    chunks, text_bounds = _deduplicate_chunks(batch["text"])
    tokens, word_bounds, chunk_word_bounds = vocabulary.spell_out(
        chunks.dictionary.cast(pa.string())
    )
    tokens, word_bounds = PairIndex(vocabulary.merges, tokens, word_bounds).merge_all()
    (token_starts, token_ends), chunk_ids = (
        word_bounds[chunk_word_bounds],
        chunks.indices.to_numpy(),
    )
    n_tokens = token_ends - token_starts
    for start, end in split_ranges_by_size(np.diff(text_bounds), _OUTPUT_BATCH_ITEMS):
        batch_chunk_ids = chunk_ids[text_bounds[start] : text_bounds[end]]
        bounds = lengths_to_bounds(n_tokens[batch_chunk_ids])[
            text_bounds[start : end + 1] - text_bounds[start]
        ]
        ids = to_list_array(
            tokens[
                concat_ranges(token_starts[batch_chunk_ids], n_tokens[batch_chunk_ids])
            ],
            bounds,
        )
        yield pa.record_batch({"doc_id": batch["doc_id"][start:end], "ids": ids})


def _deduplicate_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, bounds = unpack(texts)
    chunk_bounds = find_chunk_bounds(data, bounds)
    return pack(data, chunk_bounds).dictionary_encode(), np.searchsorted(
        chunk_bounds, bounds
    )
