"""Exact token counts for a SentencePiece BPE model, with long documents encoded in overlapping chunks.

A token sequence is the BPE encoding of its text if and only if every adjacent pair, encoded in isolation, encodes to
itself: the first merge across a boundary would also happen with only those two tokens present. So if two overlapping
chunks share a token at the same offset, the first chunk's tokens up to that point followed by the second chunk's
tokens from that point are the encoding of the combined text. If an overlap has no shared token, as can happen in a
long run of one letter, the document is re-chunked with larger overlaps until, in the worst case, it is a single chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    col,
    every,
    get,
    lead,
    octet_length,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from matinee.llm.corpus import doc_id, valid_utf8_text
from matinee.operators.joins import lookup_join
from matinee.support.frames import union_all
from matinee.support.scratch import ScratchTable

CHUNK_CHARS = 1 << 14
OVERLAP_CHARS = 64

_OVERLAP_GROWTH_FACTOR = 8
_TOKEN_COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, text string"
_CHUNK_SCHEMA = "digest string, start long, text string"
_TOKEN_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_ENCODED_CHUNK_SCHEMA = pa.schema(
    {
        "digest": pa.string(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "head": _TOKEN_SPANS_TYPE,
        "head_index": pa.list_(pa.int64()),
        "tail": _TOKEN_SPANS_TYPE,
        "tail_index": pa.list_(pa.int64()),
    }
)


def count_tokens(
    docs: DataFrame,
    model_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` (excluding BOS/EOS) for every input row, regardless of its id.

    Null and empty texts have zero bytes and tokens, and empty input gives empty output. Texts longer than
    ``chunk_chars`` are split into chunks that are distributed across the cluster, and duplicates of such texts are
    encoded only once. Other columns are ignored, regardless of their names.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must lie between 1 and chunk_chars")
    encoder = _SerializableEncoder(Path(model_path).read_bytes())
    texts = docs.select(doc_id(), valid_utf8_text()).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    counted = texts.mapInArrow(
        lambda batches: encoder.count_short(batches, chunk_chars), _TOKEN_COUNT_SCHEMA
    )
    doc_counts = ScratchTable(
        counted.withColumn("digest", sha2("text", 256)), "token-counts"
    ).rows
    long_docs = doc_counts.where(col("n_tokens").isNull())
    long_counts = _count_in_chunks(
        long_docs.select("digest", "text"), encoder, chunk_chars, overlap_chars
    )
    columns = ["doc_id", "n_bytes", "n_tokens"]
    long_docs = lookup_join(
        long_docs.select("doc_id", "n_bytes", "digest"), long_counts, "digest"
    )
    return (
        doc_counts.where(col("n_tokens").isNotNull())
        .select(columns)
        .union(long_docs.select(columns))
    )


def _count_in_chunks(
    texts: DataFrame,
    encoder: _SerializableEncoder,
    chunk_chars: int,
    overlap_chars: int,
) -> DataFrame:
    """Return ``n_tokens`` per ``digest``, retrying unaligned texts with larger chunks and overlaps."""
    results = []
    for attempt in count():
        factor = _OVERLAP_GROWTH_FACTOR**attempt
        chunks = _encoded_chunks(
            texts, encoder, chunk_chars * factor, overlap_chars * factor
        )
        results.append(ScratchTable(_merge_chunk_counts(chunks), "spliced").rows)
        unaligned = results[-1].where(~col("aligned"))
        if unaligned.isEmpty():
            break
        texts = lookup_join(texts, unaligned.select("digest"), "digest", "left_semi")
    return union_all(results).where("aligned").drop("aligned")


def _encoded_chunks(
    texts: DataFrame, encoder: _SerializableEncoder, stride: int, overlap: int
) -> DataFrame:
    chunks = texts.mapInArrow(
        lambda batches: _split_into_chunks(batches, stride, overlap), _CHUNK_SCHEMA
    ).distinct()
    return chunks.mapInArrow(
        lambda batches: encoder.encode_chunks(batches, stride, overlap),
        from_arrow_schema(_ENCODED_CHUNK_SCHEMA),
    )


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into chunks that start every ``stride`` characters and overlap by ``overlap`` characters."""
    for batch in batches:
        for digest, scalar in zip(batch["digest"].to_pylist(), batch["text"]):
            text = scalar.as_py()
            starts = range(0, max(1, len(text) - overlap), stride)
            chunks = [
                {
                    "digest": digest,
                    "start": start,
                    "text": text[start : start + stride + overlap],
                }
                for start in starts
            ]
            yield pa.RecordBatch.from_pylist(chunks)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per text, joining chunks at their first shared token to avoid double counting overlaps."""
    window = Window.partitionBy("digest").orderBy("start")
    with_next = chunks.withColumns(
        {f"next_{name}": lead(name).over(window) for name in ("head", "head_index")}
    )
    shared_span = get(array_intersect("tail", "next_head"), 0)
    tail_index = get("tail_index", array_position("tail", shared_span).cast("int") - 1)
    next_head_index = get(
        "next_head_index", array_position("next_head", shared_span).cast("int") - 1
    )
    net_tokens = when(col("next_head").isNull(), col("n_tokens")).otherwise(
        tail_index - next_head_index
    )
    return with_next.groupBy("digest").agg(
        F.sum(net_tokens).alias("n_tokens"),
        every(net_tokens.isNotNull()).alias("aligned"),
    )


class _SerializableEncoder:
    """A SentencePiece encoder whose model is serialized as bytes and loaded lazily in each task."""

    def __init__(self, model: bytes):
        self._model = model

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _widths(self) -> np.ndarray:
        """The length of each token in characters. A byte-fallback character is attributed to its first byte."""
        pieces = self._processor.id_to_piece(list(range(self._processor.piece_size())))
        flagged_pieces = zip(pieces, map(self._processor.is_byte, count()))
        return np.array(
            [
                int(piece[1:-1], 16) >> 6 != 2 if is_byte else len(piece)
                for piece, is_byte in flagged_pieces
            ]
        )

    def count_short(
        self, batches: Iterable[pa.RecordBatch], max_chars: int
    ) -> Iterator[pa.RecordBatch]:
        """Count tokens in texts of up to ``max_chars`` characters, and keep ``text`` only for the longer ones."""
        for batch in batches:
            texts = (scalar.as_py() for scalar in batch["text"])
            counts = [
                len(self._processor.encode(text)) if len(text) <= max_chars else None
                for text in texts
            ]
            long_indices = pa.array(
                [i if n is None else None for i, n in enumerate(counts)], pa.int64()
            )
            counted = batch.select(["doc_id", "n_bytes"]).append_column(
                "n_tokens", pa.array(counts, pa.int64())
            )
            yield counted.append_column("text", batch["text"].take(long_indices))

    def encode_chunks(
        self, batches: Iterable[pa.RecordBatch], stride: int, overlap: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each chunk's token count, and the spans and indices of the tokens in its head and tail overlaps."""
        for batch in batches:
            rows = []
            for chunk in batch.to_pylist():
                text, offset = chunk["text"], chunk["start"]
                widths = self._widths[self._processor.encode(text)]
                ends = np.cumsum(widths) - (widths.sum() - len(text))
                starts = ends - widths
                # The model's dummy prefix space is not in the text. Any other normalization invalidates the offsets.
                is_valid = (
                    (widths > 0)
                    & (starts >= 0)
                    & self._processor.normalize(text).endswith(text.replace(" ", "▁"))
                )
                row = {
                    "digest": chunk["digest"],
                    "start": offset,
                    "n_tokens": len(widths),
                }
                for name, in_overlap in (
                    ("head", ends <= overlap),
                    ("tail", starts >= stride),
                ):
                    indices = np.flatnonzero(is_valid & in_overlap)
                    row[name] = list(
                        zip(
                            (offset + starts[indices]).tolist(),
                            (offset + ends[indices]).tolist(),
                        )
                    )
                    row[f"{name}_index"] = indices
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, _ENCODED_CHUNK_SCHEMA)
