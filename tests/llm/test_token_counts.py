"""Tests that chunked token counts match encoding each text in full."""

from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from matinee.llm import token_counts
from matinee.llm.queries import COUNTING_TOKENIZER_FILE, tokenizer_path
from matinee.llm.token_counts import count_tokens
from tests.helpers import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

TEXT_FRAGMENTS = [
    *" \n.ae7é𝔘日",
    "  ",
    "the",
    "tion",
    "international",
    "======",
    "aaaaaaa",
    "▁",
]


def exact_token_counts(rows):
    tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(COUNTING_TOKENIZER_FILE)
    )
    return [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "rows",
    [[*enumerate(EDGE_CASE_TEXTS), (None, "a long text. " * 40_000), (3, "a")], []],
    ids=["odd", "empty"],
)
def test_counts_match_sentencepiece(spark, rows):
    assert_rows(
        count_tokens(documents(spark, rows), tokenizer_path(COUNTING_TOKENIZER_FILE)),
        exact_token_counts(rows),
    )


def test_overlap_grows_until_all_chunk_boundaries_are_verified(spark, monkeypatch):
    rng = Random(2)
    encoded_chunks = token_counts._encoded_chunks
    overlaps = []
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(3, 90)))
            for _ in range(400)
        ),
    ]
    rows = [*enumerate(texts), *[(None, "x" + "=" * 700)] * 2, (1, " " * 333)]

    def encoded_chunks_spy(texts, encoder, stride, overlap):
        overlaps.append(overlap)
        return encoded_chunks(texts, encoder, stride, overlap)

    monkeypatch.setattr(token_counts, "_encoded_chunks", encoded_chunks_spy)
    counts_df = count_tokens(
        documents(spark, rows),
        tokenizer_path(COUNTING_TOKENIZER_FILE),
        chunk_chars=17,
        overlap_chars=9,
    )
    assert_rows(counts_df, exact_token_counts(rows))
    assert overlaps[:2] == [9, 72]
