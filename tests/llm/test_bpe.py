"""Test BPE encoding and decoding against the tokenizers library, and the pair index against per-word merging."""

import json
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matinee.llm.bpe import decode, encode
from matinee.llm.kernels.arrays import lengths_to_bounds
from matinee.llm.kernels.pair_index import MergeRules, PairIndex
from matinee.llm.queries import tokenizer_path
from matinee.llm.vocabulary import Vocabulary
from tests.helpers import assert_rows, create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, hypothesis_settings

MERGE_RULES = [
    (0, 0, 2),
    (0, 1, 3),
    (2, 2, 4),
    (3, 3, 5),
    (1, 2, 6),
    (2, 0, 7),
    (4, 4, 8),
    (5, 3, 9),
]
TEXT_FRAGMENTS = [
    *" \n\t.,'sdAZé7!",
    "  ",
    " ",
    "́",
    "　",
    "'ll",
    "the",
    "Σ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = tokenizer_path(request.param)
    return Vocabulary(path), Tokenizer.from_file(path)


def merged(word):
    ranks = {
        (left, right): (rank, token)
        for rank, (left, right, token) in enumerate(MERGE_RULES)
    }
    while candidates := [
        (*ranks[pair], pos)
        for pos, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]:
        _, token, pos = min(candidates)
        word = [*word[:pos], token, *word[pos + 2 :]]
    return word


@hypothesis_settings
@given(st.lists(st.lists(st.sampled_from([0, 0, 1]), min_size=1, max_size=30)))
def test_merge_all_matches_per_word_merging(words):
    symbols, bounds = np.array(sum(words, []), int), lengths_to_bounds(
        list(map(len, words))
    )
    tokens, bounds = PairIndex(MergeRules(MERGE_RULES), symbols, bounds).merge_all()
    assert [
        tokens[start:end].tolist() for start, end in zip(bounds, bounds[1:])
    ] == list(map(merged, words))


def test_rejects_out_of_order_merge_rules():
    with pytest.raises(ValueError, match="cannot be applied in order"):
        MergeRules(MERGE_RULES[::-1])


def test_round_trip_matches_reference_tokenizer(spark, both):
    (vocabulary, tokenizer), rng = both, Random(1)
    random_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(300)]
    unicode_sample = " a".join(
        chr(code_point)
        for code_point in range(0, 0x20000, 3)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        unicode_sample,
        "a long text. " * 60_000,
        "ab" * 50_000,
    ]
    rows = [*enumerate(texts), (3, "a"), (None, "nameless")]
    encodings = tokenizer.encode_batch_fast(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected = [
        (row[0], encoding.ids, tokenizer.decode(encoding.ids, False))
        for row, encoding in zip(rows, encodings)
    ]
    assert_rows(
        decode(
            encode(documents(spark, rows), vocabulary, index_bytes=5000), vocabulary
        ),
        expected,
    )


def test_decoding_edge_case_ids_matches_reference_tokenizer(spark, both):
    vocabulary, tokenizer = both
    rows = [(1, [127, 10**6, 158, 224, 64]), (2, []), (3, None), (4, [None, -5, 64])]
    expected = [
        (doc_id, tokenizer.decode([id_ for id_ in ids or [] if id_ and id_ > 0]))
        for doc_id, ids in rows
    ]
    assert_rows(
        decode(
            create_df(spark, "doc_id BIGINT, ids ARRAY<INT>", rows), vocabulary
        ).drop("ids"),
        expected,
    )


def test_empty_input_and_null_text_produce_no_tokens(spark, both):
    vocabulary, _ = both
    assert_rows(decode(encode(documents(spark, []), vocabulary), vocabulary), [])
    assert_rows(
        decode(encode(documents(spark, [(1, None)]), vocabulary), vocabulary),
        [(1, [], "")],
    )


def test_rejects_unsupported_normalizer(tmp_path):
    spec = json.loads(
        Path(tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="normalizer"):
        Vocabulary(str(tmp_path / "other.json"))
