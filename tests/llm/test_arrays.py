"""Test packing, ranking and word hashing against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from matinee.llm.kernels.arrays import (
    HASH_CHUNK_SIZE,
    lengths_to_bounds,
    dense_ranks,
    stable_sort,
    merge_spans,
)
from matinee.llm.kernels.columns import (
    pack_delta_varints,
    rebatch_by_bytes,
    unpack_delta_varints,
)
from matinee.llm.kernels.words import split_on_whitespace
from tests.llm.corpora import hypothesis_settings

unsigned_ints = st.one_of(st.integers(0, 300), st.integers(0, 2**64 - 1))


@hypothesis_settings
@given(st.lists(st.lists(unsigned_ints, min_size=1).map(sorted)))
def test_delta_varints_round_trip_sorted_rows(rows):
    values = np.array([value for row in rows for value in row], np.uint64)
    bounds = lengths_to_bounds(list(map(len, rows)))
    unpacked, unpacked_bounds = unpack_delta_varints(pack_delta_varints(values, bounds))
    assert (unpacked.tolist(), unpacked_bounds.tolist()) == (
        values.tolist(),
        bounds.tolist(),
    )


@hypothesis_settings
@given(st.lists(unsigned_ints))
def test_dense_ranks_returns_ranks_and_first_indices(keys):
    ranks, first_indices = dense_ranks(np.array(keys, np.uint64))
    distinct = sorted(set(keys))
    assert ranks.tolist() == [distinct.index(key) for key in keys]
    assert first_indices.tolist() == [keys.index(key) for key in distinct]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 2**40, 2**63, 2**64 - 8]), st.integers(0, 7)
        ).map(sum)
    )
)
def test_stable_sort_handles_keys_differing_only_in_low_bits(keys):
    order, sorted_keys = stable_sort(np.array(keys, np.uint64))
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    assert sorted_keys.tolist() == sorted(keys)


def test_hashes_are_independent_of_chunk_boundaries():
    line = "one two three extraordinarily five six seven "
    hashes = split_on_whitespace(pa.array([line * HASH_CHUNK_SIZE])).shingles(5)[1]
    assert len(hashes) == 7 * HASH_CHUNK_SIZE - 4 and len(set(hashes[:7])) == 7
    assert (hashes[7:] == hashes[:-7]).all()


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9))))
def test_merge_spans_returns_maximal_runs(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    covered = {pos for start, length in spans for pos in range(start, start + length)}
    run_starts, run_ends = merge_spans(starts, starts + lengths)
    assert run_starts.tolist() == sorted(
        pos for pos in covered if pos - 1 not in covered
    )
    assert run_ends.tolist() == sorted(
        pos + 1 for pos in covered if pos + 1 not in covered
    )


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "A", "É", "é", "\0", "\xa0", " ", "\r", "b" * 7])
        ).map("".join)
    )
)
def test_word_hashes_match_iff_words_match_ignoring_ascii_case(texts):
    words = split_on_whitespace(pa.array(["skipped", *texts])[1:])
    expected = [text.encode().lower().split() for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    all_words = [word for text_words in expected for word in text_words]
    assert (
        len(set(all_words))
        == len(set(words.hashes))
        == len(set(zip(all_words, words.hashes)))
    )


@hypothesis_settings
@given(
    st.lists(st.integers(0, 300), min_size=1), st.integers(1, 5), st.integers(1, 400)
)
def test_rebatch_preserves_rows_and_order(lengths, batch_size, n_bytes):
    table = pa.table({"text": ["x" * length for length in lengths]})
    batches = list(rebatch_by_bytes(table.to_batches(batch_size), "text", n_bytes))
    assert pa.Table.from_batches(batches) == table
    assert all(len(batch) > 1 for batch in batches[:-1])
