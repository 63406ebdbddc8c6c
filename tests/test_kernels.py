"""Property-based tests of the executor-side numeric kernels against brute-force reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.kernels.curves import compute_z_order_keys
from matinee.kernels.leaders import TopKAccumulator, CandidatePool
from matinee.kernels.normal_equations import accumulate_normal_equations, solve
from matinee.kernels.rating_blocks import pack, deserialize_blocks
from tests import brute_force

hypothesis_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
random_generators = st.builds(np.random.default_rng, st.integers(0, 2**32))


@hypothesis_settings
@given(
    random_generators,
    st.integers(1, 4),
    st.integers(1, 7),
    st.integers(2, 600),
    st.booleans(),
)
def test_top_k_is_exact_across_candidate_pools(rng, rank, k, n_candidates, many_ties):
    def sample_vectors(count):
        if many_ties:
            return rng.choice([-0.1, 0.0, 0.1, 0.3], (count, rank))
        return rng.normal(size=(count, rank)) * rng.lognormal(size=(count, 1))

    queries = sample_vectors(6)
    candidates = sample_vectors(n_candidates)
    ids = rng.permutation(n_candidates) - 3
    top_k = TopKAccumulator(queries, k)
    for indices in np.array_split(np.arange(n_candidates), 2):
        top_k.offer(CandidatePool(ids[indices], candidates[indices], max_copies=k))
    expected = brute_force.top_k_matches(
        dict(enumerate(queries)), dict(zip(ids, candidates)), k
    )
    assert list(zip(*top_k.entries())) == expected


@hypothesis_settings
@given(random_generators, st.integers(1, 400), st.floats(0, 1))
def test_top_k_skips_excluded_candidates(rng, n_candidates, excluded_fraction):
    queries = rng.normal(size=(5, 2))
    candidates = rng.normal(size=(n_candidates, 2))
    queries[0] = 0
    query_indices, excluded_ids = np.nonzero(
        rng.random((5, n_candidates)) < excluded_fraction
    )
    top_k = TopKAccumulator(queries, 3)
    pool = CandidatePool(np.arange(n_candidates), candidates)
    top_k.offer(pool, (query_indices, pool.positions(excluded_ids)))
    expected = brute_force.top_k_matches(
        dict(enumerate(queries)),
        dict(enumerate(candidates)),
        3,
        set(zip(query_indices, excluded_ids)),
    )
    assert list(zip(*top_k.entries())) == expected


@hypothesis_settings
@given(random_generators, st.integers(1, 5))
def test_least_squares_skips_ratings_with_missing_vectors(rng, rank):
    user_ids = rng.integers(0, 9, 25)
    movie_ids = rng.integers(0, 6, 25)
    ratings = rng.uniform(0, 5, 25)
    movie_vectors = rng.normal(size=(6, rank))
    movie_vectors[4:] = np.nan
    user_vectors = solve(
        accumulate_normal_equations(
            user_ids, 9, movie_ids, movie_vectors, np.ones(25), ratings
        ),
        rank,
        0.1,
    )
    expected = brute_force.solve_users(
        zip(user_ids, movie_ids, ratings), dict(enumerate(movie_vectors[:4])), 0.1
    )
    np.testing.assert_allclose(
        user_vectors,
        [expected.get(user_id, [np.nan] * rank) for user_id in range(9)],
        atol=1e-9,
    )


def test_least_squares_is_stable_for_large_magnitude_vector():
    indices = np.array([0])
    large_vector = np.full((1, 3), 1e18)
    [solution] = solve(
        accumulate_normal_equations(
            indices, 1, indices, large_vector, np.ones(1), np.array([4.0])
        ),
        3,
        0.1,
    )
    np.testing.assert_allclose(large_vector @ solution, [4.0])


@hypothesis_settings
@given(
    st.lists(st.integers(0, 12), min_size=1, max_size=80),
    st.integers(1, 9),
    st.integers(1, 30),
)
def test_blocks_contain_every_pair_and_never_split_a_user(
    user_ids, batch_size, block_size
):
    ones = np.ones(len(user_ids))
    key_columns = {
        "user_id": sorted(user_ids),
        "movie_id": np.arange(len(user_ids)),
        "period": np.arange(len(user_ids)) % 2,
    }
    pairs = pa.table({**key_columns, "n": ones, "total": ones, "squares": ones})
    blocks = list(
        deserialize_blocks(
            pack(pairs.to_batches(batch_size), key_columns["movie_id"], block_size)
        )
    )
    assert sorted(user_id for block in blocks for user_id in block.user_ids) == sorted(
        set(user_ids)
    )
    assert sorted(slot for block in blocks for slot in block.movie_slots) == list(
        range(len(user_ids))
    )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.floats(allow_nan=False)),
        min_size=1,
        max_size=3,
    )
)
def test_packing_preserves_ids_and_totals(rows):
    user_ids, totals = map(list, zip(*sorted(rows)))
    zeros = [0] * len(rows)
    pairs = {
        "user_id": user_ids,
        "movie_id": zeros,
        "period": zeros,
        "n": totals,
        "total": totals,
        "squares": totals,
    }
    [block] = deserialize_blocks(pack([pa.record_batch(pairs)], np.array([0]), 10))
    assert (
        block.user_ids[block.pairs.users].tolist(),
        block.pairs.totals.tolist(),
    ) == (user_ids, totals)


def test_z_order_keeps_clusters_contiguous():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 200)
    vectors = np.where(labels[:, None], 0.5, -0.5) + rng.normal(
        scale=1e-6, size=(200, 4)
    )
    z_ordered_labels = [
        label for _, label in sorted(zip(compute_z_order_keys(vectors, seed=1), labels))
    ]
    assert np.count_nonzero(np.diff(z_ordered_labels)) == 1
