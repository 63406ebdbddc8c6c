"""Tests for exact time-ordered slicing and row numbering without a single-partition sort."""

import pytest
from pyspark.sql.functions import col, desc, greatest, lit

from matinee import schemas
from matinee.operators.ordering import add_row_numbers, sort_rows
from matinee.operators.slicing import TotalOrder
from matinee.operators.time_split import TIME_ORDER, TimeSplit
from matinee.queries.tables import Tables
from matinee.session import settings
from tests import brute_force
from tests.helpers import (
    assert_rows,
    create_df,
    simulate_executor_loss,
    physical_plan,
    collect_rows,
    count_rows_per_partition,
)

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("max_candidates", [3, 100_000])
def test_slices_match_brute_force_sort(odd, max_candidates):
    sorted_rows = brute_force.sort_by_time(collect_rows(odd.ratings))
    order = TotalOrder(odd.ratings, TIME_ORDER, (0, 2**31 - 1), max_candidates)
    assert order.size == len(sorted_rows)
    for start, stop in [
        (0, 0),
        (0, 1),
        (1, 333),
        (333, 600),
        (600, 610),
        (610, order.size),
        (0, order.size),
    ]:
        assert_rows(order.slice(start, stop), sorted_rows[start:stop])


def test_slice_handles_rows_differing_only_in_float_column(spark):
    rows = [(1, 1, index / 7, 5) for index in range(40)]
    order = TotalOrder(
        create_df(spark, schemas.RATINGS, rows[::-1]), TIME_ORDER, max_candidates=4
    )
    assert_rows(order.slice(0, 13), rows[:13])


@pytest.mark.parametrize(
    ("size", "share", "n_train", "n_test"),
    [
        (0, 0.6, 0, 0),
        (1, 0.6, 0, 0),
        (5, 0.6, 3, 2),
        (7, 0.6, 4, 2),
        (10, 0.9, 9, 1),
        (4, 0, 0, 4),
        (4, 1, 4, 0),
    ],
)
def test_split_sizes_are_exact_with_duplicate_rows(spark, size, share, n_train, n_test):
    split = TimeSplit(create_df(spark, schemas.RATINGS, [(1, 2, 3.0, 4)] * size), share)
    assert (split.n_train, split.n_test) == (n_train, n_test)
    assert_rows(
        split.labelled,
        [(1, 2, 3.0, 4, "train")] * n_train + [(1, 2, 3.0, 4, "test")] * n_test,
    )


def test_rejects_out_of_range_train_fraction(odd):
    with pytest.raises(ValueError, match="between 0 and 1"):
        TimeSplit(odd.ratings, 60)


def test_train_set_uses_predicate_pushdown_without_shuffle(spark, sample_dir):
    plan = physical_plan(Tables(spark, sample_dir).split.train)
    assert "PushedFilters: [Or(LessThan(rated_at," in plan
    assert "Exchange" not in plan


def test_sort_spreads_duplicate_keys_across_partitions(spark):
    skewed_df = spark.range(0, 24_000, 1, 8).select(
        greatest("id", lit(16_000)).alias("value")
    )
    with settings(spark, NO_PARTITION_COALESCING):
        assert max(count_rows_per_partition(sort_rows(skewed_df, ["value"]))) < 8_000


def test_row_numbers_are_contiguous_across_partitions_and_survive_executor_loss(spark):
    df = spark.range(0, 500, 1, 4).select((col("id") * 37 % 100).alias("value"))
    with settings(spark, NO_PARTITION_COALESCING):
        numbered_df = add_row_numbers(df, [desc("value")], "position")
    simulate_executor_loss(spark)
    assert_rows(numbered_df, [(99 - index // 5, index + 1) for index in range(500)])
