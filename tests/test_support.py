"""Tests for scratch storage, task count sizing and concurrent job execution."""

from types import SimpleNamespace

import pytest

from matinee.support.scratch import CHECKPOINT_SETTING, materialize, new_scratch_path
from matinee.support.sizing import compute_task_count
from matinee.support.threads import run_concurrently
from tests.helpers import assert_rows, fail


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert_rows(materialized_df, [(0,), (1,), (2,)])
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "numbers"
        )


@pytest.mark.parametrize(
    ("n_rows", "n_tasks"), [(0, 1), (25, 3), (400, 4), (100_001, 1001)]
)
def test_task_count_reaches_default_parallelism_then_scales_with_row_count(
    n_rows, n_tasks
):
    four_core_session = SimpleNamespace(
        sparkContext=SimpleNamespace(defaultParallelism=4)
    )
    assert compute_task_count(four_core_session, n_rows, least=10, most=100) == n_tasks


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (5, 0, 2)]) == [
        5,
        0,
        2,
    ]
    with pytest.raises(InterruptedError):
        run_concurrently(spark, [spark.range(1).count, fail])
