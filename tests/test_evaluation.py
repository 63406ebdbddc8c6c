"""Tests for model evaluation on ratings datasets too large for a single task."""

from matinee import schemas
from matinee.operators import evaluation
from matinee.operators.model import FactorModel
from matinee.operators.time_split import TimeSplit
from tests.helpers import assert_rows, create_df, physical_plan


def test_pairs_are_aggregated_only_after_repartitioning_to_bounded_size(
    spark, monkeypatch
):
    monkeypatch.setattr(evaluation, "_RATINGS_PER_TASK", (4, 4))
    ratings_df = create_df(
        spark,
        schemas.RATINGS,
        [(timestamp % 20, 1, 3.0, timestamp) for timestamp in range(100)],
    )
    user_factors_df = create_df(
        spark, schemas.USER_FACTORS, [(user_id, [1.0]) for user_id in range(10)]
    )
    model = FactorModel(
        user_factors_df, create_df(spark, schemas.MOVIE_FACTORS, [(1, [1.0])])
    )
    result_df = evaluation.compute_overlap_rmse(TimeSplit(ratings_df), model)
    plan = physical_plan(result_df)
    assert plan.rindex("HashAggregate") < plan.index(", 25), REPARTITION_BY_NUM")
    assert_rows(result_df, [(10, 60, 2.0)])
