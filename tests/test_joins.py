"""Tests for lookup joins on skewed data, where one join key accounts for a third of the fact rows."""

import pytest
from pyspark.sql.functions import col, lit, when

from matinee.operators.joins import add_membership_flag, lookup_join
from matinee.operators.ranking import latest_per_key, top_k_per_group
from matinee.session import settings
from tests.helpers import (
    assert_rows,
    create_df,
    physical_plan,
    collect_rows,
    count_rows_per_partition,
)


def skewed_facts(spark, hot_key):
    join_key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 1000)
    return spark.range(0, 12_000, 1, 8).select(
        join_key.alias("key"), col("id").alias("payload")
    )


def keyed_rows(spark, n_rows=800):
    return spark.range(n_rows).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "hot_key", [7, 999, None], ids=["matched", "unmatched", "null"]
)
def test_salted_join_matches_plain_join(spark, no_broadcasts, hot_key, how):
    facts_df = skewed_facts(spark, hot_key)
    lookup_df = keyed_rows(spark)
    assert_rows(
        lookup_join(facts_df, lookup_df, "key", how),
        collect_rows(facts_df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_spread_across_partitions(spark, no_broadcasts, hot_key):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        partition_sizes = count_rows_per_partition(
            lookup_join(skewed_facts(spark, hot_key), keyed_rows(spark), "key")
        )
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_small_lookup_table_is_broadcast_without_shuffling_facts(spark):
    plan = physical_plan(lookup_join(skewed_facts(spark, 7), keyed_rows(spark), "key"))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize(
    ("n_keys", "join"), [(800, "ShuffledHashJoin"), (80_000, "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_when_lookup_partition_is_too_large_to_hash(
    spark, n_keys, join
):
    facts_df = skewed_facts(spark, 7)
    lookup_df = keyed_rows(spark, n_keys)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5000"}):
        joined_df = lookup_join(facts_df, lookup_df, "key")
        assert join in physical_plan(joined_df)
        assert_rows(joined_df, collect_rows(facts_df.join(lookup_df, "key", "left")))


def test_small_fact_table_prefilters_large_lookup_table_with_semi_join(spark):
    facts_df = create_df(spark, "key BIGINT", [(5,), (5,), (-1,), (None,)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        joined_df = lookup_join(facts_df, keyed_rows(spark, 100_000), "key")
        assert "LeftSemi, BuildRight" in physical_plan(joined_df)
        assert_rows(joined_df, [(5, -5), (5, -5), (-1, None), (None, None)])


def test_membership_flag_is_never_null(spark):
    facts_df = create_df(spark, "key BIGINT", [(5,), (-1,), (None,)])
    assert_rows(
        add_membership_flag(facts_df, keyed_rows(spark), "key", "known"),
        [(5, True), (-1, False), (None, False)],
    )


def test_group_limit_is_applied_before_shuffle(spark):
    facts_df = skewed_facts(spark, 7)
    for ranked_df in (
        top_k_per_group(facts_df, ["key"], ["payload"], 5),
        latest_per_key(facts_df, ["key"], ["payload"]),
    ):
        assert "Partial" in physical_plan(ranked_df).split("Exchange")[1]
