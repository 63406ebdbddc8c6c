"""Metrics for recommendation lists: ranking quality, movie exposure and churn."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    get,
    inline,
    least,
    lit,
    log2,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from matinee.operators.model import FactorModel
from matinee.operators.popularity import get_most_rated, count_ratings
from matinee.operators.ranking import LIST_LENGTH
from matinee.operators.recommend import recommend
from matinee.operators.time_split import TimeSplit

MIN_LIKED_RATING = 4.0


def compute_ranking_metrics(
    split: TimeSplit, model: FactorModel, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute mean precision, recall and NDCG at ``k`` for personalized recommendations and a popularity baseline.

    Both are evaluated on the model's users who liked at least one movie in the test set.
    """
    liked = (
        split.test.filter(col("rating") >= MIN_LIKED_RATING)
        .select("user_id", "movie_id")
        .distinct()
    )
    personalized_recs = recommend(model.for_users(liked), k).select(
        "user_id", "movie_id", col("place").alias("personal")
    )
    popular_recs = get_most_rated(count_ratings(split.train, "movie_id"), k).select(
        "movie_id", col("place").alias("popular")
    )
    policies = ["personal", "popular"]
    user_metrics = (
        liked.join(personalized_recs, ["user_id", "movie_id"], "left")
        .join(broadcast(popular_recs), "movie_id", "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_liked"),
            *(count(policy).alias(f"{policy}_hits") for policy in policies),
            *(
                zeroifnull(F.sum(1 / log2(col(policy) + 1))).alias(f"{policy}_gain")
                for policy in policies
            ),
        )
        .join(model.users, "user_id", "left_semi")
    )
    ideal_dcg_by_length = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = element_at(ideal_dcg_by_length, least("n_liked", lit(k)).cast("int"))
    metric_exprs = [
        struct(
            lit(policy).alias("policy"),
            count("*").alias("n_users"),
            avg(col(f"{policy}_hits") / k).alias(f"precision_at_{k}"),
            avg(col(f"{policy}_hits") / col("n_liked")).alias(f"recall_at_{k}"),
            avg(col(f"{policy}_gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
        )
        for policy in policies
    ]
    return user_metrics.agg(array(*metric_exprs).alias("results")).select(
        inline("results")
    )


def compute_exposure(
    model: FactorModel, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Count the recommendation lists that contain each of the model's movies, alongside its rating count."""
    list_counts = (
        recommend(model, k)
        .groupBy("movie_id")
        .agg(count("*").alias("n_lists"), count_if(col("place") == 1).alias("n_first"))
    )
    counts = (
        model.movies.select("movie_id")
        .join(list_counts, "movie_id", "left")
        .join(count_ratings(ratings, "movie_id"), "movie_id", "left")
        .fillna(0)
    )
    list_share = try_divide("n_lists", lit(model.users.count()))
    return counts.select(
        "movie_id", "n_lists", "n_first", list_share.alias("list_share"), "n_ratings"
    )


def compute_churn(old_lists: DataFrame, current_lists: DataFrame) -> DataFrame:
    """Return, per user with either list, each list's top movie and the counts of shared and same-rank movies."""
    all_recs = old_lists.withColumn("is_old", lit(True)).unionByName(
        current_lists.withColumn("is_old", lit(False))
    )

    def collect_ranked_list(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, struct("place", "movie_id"))))

    user_lists = all_recs.groupBy("user_id").agg(
        collect_ranked_list(col("is_old")).alias("old"),
        collect_ranked_list(~col("is_old")).alias("current"),
    )
    return user_lists.select(
        "user_id",
        get("old.movie_id", 0).alias("old_first"),
        get("current.movie_id", 0).alias("current_first"),
        size(array_intersect("old.movie_id", "current.movie_id")).alias("n_shared"),
        size(array_intersect("old", "current")).alias("n_same_place"),
    )
