"""Top-k recommendations from a factor model, as ``user_id``, ``place``, ``movie_id`` and ``score``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    percentile,
    signum,
    try_divide,
)

from matinee.functions.vectors import length
from matinee.operators.joins import lookup_join
from matinee.operators.matching import TopKMatcher
from matinee.operators.model import FactorModel
from matinee.operators.ranking import LIST_LENGTH, top_k_per_group
from matinee.operators.sampling import sample_by_hash

_N_PROBE_USERS = 1000


def recommend(
    model: FactorModel,
    k: int = LIST_LENGTH,
    seen: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return each user's top ``k`` movies by score, breaking ties by the smaller ``movie_id``.

    User-movie pairs in ``seen`` are excluded. If ``decimals`` is given, scores are compared at that precision.
    """
    exclusions = (
        None
        if seen is None
        else seen.select("user_id", "movie_id").toDF("id", "match_id")
    )
    matches = TopKMatcher(k, decimals).among_few(
        _select_id_and_features(model.users, "user"),
        _select_id_and_features(model.movies, "movie"),
        exclusions,
    )
    return matches.toDF("user_id", "place", "movie_id", "score")


def recommend_rank_one(model: FactorModel, k: int = LIST_LENGTH) -> DataFrame:
    """Return the recommendations of a rank-1 model, with each row's ``user_factor`` and ``movie_factor``.

    The movie order depends only on the sign of the user's factor, so only three rankings need to be computed.
    """
    movies = model.movies.select(
        "movie_id",
        col("features")[0].alias("movie_factor"),
        explode(lit([-1, 0, 1])).alias("sign"),
    )
    top_by_sign = top_k_per_group(
        movies, ["sign"], [desc(col("sign") * col("movie_factor") + 0.0), "movie_id"], k
    )
    users = model.users.select("user_id", col("features")[0].alias("user_factor"))
    joined = users.withColumn("sign", signum("user_factor").cast("int")).join(
        broadcast(top_by_sign), "sign"
    )
    score = (col("user_factor") * col("movie_factor")).alias("score")
    return joined.select(
        "user_id", "place", "movie_id", score, "user_factor", "movie_factor"
    )


def build_recommender(
    movies: DataFrame, k: int = LIST_LENGTH, slack: float = 0.0
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that maps user vectors to recommendations, preparing the movie vectors once for all calls."""
    match_queries = TopKMatcher(k, slack=slack).against(
        _select_id_and_features(movies, "movie")
    )
    return lambda users: match_queries(
        _select_id_and_features(users, "user"), None
    ).toDF("user_id", "place", "movie_id", "score")


def recommend_approximate(
    model: FactorModel, k: int = LIST_LENGTH, max_miss_rate: float = 0.04
) -> DataFrame:
    """Return approximate recommendations that miss at most about ``max_miss_rate`` of the exact ones.

    For each user, the search scans the catalog by descending vector norm and stops once no remaining movie could
    improve the top ``k`` by more than a relative tolerance, ``slack``. The tolerance is calibrated on a sample of
    users, as the largest value that keeps their miss rate within ``max_miss_rate``.
    """
    sampled_users = sample_by_hash(
        model.users,
        "user_id",
        _N_PROBE_USERS / max(model.users.count(), _N_PROBE_USERS),
    )
    exact_recs = recommend(FactorModel(sampled_users, model.movies), k)
    exact_recs = exact_recs.withColumn(
        "last_score", F.min("score").over(Window.partitionBy("user_id"))
    )
    for side, vectors in (("user", sampled_users), ("movie", model.movies)):
        exact_recs = exact_recs.join(
            vectors.select(f"{side}_id", length(col("features")).alias(side)),
            f"{side}_id",
        )
    margin = coalesce(
        1 - try_divide("last_score", col("user") * col("movie")), lit(1.0)
    )
    slack = exact_recs.agg(percentile(margin, max_miss_rate)).first()[0] or 0.0
    return build_recommender(model.movies, k, min(max(slack, 0.0), 1.0))(model.users)


def get_top_users_per_movie(model: FactorModel, k: int = LIST_LENGTH) -> DataFrame:
    """Return each movie's top ``k`` users by score, breaking ties by the smaller ``user_id``."""
    matches = TopKMatcher(k).for_few(
        _select_id_and_features(model.movies, "movie"),
        _select_id_and_features(model.users, "user"),
    )
    return matches.toDF("movie_id", "place", "user_id", "score")


def with_titles(
    df: DataFrame, movies: DataFrame, key: str = "movie_id", name: str = "title"
) -> DataFrame:
    """Add the movie title as column ``name``, joining on ``key``. Movies missing from the catalog get a null title."""
    return lookup_join(
        df, movies.select("movie_id", "title").toDF(key, name), key
    ).select(*df.columns, name)


def get_nth_user(users: DataFrame, position: int) -> DataFrame:
    """Return the row at the 1-based ``position`` ordered by the unique ``user_id``, or the last if there are fewer."""
    if position < 1:
        raise ValueError(f"positions count from 1, not {position}")
    return users.orderBy("user_id").limit(position).orderBy(desc("user_id")).limit(1)


def _select_id_and_features(vectors: DataFrame, side: str) -> DataFrame:
    return vectors.select(col(f"{side}_id").alias("id"), "features")
