"""Queries for personalized recommendations and nearest neighbours."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from matinee import schemas
from matinee.operators import co_rating, parsing, similarity
from matinee.operators.recommend import (
    get_top_users_per_movie,
    recommend,
    recommend_approximate,
    with_titles,
)
from matinee.operators.requests import parse_requests
from matinee.plans import grid, ingest, lists
from matinee.queries.tables import Tables, create_scratch_warehouse
from matinee.sources.database import get_configured_database
from matinee.sources.keyed_store import get_configured_store
from matinee.support.frames import create_local_df
from matinee.support.scratch import new_scratch_path

TABLE_SETTING = "spark.matinee.listsTable"


def recommend_titles_for_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations with titles for one training user, as a spot check of the saved model.

    Uses the 139th training user in the model, ordered by id, or the last one if there are fewer.
    """
    tables = Tables(spark, data_dir)
    return lists.titles_for_user(tables.model, tables.split.train, tables.movies)


def recommend_for_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations with titles for each user in both the model and the request log.

    Only requesting users are scored, and each is scored once.
    """
    tables = Tables(spark, data_dir)
    return with_titles(
        recommend(tables.model.for_users(parse_requests(tables.messages))),
        tables.movies,
    )


def recommend_unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five movies, excluding those they have already rated.

    Rated movies are filtered during the search, so even very active users get five if enough unrated movies remain.
    """
    tables = Tables(spark, data_dir)
    return recommend(tables.model, seen=tables.ratings)


def approx_recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top five movies, using a catalog search with early termination.

    Scores are exact dot products. The stopping point is calibrated on a sample of users to reach at least 96% recall
    against the exact recommendations.
    """
    return recommend_approximate(Tables(spark, data_dir).model)


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies to users who have ratings but are missing from the saved model, without retraining it.

    Each new user's vector is the least-squares fit of their ratings to the saved movie vectors.
    """
    tables = Tables(spark, data_dir)
    return lists.lists_for_new_users(tables.model, tables.ratings)


def recommend_all_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table in the configured JDBC database with recommendations for all training users.

    The application reads from this table, so it is replaced in a single transaction. Users missing from the model
    get no rows. Returns the table as read back from the database.
    """
    tables = Tables(spark, data_dir)
    table_name = spark.conf.get(
        TABLE_SETTING, f"lists_{uuid.uuid5(uuid.NAMESPACE_URL, data_dir).hex[:8]}"
    )
    return lists.export_lists(
        tables.model, tables.split.train, get_configured_database(spark), table_name
    )


def upsert_recommendations_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the old and then the current model's recommendations into a keyed store, and return its contents.

    The upsert key is the user and list position. Users missing from the current model keep their old
    recommendations.
    """
    tables = Tables(spark, data_dir)
    store = get_configured_store(spark, lists.STORED_LISTS, lists.LIST_KEY)
    lists.upsert_lists(tables.old_model, "old", store)
    lists.upsert_lists(tables.model, "current", store)
    return store.read()


def refresh_store_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all users' recommendations to a keyed store, then refresh those of users with newly delivered ratings.

    Only affected users are recomputed and rewritten, which is much cheaper than retraining. The update is
    idempotent and is written twice to simulate a scheduler retry. Returns the store's contents.
    """
    tables = Tables(spark, data_dir)
    store = get_configured_store(spark, lists.REVISED_LISTS, lists.LIST_KEY)
    lists.revise_lists(tables.model, 1, store)
    affected_users_model = lists.affected_users(
        tables.model, tables.ratings, ingest.load(tables.delivery, parsing.RATINGS)
    )
    for _ in range(2):
        lists.revise_lists(affected_users_model, 2, store)
    return store.read()


def recommend_from_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search, load the best saved model, and publish its recommendations for all training users.

    The model path is looked up in the runs table, so no job has to hard-code it. Each row includes the user and
    movie factors behind its score and the model's test RMSE.
    """
    split = Tables(spark, data_dir).split
    models_dir = new_scratch_path(spark, "models")
    if (
        grid.run_grid_search(split.train, split.test, models_dir)
        .filter("is_best")
        .isEmpty()
    ):
        return create_local_df(
            spark,
            [],
            f"{schemas.LISTS}, user_factor DOUBLE, movie_factor DOUBLE, model_rmse DOUBLE",
        )
    return lists.publish_best_run_lists(models_dir, create_scratch_warehouse(spark))


def top_users_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five users with the highest predicted rating for each movie.

    This is the target audience for promoting a movie, and may include users who have already rated it.
    """
    return get_top_users_per_movie(Tables(spark, data_dir).model)


def similar_movies_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's five nearest neighbours in the saved model, with their titles.

    Cosine similarity ignores vector magnitude, so it reflects which users like a movie rather than how much.
    """
    tables = Tables(spark, data_dir)
    neighbours = similarity.find_exact_neighbours(tables.model.movies, "movie_id")
    return with_titles(
        neighbours, tables.movies, key="neighbour_id", name="neighbour_title"
    )


def co_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's five most similar movies by Jaccard similarity of their raters.

    No model is needed: similarity is the number of users who rated both movies over the number who rated either.
    """
    return co_rating.compute_co_rating_similarity(Tables(spark, data_dir).ratings)


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours for each user in the saved model.

    Cosine similarities are exact. The search avoids an all-pairs comparison and widens until recall@5 on a sample
    of users exceeds 80%.
    """
    return similarity.find_approximate_neighbours(
        Tables(spark, data_dir).model.users, "user_id"
    )
