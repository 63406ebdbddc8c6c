"""Jobs that serve recommendations. Responses go to ``answers``, and messages without a user id to ``quarantine``."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from matinee import schemas
from matinee.operators.joins import lookup_join
from matinee.operators.model import FactorModel
from matinee.operators.ranking import LIST_LENGTH
from matinee.operators.recommend import recommend, build_recommender, with_titles
from matinee.operators.requests import (
    answer_requests,
    parse_requests,
    get_unparseable_requests,
)
from matinee.sources.bucketed import LookupTable
from matinee.sources.keyed_store import KeyedStore
from matinee.sources.models import ModelRegistry, SavedModel
from matinee.sources.topics import Topic
from matinee.sources.versioned import VersionedTable
from matinee.streaming.consumer import Consumer, StreamJob
from matinee.support.frames import cached
from matinee.support.threads import run_concurrently

ANSWERS_SCHEMA = "message_id BIGINT, user_id BIGINT, route STRING, place INT, movie_id BIGINT, score DOUBLE, title STRING"
MODEL_ANSWERS_SCHEMA = "message_id BIGINT, place INT, user_id BIGINT, model_name STRING, movie_id BIGINT, score DOUBLE"
CACHED_LISTS_SCHEMA = f"{schemas.LISTS}, n_requests BIGINT, last_message_id BIGINT"


def build_personal_lists(
    model: FactorModel, movies: DataFrame, k: int = LIST_LENGTH
) -> LookupTable:
    """Precompute recommendations with titles for all model users, bucketed so a batch reads only its users' buckets."""
    return LookupTable(
        with_titles(recommend(model, k), movies), "user_id", origin=model.users
    )


def serve_lists(
    topic: Topic,
    model: FactorModel,
    movies: DataFrame,
    default_list: Callable[[], DataFrame],
    consumer: Consumer,
    k: int = LIST_LENGTH,
) -> StreamJob:
    """Serve personalized recommendations with titles to known users and the default list to everyone else.

    Recommendations are precomputed, so each batch needs a single join against its users' buckets. The default
    list is re-read for every batch, so another job can refresh it.
    """
    recommendations = build_personal_lists(model, movies, k)
    answers = consumer.table("answers", ANSWERS_SCHEMA)

    def serve_batch(requests: DataFrame, batch_id: int) -> None:
        answers.add(
            answer_requests(requests, recommendations.near(requests), default_list()),
            batch_id,
        )

    return StreamJob(
        _start_serving_query(topic, serve_batch, answers, consumer), answers.read
    )


def serve_live_model(
    topic: Topic,
    registry: ModelRegistry,
    consumer: Consumer,
    k: int = LIST_LENGTH,
    default_list: Callable[[], DataFrame] | None = None,
) -> StreamJob:
    """Score each batch's users with the current live model.

    Users not in the model get the default list without scores, or no response if ``default_list`` is None.
    Each model is loaded once, on the first batch after its promotion.
    """
    answers = consumer.table("answers", MODEL_ANSWERS_SCHEMA)

    @lru_cache(maxsize=1)
    def load_scorer(
        _: str, saved_model: SavedModel
    ) -> Callable[[DataFrame], DataFrame]:
        return _build_scorer(saved_model.load(consumer.spark), k)

    def serve_batch(requests: DataFrame, batch_id: int) -> None:
        model_name, saved_model = registry.live()
        with cached(load_scorer(model_name, saved_model)(requests)) as recommendations:
            if default_list is None:
                responses = lookup_join(
                    requests.drop("sent_at"), recommendations, "user_id", "inner"
                )
            else:
                with_null_titles = recommendations.withColumn(
                    "title", lit(None).cast("string")
                )
                responses = answer_requests(
                    requests, with_null_titles, default_list()
                ).drop("route", "title")
            answers.add(responses.withColumn("model_name", lit(model_name)), batch_id)

    return StreamJob(
        _start_serving_query(topic, serve_batch, answers, consumer), answers.read
    )


def cache_lists(
    topic: Topic,
    model: FactorModel,
    store: KeyedStore,
    consumer: Consumer,
    k: int = LIST_LENGTH,
) -> StreamJob:
    """Upsert each requesting user's recommendations, request count and latest message id into ``store``.

    ``store`` must use ``CACHED_LISTS_SCHEMA``. Spark's state store holds the running totals, one small row per
    model user, and each batch upserts only the users it contains.
    """
    score_users = _build_scorer(model, k)
    totals = (
        parse_requests(topic.stream())
        .join(model.users.select("user_id"), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_requests"),
            F.max(struct("sent_at", "message_id")).alias("last"),
        )
        .select(
            "user_id", "n_requests", col("last.message_id").alias("last_message_id")
        )
    )

    def upsert_batch(users: DataFrame, _: int) -> None:
        store.upsert(score_users(users).join(users, "user_id"))

    return StreamJob(
        consumer.for_each_batch(totals, upsert_batch, [store], "update"), store.read
    )


def _build_scorer(model: FactorModel, k: int) -> Callable[[DataFrame], DataFrame]:
    """Return a function that computes the top ``k`` recommendations for a batch's users.

    Each call reads only those users' buckets and does not re-read the movie factors.
    """
    user_factors = LookupTable(model.users, "user_id", origin=model.users)
    recommender = build_recommender(model.movies, k)
    return lambda users: recommender(
        FactorModel(user_factors.near(users), model.movies).for_users(users).users
    )


def _start_serving_query(
    topic: Topic,
    serve_batch: Callable[[DataFrame, int], None],
    answers: VersionedTable,
    consumer: Consumer,
) -> StreamingQuery:
    quarantine = consumer.table("quarantine", schemas.MESSAGES)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        run_concurrently(
            consumer.spark,
            [
                lambda: serve_batch(parse_requests(messages), batch_id),
                lambda: quarantine.add(get_unparseable_requests(messages), batch_id),
            ],
        )

    return consumer.for_each_batch(topic.stream(), process_batch, [answers, quarantine])
