"""Streaming queries, each run over the full input until it has processed all available data."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, posexplode

from matinee.operators import parsing
from matinee.operators.slicing import TotalOrder
from matinee.plans import lists, splitting
from matinee.queries.tables import (
    Tables,
    create_scratch_consumer,
    create_scratch_warehouse,
)
from matinee.sources.deliveries import TextDelivery
from matinee.sources.keyed_store import KeyedStore
from matinee.sources.models import ModelRegistry
from matinee.sources.topics import FolderTopic, Topic
from matinee.streaming import feedback, landing, monitors, retraining, serving, uptake
from matinee.streaming.consumer import Consumer
from matinee.support.frames import union_all
from matinee.support.scratch import new_scratch_path


def land_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all messages to a landing table, restarting the consumer halfway through, and return the table.

    Messages are neither parsed nor filtered, so downstream jobs can be rerun from the landing table after the
    topic's retention period has expired.
    """
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    consumer = create_scratch_consumer(spark, "landing")
    first_half, second_half = _split_messages(Tables(spark, data_dir).messages, 2)
    topic.send(first_half, "earlier")
    landing.land_messages(topic, consumer).finish()
    topic.send(second_half, "later")
    return landing.land_messages(topic, consumer).finish()


def stream_load_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rating files incrementally, restarting the job after the first file, and return the ratings.

    Each file is loaded once, so a new file triggers no reprocessing. The output matches ``load_ratings``.
    """
    delivery = TextDelivery(spark, new_scratch_path(spark, "inbox"))
    consumer = create_scratch_consumer(spark, "loader")
    lines = Tables(spark, data_dir).delivery.numbered_lines(parsing.RATINGS)
    is_first_file = col("file_name") == lit(lines.agg(F.min("file_name")).first()[0])
    for batch_df in (lines.filter(is_first_file), lines.filter(~is_first_file)):
        delivery.receive(parsing.RATINGS, batch_df, whole_files=True)
        loaded_df = landing.load_files(delivery, parsing.RATINGS, consumer).finish()
    return loaded_df


def serve_recommendation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve personalized recommendations to known users and the most-rated movies to all others.

    A user is known if they have both training ratings and a factor vector. Duplicate requests are served again, and
    messages without a parseable user ID are quarantined.
    """
    tables = Tables(spark, data_dir)
    return _run_serving_job(spark, tables, tables.request_log)


def replay_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the test ratings as requests, serve them, and count how often each recommendation was served.

    This is an end-to-end check of the producer and the serving job: each of a user's recommendations must be served
    once per test rating of that user.
    """
    tables = Tables(spark, data_dir)
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    splitting.replay_ratings(tables.split.test, topic)
    responses = _run_serving_job(spark, tables, topic)
    return responses.groupBy("user_id", "place", "route", "movie_id").agg(
        count("*").alias("n_served")
    )


def stream_serve_with_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the first half of the requests with the old model and the second half with the current model.

    The model is swapped without a restart, and earlier responses never change. Users missing from the live model get
    no response.
    """
    tables = Tables(spark, data_dir)
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    with serving.serve_live_model(
        topic, registry, _create_continuous_consumer(spark, "serving")
    ) as job:
        for (name, model), messages in zip(
            tables.saved_models.items(), _split_messages(tables.messages, 2)
        ):
            registry.promote(name, model)
            topic.send(messages, name)
            job.catch_up()
    return job.result()


def stream_retrain_while_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the requests in thirds while another stream retrains on the first two; report each promotion decision.

    Each retraining run overlaps with serving the first half of the next third. ``n_answered`` counts the requests
    served while the candidate model was live.
    """
    tables = Tables(spark, data_dir)
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    registry.promote("current", tables.saved_models["current"])
    popular_movies = lists.publish_popular_movies(
        tables.ratings, tables.movies, create_scratch_warehouse(spark)
    )
    chunks = _split_messages(tables.messages, 6)
    serving_consumer = _create_continuous_consumer(spark, "serving")
    refit_consumer = create_scratch_consumer(spark, "refit")
    with serving.serve_live_model(
        topic, registry, serving_consumer, default_list=lambda: popular_movies
    ) as serving_job:

        def serve_chunks(*indices: int) -> None:
            topic.send(
                union_all(chunks[i] for i in indices), f"from-sixth-{indices[0]}"
            )
            serving_job.catch_up()

        for before_refit, during_refit in (((0, 1), 2), ((3,), 4)):
            serve_chunks(*before_refit)
            refit_job = retraining.retrain(
                topic,
                tables.ratings,
                registry,
                refit_consumer,
                on_refit=partial(serve_chunks, during_refit),
            )
            decisions = refit_job.finish()
        serve_chunks(5)
    by_model = serving_job.result().groupBy(col("model_name").alias("candidate_model"))
    served_counts = by_model.agg(count_distinct("message_id").alias("n_answered"))
    report = decisions.join(served_counts, "candidate_model", "left").fillna(
        0, "n_answered"
    )
    return report.select(*decisions.columns, "n_answered")


def stream_recommendation_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache each requesting user's recommendations, request count and latest message in a keyed store.

    The application can look up a returning user's recommendations by key. The latest message is determined by event
    time (``sent_at``), not arrival time.
    """
    tables = Tables(spark, data_dir)
    cache = KeyedStore(
        spark,
        serving.CACHED_LISTS_SCHEMA,
        lists.LIST_KEY,
        "parquet",
        {"path": new_scratch_path(spark, "cache")},
    )
    return serving.cache_lists(
        tables.request_log, tables.model, cache, create_scratch_consumer(spark, "cache")
    ).finish()


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests from known users, from new users and without a user ID per five-second window.

    A rising share of new users indicates that retraining is needed, and malformed messages indicate a broken producer.
    """
    tables = Tables(spark, data_dir)
    return monitors.count_requests(
        tables.request_log, tables.split.train, create_scratch_consumer(spark, "load")
    ).finish()


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-rated movies per one-hour window, sliding every fifteen minutes.

    Windows use event time, so late messages are still counted in the correct windows.
    """
    return monitors.rank_trending(
        Tables(spark, data_dir).request_log, create_scratch_consumer(spark, "trends")
    ).finish()


def stream_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's hourly coverage and RMSE on the streamed ratings.

    Messages contain actual ratings, so they serve as ground truth for online evaluation.
    """
    tables = Tables(spark, data_dir)
    return monitors.monitor_rmse(
        tables.request_log, tables.model, create_scratch_consumer(spark, "errors")
    ).finish()


def stream_approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly and cumulative number of distinct users.

    Sketches keep the cost per hour constant, with an error of about 1%. ``n_requests`` is exact.
    """
    request_log = Tables(spark, data_dir).request_log
    return monitors.count_active_users(
        request_log, create_scratch_consumer(spark, "audience")
    ).finish()


def stream_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default recommendation list computed from both warehouse and streamed ratings.

    The list is replaced after each micro-batch. ``n_streamed`` is the portion of ``n_ratings`` from the stream.
    """
    tables = Tables(spark, data_dir)
    consumer = create_scratch_consumer(spark, "popular")
    return feedback.refresh_default_list(
        tables.request_log, tables.ratings, tables.movies, consumer
    ).finish()


def stream_upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user and movie across the warehouse and the stream.

    This is the input for the next training run. ``message_id`` is null where the warehouse row is still the latest.
    """
    tables = Tables(spark, data_dir)
    return feedback.upsert_ratings(
        tables.request_log, tables.ratings, create_scratch_consumer(spark, "ratings")
    ).finish()


def stream_fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in users missing from the saved model using their streamed ratings, and return their factors.

    New users can then get personalized recommendations within one micro-batch of their first rating, without waiting
    for the next training run.
    """
    tables = Tables(spark, data_dir)
    user_factors = feedback.fold_in_users(
        tables.request_log, tables.model, create_scratch_consumer(spark, "fold-in")
    ).finish()
    return user_factors.select(
        "user_id", posexplode("features").alias("dim", "factor"), "n_ratings"
    )


def stream_recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often users rate a movie within an hour of its recommendation, by list type and position.

    This shows whether personalized lists outperform the most-rated movies with real users. Each recommendation in a
    response counts as an impression and is matched to the first subsequent rating by event time.
    """
    tables = Tables(spark, data_dir)
    consumer = create_scratch_consumer(spark, "uptake")
    popular_movies = lists.publish_popular_movies(
        tables.split.train, tables.movies, create_scratch_warehouse(spark)
    )
    personal_lists = serving.build_personal_lists(
        tables.model.for_users(tables.split.train), tables.movies
    )
    return uptake.monitor_uptake(
        tables.request_log, personal_lists, lambda: popular_movies, consumer
    ).finish()


def _run_serving_job(spark: SparkSession, tables: Tables, topic: Topic) -> DataFrame:
    train = tables.split.train
    consumer = create_scratch_consumer(spark, "serving")
    popular_movies = lists.publish_popular_movies(
        train, tables.movies, create_scratch_warehouse(spark)
    )
    return serving.serve_lists(
        topic,
        tables.model.for_users(train),
        tables.movies,
        lambda: popular_movies,
        consumer,
    ).finish()


def _create_continuous_consumer(spark: SparkSession, name: str) -> Consumer:
    """Create a consumer that processes messages as soon as they arrive and runs until stopped."""
    return Consumer(
        spark, new_scratch_path(spark, "consumers"), name, interval="0 seconds"
    )


def _split_messages(messages: DataFrame, n_chunks: int) -> list[DataFrame]:
    """Split the messages into consecutive chunks of near-equal size, ordered by ``message_id``."""
    order = TotalOrder(messages, ["message_id"])
    boundaries = [order.size * i // n_chunks for i in range(n_chunks + 1)]
    order.locate(boundaries)
    return [order.slice(start, stop) for start, stop in pairwise(boundaries)]
