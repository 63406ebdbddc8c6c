"""Batch queries that replay, decode and route messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.operators.coverage import get_distinct_ids
from matinee.operators.requests import decode_messages, route_messages
from matinee.plans import splitting
from matinee.queries.tables import Tables
from matinee.sources.topics import FolderTopic
from matinee.support.scratch import new_scratch_path


def replay_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the test ratings to a topic, numbered newest first, and read them back.

    This gives the serving jobs realistic traffic. Parallel writes do not preserve order, so consumers can sort by
    ``seq`` to restore it.
    """
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    splitting.replay_test_set(Tables(spark, data_dir).ratings, topic)
    return topic.read().select(col("message_id").alias("seq"), "msg_key", "msg_value")


def decode_request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the user, movie and rating from each logged message, and flag invalid messages.

    If any of the three fields is malformed, all three values are null.
    """
    decoded = decode_messages(Tables(spark, data_dir).messages)
    return decoded.select("message_id", "is_valid", "user_id", "movie_id", "rating")


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each logged message by whether its user id is in the training set, new or unparseable.

    Only the first field is used, since a request can be served without its rating.
    """
    tables = Tables(spark, data_dir)
    routed = route_messages(
        tables.messages, get_distinct_ids(tables.split.train, "user_id")
    )
    return routed.select("message_id", "user_id", "route")
