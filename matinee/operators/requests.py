"""Serialization of ratings as messages, and parsing, routing and answering of recommendation requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    convert_timezone,
    desc,
    inline,
    lit,
    localtimestamp,
    struct,
    when,
)

from matinee import schemas
from matinee.functions.messages import (
    split_message_fields,
    format_rating_message,
    requester,
)
from matinee.functions.times import epoch_seconds
from matinee.operators.joins import add_membership_flag, lookup_join
from matinee.operators.ordering import add_row_numbers
from matinee.operators.parsing import with_typed_fields
from matinee.operators.time_split import RATING_COLUMNS, TIME_ORDER

KNOWN = "known"
NEW = "new"
UNREADABLE = "unreadable"
PERSONAL, DEFAULT = "personal", "default"

_LIST_ENTRIES_TYPE = (
    "ARRAY<STRUCT<place: INT, movie_id: BIGINT, score: DOUBLE, title: STRING>>"
)


def encode_ratings(ratings: DataFrame, message_key: str) -> DataFrame:
    """Serialize each rating as a message, assigning ``message_id`` from the newest rating to the oldest."""
    return add_row_numbers(
        ratings, [desc(name) for name in TIME_ORDER], "message_id"
    ).select(
        "message_id",
        lit(message_key).alias("msg_key"),
        format_rating_message(*map(col, RATING_COLUMNS)).alias("msg_value"),
        convert_timezone(None, lit("UTC"), localtimestamp()).alias("sent_at"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the parsed ``user_id``, ``movie_id`` and ``rating``, which are null unless all parse."""
    parsed = with_typed_fields(
        messages, split_message_fields(col("msg_value")), schemas.SPLIT_RATINGS
    )
    return parsed.withColumns(
        {name: when(col("is_valid"), col(name)) for name in RATING_COLUMNS}
    )


def extract_ratings(messages: DataFrame) -> DataFrame:
    """Return the ratings in valid messages with their ``message_id``, using ``sent_at`` as the rating timestamp."""
    valid_messages = decode_messages(messages).filter("is_valid")
    return valid_messages.select(
        *RATING_COLUMNS, epoch_seconds(col("sent_at")).alias("rated_at"), "message_id"
    )


def get_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that cannot be parsed as a rating, unchanged."""
    return decode_messages(messages).filter(~col("is_valid")).select(*messages.columns)


def parse_requests(messages: DataFrame) -> DataFrame:
    """Return ``message_id``, ``sent_at`` and ``user_id`` for the messages with a parseable user id."""
    user_id = requester(col("msg_value")).alias("user_id")
    return messages.select("message_id", "sent_at", user_id).filter(
        col("user_id").isNotNull()
    )


def get_unparseable_requests(messages: DataFrame) -> DataFrame:
    """Return the messages whose user id cannot be parsed, unchanged."""
    return messages.filter(requester(col("msg_value")).isNull())


def route_messages(messages: DataFrame, known_users: DataFrame) -> DataFrame:
    """Add ``user_id`` and a ``route`` of known, new or unreadable. ``known_users`` must be unique by ``user_id``."""
    requests = messages.withColumn("user_id", requester(col("msg_value"))).drop(
        "msg_key", "msg_value"
    )
    route = (
        when(col("user_id").isNull(), UNREADABLE)
        .when(col("is_known"), KNOWN)
        .otherwise(NEW)
    )
    return (
        add_membership_flag(requests, known_users, "user_id", "is_known")
        .withColumn("route", route)
        .drop("is_known")
    )


def answer_requests(
    requests: DataFrame,
    recs_with_titles: DataFrame,
    default_list: DataFrame,
    *keep_cols: str,
) -> DataFrame:
    """Answer each request with the user's personalized recommendations, falling back to the default list.

    Returns one row per request and rank, passing through the request's ``keep_cols``.
    """
    joined = lookup_join(
        requests.select("message_id", "user_id", *keep_cols),
        recs_with_titles,
        "user_id",
    )
    is_personalized = col("place").isNotNull()
    personalized_entry = array(struct("place", "movie_id", "score", "title"))
    return joined.select(
        "message_id",
        "user_id",
        *keep_cols,
        when(is_personalized, PERSONAL).otherwise(DEFAULT).alias("route"),
        inline(
            when(is_personalized, personalized_entry).otherwise(
                _default_list_literal(default_list)
            )
        ),
    )


def _default_list_literal(default_list: DataFrame) -> Column:
    """Return the default list as an array literal. It is as short as one user's list, so it is safe to collect."""
    entries = default_list.select("place", "movie_id", lit(None), "title").collect()
    return array(*(struct(*map(lit, entry)) for entry in entries)).cast(
        _LIST_ENTRIES_TYPE
    )
