"""Streaming conversion metrics: how often recommended movies (offers) are rated soon after being served.

A rating can arrive before its offer, and either can be arbitrarily late. Both are therefore stored, and each
micro-batch recomputes the totals for only the users and hours it affects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from matinee.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    epoch_seconds,
    interval_start,
)
from matinee.operators.joins import lookup_join
from matinee.operators.ranking import latest_per_key
from matinee.operators.requests import answer_requests, decode_messages, parse_requests
from matinee.sources.bucketed import LookupTable
from matinee.sources.topics import Topic
from matinee.streaming.consumer import Consumer, StreamJob
from matinee.support.frames import cached

_EVENTS_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, sent_at TIMESTAMP_NTZ, message_id BIGINT, route STRING, place INT, "
    "rating DOUBLE, hour BIGINT"
)
_TOTALS_KEY = ["user_id", "hour", "route", "place"]
_TOTALS_SCHEMA = "user_id BIGINT, hour BIGINT, route STRING, place INT, n_offers BIGINT, n_taken BIGINT, stars DOUBLE, batch BIGINT"


def monitor_uptake(
    topic: Topic,
    personal_lists: LookupTable,
    default_list: Callable[[], DataFrame],
    consumer: Consumer,
) -> StreamJob:
    """Track offers, conversions (rated within an hour), converting users and mean rating per route and place."""
    events = consumer.table("events", _EVENTS_SCHEMA)
    totals = consumer.table(
        "totals", _TOTALS_SCHEMA, lambda df: latest_per_key(df, _TOTALS_KEY, ["batch"])
    )

    def upsert_totals(affected_events: DataFrame, batch_id: int) -> None:
        hourly_totals = (
            with_next_rating(affected_events)
            .groupBy(_TOTALS_KEY)
            .agg(
                count("*").alias("n_offers"),
                count("rating").alias("n_taken"),
                F.sum("rating").alias("stars"),
            )
        )
        totals.add(
            hourly_totals.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
        )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        common_cols = ["user_id", "movie_id", "sent_at", "message_id"]
        with cached(parse_requests(messages)) as requests:
            offers = answer_requests(
                requests, personal_lists.near(requests), default_list(), "sent_at"
            )
            ratings = (
                decode_messages(messages)
                .filter("is_valid")
                .select(*common_cols, "rating")
            )
            new_events = offers.select(*common_cols, "route", "place").unionByName(
                ratings, allowMissingColumns=True
            )
            events.add(
                new_events.withColumn("hour", _window_start(SECONDS_PER_HOUR)), batch_id
            )

            # Every event in the current batch is affected, so only events from earlier batches need a lookup.
            batch_events = events.read(since=batch_id).filter("hour IS NOT NULL")
            if batch_id == 0:
                upsert_totals(batch_events, batch_id)
            else:
                with cached(_get_affected_hours(requests)) as affected_hours:
                    upsert_totals(
                        batch_events.unionByName(
                            _filter_affected_events(
                                events.read(before=batch_id), affected_hours
                            )
                        ),
                        batch_id,
                    )

    return StreamJob(
        consumer.for_each_batch(topic.stream(), process_batch, [events, totals]),
        lambda: _summarize_uptake(totals.read()),
    )


def with_next_rating(events: DataFrame) -> DataFrame:
    """Return the offers in ``events``, each with the first ``rating`` for its user and movie in the following hour.

    The window over offers is partitioned by minute to avoid skew from highly active users. To match across
    partitions, the first rating of each minute is replicated to the preceding minutes: back to the previous minute
    with a rating in the same hour, or for a full hour if there is none.
    """
    key_cols = ["user_id", "movie_id"]
    minute = col("minute")
    events = events.withColumn("minute", _window_start(SECONDS_PER_MINUTE))
    offers = events.filter("route IS NOT NULL")
    ratings = events.filter("route IS NULL")
    ratings = ratings.join(offers.select(key_cols).distinct(), key_cols, "left_semi")
    ratings = ratings.select(
        *key_cols, minute, struct("sent_at", "message_id", "rating").alias("next")
    )

    hour_window = Window.partitionBy(
        *key_cols, interval_start(minute, SECONDS_PER_HOUR)
    ).orderBy("next")
    ratings = ratings.withColumn(
        "earlier", greatest(lag(minute).over(hour_window), minute - SECONDS_PER_HOUR)
    )
    minutes = explode(sequence("earlier", minute, lit(SECONDS_PER_MINUTE))).alias(
        "minute"
    )
    timeline = offers.unionByName(
        ratings.select(*key_cols, minutes, "next", "next.sent_at"),
        allowMissingColumns=True,
    )

    # Sort descending with offers before ratings on timestamp ties, so an offer matches only strictly later ratings.
    desc_window = Window.partitionBy(*key_cols, minute).orderBy(
        desc("sent_at"), col("route").isNull()
    )
    offers_with_next = timeline.withColumn(
        "next", F.min("next").over(desc_window)
    ).filter("route IS NOT NULL")
    return offers_with_next.withColumn(
        "rating",
        expr("IF(next.sent_at <= sent_at + INTERVAL 1 HOUR, next.rating, NULL)"),
    )


def _get_affected_hours(requests: DataFrame) -> DataFrame:
    """Return each user's range of hours whose totals may change. A rating can match offers from the previous hour."""
    hour = _window_start(SECONDS_PER_HOUR)
    return requests.groupBy("user_id").agg(
        (F.min(hour) - SECONDS_PER_HOUR).alias("first_hour"),
        F.max(hour).alias("last_hour"),
    )


def _filter_affected_events(events: DataFrame, affected_hours: DataFrame) -> DataFrame:
    """Return the offers in ``affected_hours`` and the ratings that could match them, up to one hour later."""
    min_hour, max_hour = affected_hours.agg(
        F.min("first_hour"), F.max("last_hour") + SECONDS_PER_HOUR
    ).first()
    user_events = lookup_join(
        events.filter(col("hour").between(min_hour, max_hour)),
        affected_hours,
        "user_id",
        "inner",
    )
    in_range = f"hour BETWEEN first_hour AND last_hour + IF(route IS NULL, {SECONDS_PER_HOUR}, 0)"
    return user_events.filter(in_range).select(events.columns)


def _summarize_uptake(totals: DataFrame) -> DataFrame:
    return totals.groupBy("route", "place").agg(
        F.sum("n_offers").alias("n_offers"),
        F.sum("n_taken").alias("n_taken"),
        count_distinct(when(col("n_taken") > 0, col("user_id"))).alias("n_takers"),
        try_divide(F.sum("stars"), F.sum("n_taken")).alias("mean_rating"),
    )


def _window_start(seconds: int) -> Column:
    return interval_start(epoch_seconds(col("sent_at")), seconds)
