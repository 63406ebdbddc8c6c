"""Jobs that monitor the request stream over event-time windows.

Messages can arrive arbitrarily late, so no watermark could safely close a window and Spark's state would grow
without bound. Instead, each batch appends its partial aggregates to a table, and reports merge them on read.
Late messages are counted in the correct window, and the queries are stateless.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
)

from matinee.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    epoch_seconds,
    interval_start,
)
from matinee.operators.evaluation import error_aggregates, rmse_from_totals
from matinee.operators.model import FactorModel
from matinee.operators.ranking import LIST_LENGTH, top_k_per_group
from matinee.operators.requests import (
    KNOWN,
    NEW,
    UNREADABLE,
    parse_requests,
    extract_ratings,
    route_messages,
)
from matinee.sources.topics import Topic
from matinee.streaming.consumer import Consumer, StreamJob
from matinee.support.scratch import materialize

_SKETCH_SIZE_BITS = 14

_Transform = Callable[[DataFrame], DataFrame]


def count_requests(
    topic: Topic, train: DataFrame, consumer: Consumer, window_seconds: int = 5
) -> StreamJob:
    """Count messages per window, split into known (training set) users, new users and unparseable user ids."""
    known_users = materialize(train.select("user_id").distinct(), "known-users")

    def aggregate_batch(messages: DataFrame) -> DataFrame:
        route_counts = (
            count_if(col("route") == route).alias(f"n_{route}")
            for route in (KNOWN, NEW, UNREADABLE)
        )
        by_window = route_messages(messages, known_users).groupBy(
            _window_start(window_seconds)
        )
        return by_window.agg(count("*").alias("n_messages"), *route_counts)

    schema = "window_start BIGINT, n_messages BIGINT, n_known BIGINT, n_new BIGINT, n_unreadable BIGINT"
    return _start_monitor(
        topic,
        consumer,
        schema,
        aggregate_batch,
        _sum_by(["window_start"]),
        lambda totals: totals,
    )


def rank_trending(
    topic: Topic,
    consumer: Consumer,
    window_seconds: int = SECONDS_PER_HOUR,
    slide_seconds: int = 15 * SECONDS_PER_MINUTE,
    k: int = LIST_LENGTH,
) -> StreamJob:
    """Rank the ``k`` most-rated movies in each sliding window.

    Each message is aggregated once, into its slide interval, rather than once per overlapping window.
    """
    if window_seconds % slide_seconds:
        raise ValueError(
            f"a window of {window_seconds} seconds is no multiple of a slide of {slide_seconds}"
        )

    def aggregate_batch(messages: DataFrame) -> DataFrame:
        slide_start = interval_start(col("rated_at"), slide_seconds).alias(
            "slide_start"
        )
        return (
            extract_ratings(messages)
            .groupBy(slide_start, "movie_id")
            .agg(count("*").alias("n_messages"))
        )

    def build_report(slide_counts: DataFrame) -> DataFrame:
        window_starts = sequence(
            col("slide_start") - (window_seconds - slide_seconds),
            "slide_start",
            lit(slide_seconds),
        )
        exploded = slide_counts.select(
            explode(window_starts).alias("window_start"), "movie_id", "n_messages"
        )
        counts = _sum_by(["window_start", "movie_id"])(exploded)
        ranked = top_k_per_group(
            counts, ["window_start"], [desc("n_messages"), "movie_id"], k
        )
        return ranked.select("window_start", "place", "movie_id", "n_messages")

    schema = "slide_start BIGINT, movie_id BIGINT, n_messages BIGINT"
    return _start_monitor(
        topic,
        consumer,
        schema,
        aggregate_batch,
        _sum_by(["slide_start", "movie_id"]),
        build_report,
    )


def monitor_rmse(
    topic: Topic,
    model: FactorModel,
    consumer: Consumer,
    window_seconds: int = SECONDS_PER_HOUR,
) -> StreamJob:
    """Report, per window, how many streamed ratings the model can score and its RMSE on them."""

    def aggregate_batch(messages: DataFrame) -> DataFrame:
        window_start = interval_start(col("rated_at"), window_seconds).alias(
            "window_start"
        )
        return (
            model.predict(extract_ratings(messages))
            .groupBy(window_start)
            .agg(*error_aggregates())
        )

    def build_report(totals: DataFrame) -> DataFrame:
        rmse = rmse_from_totals(col("total_error"), col("n_scored"))
        return totals.select(
            "window_start",
            col("n_rows").alias("n_valid"),
            "n_scored",
            rmse.alias("rmse"),
        )

    schema = "window_start BIGINT, n_rows BIGINT, n_scored BIGINT, total_error DOUBLE"
    return _start_monitor(
        topic,
        consumer,
        schema,
        aggregate_batch,
        _sum_by(["window_start"]),
        build_report,
    )


def count_active_users(
    topic: Topic, consumer: Consumer, window_seconds: int = SECONDS_PER_HOUR
) -> StreamJob:
    """Estimate per-window and cumulative distinct users with HyperLogLog sketches (0.8% standard error)."""

    def aggregate_batch(messages: DataFrame) -> DataFrame:
        sketch = hll_sketch_agg("user_id", _SKETCH_SIZE_BITS).alias("users")
        return (
            parse_requests(messages)
            .groupBy(_window_start(window_seconds))
            .agg(count("*").alias("n_requests"), sketch)
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        by_window = partials.groupBy("window_start")
        return by_window.agg(
            F.sum("n_requests").alias("n_requests"),
            hll_union_agg("users").alias("users"),
        )

    def build_report(totals: DataFrame) -> DataFrame:
        cumulative_sketch = hll_union_agg("users").over(Window.orderBy("window_start"))
        return totals.select(
            "window_start",
            "n_requests",
            hll_sketch_estimate("users").alias("approx_users"),
            hll_sketch_estimate(cumulative_sketch).alias("approx_users_so_far"),
        )

    return _start_monitor(
        topic,
        consumer,
        "window_start BIGINT, n_requests BIGINT, users BINARY",
        aggregate_batch,
        merge_partials,
        build_report,
    )


def _start_monitor(
    topic: Topic,
    consumer: Consumer,
    schema: str,
    aggregate_batch: _Transform,
    merge_partials: _Transform,
    build_report: _Transform,
) -> StreamJob:
    """Start a job that stores each batch's partial aggregates with ``schema`` and reports on the merged totals."""
    totals = consumer.table("totals", schema, merge_partials)

    def append_partials(messages: DataFrame, batch_id: int) -> None:
        totals.add(aggregate_batch(messages), batch_id)

    return StreamJob(
        consumer.for_each_batch(topic.stream(), append_partials, [totals]),
        lambda: build_report(totals.read()),
    )


def _sum_by(key_cols: Sequence[str]) -> _Transform:
    return lambda df: df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in df.drop(*key_cols).columns)
    )


def _window_start(window_seconds: int) -> Column:
    return interval_start(epoch_seconds(col("sent_at")), window_seconds).alias(
        "window_start"
    )
