"""CLI commands for streaming jobs, which run until stopped or until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from matinee.cli.options import (
    CONSUMER_OPTIONS,
    DELIVERY_OPTION,
    LIST_LENGTH_OPTION,
    MODEL_OPTION,
    REGISTRY_OPTION,
    STORE_OPTIONS,
    TOPIC_OPTIONS,
    WAREHOUSE_OPTIONS,
    Call,
    CommandRegistry,
    option,
)
from matinee.operators.parsing import FEEDS
from matinee.streaming import feedback, landing, monitors, retraining, serving, uptake
from matinee.support.scratch import materialize

command = CommandRegistry()

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
_STREAM_OPTIONS = TOPIC_OPTIONS | CONSUMER_OPTIONS
_DEFAULT_LIST_OPTIONS = option(
    "--default-list",
    "warehouse table with the list for unknown users",
    default="popular_movies",
) | option("--refreshed-by", "refresh-popular consumer whose list to follow instead")


@command(_STREAM_OPTIONS)
def land(call: Call) -> DataFrame:
    """Persist every raw message from a topic exactly once."""
    return landing.land_messages(call.topic, call.consumer).finish()


@command(
    option("feed", "what the files hold", choices=_FEEDS_BY_NAME)
    | DELIVERY_OPTION
    | CONSUMER_OPTIONS
)
def load_files(call: Call) -> DataFrame:
    """Incrementally ingest a feed, loading each file once as it arrives."""
    return landing.load_files(
        call.delivery, _FEEDS_BY_NAME[call.args.feed], call.consumer
    ).finish()


@command(
    _STREAM_OPTIONS
    | WAREHOUSE_OPTIONS
    | MODEL_OPTION
    | LIST_LENGTH_OPTION
    | _DEFAULT_LIST_OPTIONS
)
def serve(call: Call) -> DataFrame:
    """Serve personalized recommendations to training users and the default list to all other users."""
    model = call.model.for_users(call.table("train"))
    job = serving.serve_lists(
        call.topic,
        model,
        call.catalog,
        _make_default_list_loader(call),
        call.consumer,
        call.args.length,
    )
    return job.finish()


@command(
    _STREAM_OPTIONS
    | WAREHOUSE_OPTIONS
    | REGISTRY_OPTION
    | LIST_LENGTH_OPTION
    | _DEFAULT_LIST_OPTIONS
)
def serve_live(call: Call) -> DataFrame:
    """Serve recommendations from the current live model, falling back to the default list for unknown users."""
    job = serving.serve_live_model(
        call.topic,
        call.registry,
        call.consumer,
        call.args.length,
        _make_default_list_loader(call),
    )
    return job.finish()


@command(_STREAM_OPTIONS | MODEL_OPTION | STORE_OPTIONS | LIST_LENGTH_OPTION)
def cache(call: Call) -> DataFrame:
    """Cache each requesting user's recommendations in a keyed store."""
    store = call.list_store(serving.CACHED_LISTS_SCHEMA)
    return serving.cache_lists(
        call.topic, call.model, store, call.consumer, call.args.length
    ).finish()


@command(
    _STREAM_OPTIONS
    | WAREHOUSE_OPTIONS
    | REGISTRY_OPTION
    | option("--interval", "time between refits", default="6 hours")
    | option(
        "--min-common",
        "held-out ratings that both models must score",
        type=int,
        default=retraining.MIN_COMMON_ROWS,
    )
)
def retrain(call: Call) -> DataFrame:
    """Refit the live model once per interval, and promote the result if it is better."""
    ratings_df = call.table("ratings")
    min_common = call.args.min_common
    return retraining.retrain(
        call.topic, ratings_df, call.registry, call.consumer, min_common=min_common
    ).finish()


@command(
    _STREAM_OPTIONS
    | WAREHOUSE_OPTIONS
    | option(
        "--buckets",
        "parts of the table that are compacted in turn",
        type=int,
        default=feedback.RATING_BUCKETS,
    )
)
def collect_ratings(call: Call) -> DataFrame:
    """Merge warehouse and streamed ratings, keeping the latest rating per user and movie."""
    return feedback.upsert_ratings(
        call.topic, call.table("ratings"), call.consumer, call.args.buckets
    ).finish()


@command(_STREAM_OPTIONS | WAREHOUSE_OPTIONS | LIST_LENGTH_OPTION)
def refresh_popular(call: Call) -> DataFrame:
    """Keep the list of most-rated movies up to date with streamed ratings."""
    ratings_df = call.table("ratings")
    return feedback.refresh_default_list(
        call.topic, ratings_df, call.catalog, call.consumer, call.args.length
    ).finish()


@command(_STREAM_OPTIONS | MODEL_OPTION)
def fold_in(call: Call) -> DataFrame:
    """Compute factors for cold-start users from their streamed ratings."""
    return feedback.fold_in_users(call.topic, call.model, call.consumer).finish()


@command(_STREAM_OPTIONS | WAREHOUSE_OPTIONS)
def watch_load(call: Call) -> DataFrame:
    """Count requests from known, new and unidentified users per five-second window."""
    return monitors.count_requests(
        call.topic, call.table("train"), call.consumer
    ).finish()


@command(_STREAM_OPTIONS | LIST_LENGTH_OPTION)
def watch_trends(call: Call) -> DataFrame:
    """Rank the most-rated movies over a one-hour window that slides every fifteen minutes."""
    return monitors.rank_trending(
        call.topic, call.consumer, k=call.args.length
    ).finish()


@command(_STREAM_OPTIONS | MODEL_OPTION)
def watch_error(call: Call) -> DataFrame:
    """Monitor a model's hourly coverage and RMSE on streamed ratings."""
    return monitors.monitor_rmse(call.topic, call.model, call.consumer).finish()


@command(_STREAM_OPTIONS)
def watch_users(call: Call) -> DataFrame:
    """Estimate hourly and cumulative distinct user counts."""
    return monitors.count_active_users(call.topic, call.consumer).finish()


@command(
    _STREAM_OPTIONS
    | WAREHOUSE_OPTIONS
    | MODEL_OPTION
    | LIST_LENGTH_OPTION
    | _DEFAULT_LIST_OPTIONS
)
def watch_uptake(call: Call) -> DataFrame:
    """Monitor how often users go on to rate movies recommended by the serve command."""
    personalized_recs = serving.build_personal_lists(
        call.model.for_users(call.table("train")), call.catalog, call.args.length
    )
    return uptake.monitor_uptake(
        call.topic, personalized_recs, _make_default_list_loader(call), call.consumer
    ).finish()


def _make_default_list_loader(call: Call) -> Callable[[], DataFrame]:
    """Return a default list loader. A warehouse table is snapshotted because a batch job may overwrite it mid-stream."""
    if call.args.refreshed_by:
        return feedback.get_default_list_table(
            replace(call.consumer, name=call.args.refreshed_by)
        ).read
    snapshot_df = materialize(call.table(call.args.default_list), "default-list")
    return lambda: snapshot_df
