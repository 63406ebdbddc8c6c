"""Tests that streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

import os
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path
from threading import Event

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from matinee import schemas
from matinee.operators import parsing
from matinee.sources import bucketed
from matinee.sources.deliveries import TextDelivery
from matinee.sources.models import ModelRegistry, SavedModel
from matinee.sources.topics import FolderTopic
from matinee.sources.versioned import VersionedTable
from matinee.streaming import landing, retraining, serving, uptake
from matinee.streaming.consumer import Consumer
from matinee.support.sizing import estimate_size_bytes, fits_broadcast
from tests.helpers import (
    assert_rows,
    create_df,
    physical_plan,
    collect_rows,
    fetch_sql_rows,
    write_files,
)


def default_list(spark, movie_id=1):
    return create_df(
        spark, schemas.DEFAULT_LIST, [(2, movie_id, "Ferry, The (1999)", 9)]
    )


def serve(topic, tables, consumer):
    return serving.serve_lists(
        topic, tables.model, tables.movies, lambda: default_list(topic.spark), consumer
    )


def watch_uptake(topic, tables, consumer):
    personal_lists = serving.build_personal_lists(tables.model, tables.movies)
    return uptake.monitor_uptake(
        topic, personal_lists, lambda: default_list(topic.spark), consumer
    )


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def consumer(spark, tmp_path):
    return Consumer(
        spark, str(tmp_path / "state"), "job", until_caught_up=True, compact_every=2
    )


@pytest.fixture
def standing(consumer):
    return replace(
        consumer, name="standing", interval="0 seconds", until_caught_up=False
    )


@pytest.fixture
def registry(spark, tmp_path, odd):
    model_registry = ModelRegistry(spark, str(tmp_path / "registry"))
    model_registry.promote("current", odd.saved_models["current"])
    return model_registry


def split_out_of_order(messages_df, n_splits):
    """Split messages by a hash of their ID, so the splits follow neither log order nor event time."""
    return [
        messages_df.filter(pmod(F.hash("message_id"), lit(n_splits)) == index)
        for index in range(n_splits)
    ]


def drop_last_commit(consumer):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(consumer.path("position"), "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink()


def test_only_batches_of_unknown_size_are_cached(spark, odd, consumer):
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 3).load()
    )
    batch_properties = []

    def record_batch_properties(batch_df, _):
        batch_properties.append(
            ("InMemoryTableScan" in physical_plan(batch_df), fits_broadcast(batch_df))
        )

    for name, stream in {
        "files": odd.request_log.stream(),
        "broker": rate_stream,
    }.items():
        replace(consumer, name=name).for_each_batch(
            stream, record_batch_properties
        ).awaitTermination()
    assert batch_properties == [(False, True), (True, True)]


def test_restart_without_new_messages_is_idempotent(odd, consumer):
    for _ in range(2):
        assert_rows(
            landing.land_messages(odd.request_log, consumer).finish(),
            collect_rows(odd.messages),
        )


@pytest.mark.parametrize(
    "options", [{}, {"latestFirst": "false"}, {"MAXFILESPERTRIGGER": "50"}]
)
def test_ingests_message_files_with_old_modification_times(
    odd, topic, consumer, options
):
    topic, (recent_df, old_df) = replace(topic, options=options), split_out_of_order(
        odd.messages, 2
    )
    assert (
        sum(name.lower().endswith("pertrigger") for name in topic.stream_options) == 1
    )
    topic.send(recent_df, "recent")
    landing.land_messages(topic, consumer).finish()
    topic.send(old_df, "old")
    for file in Path(topic.path, "old").iterdir():
        os.utime(file, (1, 1))
    assert_rows(
        landing.land_messages(topic, consumer).finish(), collect_rows(odd.messages)
    )


def test_loads_each_file_exactly_once_regardless_of_age(spark, tmp_path, consumer):
    # The malformed line is synthetic test data.
    inbox = TextDelivery(
        spark,
        write_files(tmp_path / "inbox", {"ratings/b.csv": ["1,2,3.0,4", "broken"]}),
    )
    landing.load_files(inbox, parsing.RATINGS, consumer).finish()
    drop_last_commit(consumer)
    write_files(tmp_path / "inbox", {"ratings/a.csv": ["1,2,3.0,4", "5,6,0.5,7"]})
    os.utime(tmp_path / "inbox/ratings/a.csv", (1, 1))
    loaded_df = landing.load_files(inbox, parsing.RATINGS, consumer).finish()
    assert_rows(loaded_df, [(1, 2, 3.0, 4), (1, 2, 3.0, 4), (5, 6, 0.5, 7)])
    assert_rows(
        consumer.table("quarantine", schemas.QUARANTINE).read(),
        [("ratings", "b.csv", "broken", "malformed")],
    )


def test_quarantined_lines_keep_source_file_name(
    spark, odd, odd_dir, tmp_path, consumer
):
    inbox = TextDelivery(spark, str(tmp_path / "inbox"))
    inbox.receive(
        parsing.RATINGS, odd.delivery.numbered_lines(parsing.RATINGS), whole_files=True
    )
    landing.load_files(inbox, parsing.RATINGS, consumer).finish()
    bad_rows = fetch_sql_rows(
        odd_dir, "quarantine_bad_lines", "feed, file_name, raw_line, reason"
    )
    assert_rows(
        consumer.table("quarantine", schemas.QUARANTINE).read(),
        [row for row in bad_rows if row[0] == "ratings"],
    )


def test_running_server_picks_up_default_list_updates(spark, odd, topic, standing):
    versions = iter(
        [default_list(spark, 1), default_list(spark).limit(0), default_list(spark, 3)]
    )
    with serving.serve_lists(
        topic, odd.model, odd.movies, lambda: next(versions), standing
    ) as job:
        for message_id in range(3):
            topic.send(
                create_df(
                    spark, schemas.MESSAGES, [(message_id, None, "907|1|4", None)]
                ),
                f"request-{message_id}",
            )
            job.catch_up()
    responses_df = job.result().select(
        "message_id", "route", "place", "movie_id", "score"
    )
    assert_rows(responses_df, [(0, "default", 2, 1, None), (2, "default", 2, 3, None)])


def test_batch_replayed_after_model_promotion_keeps_original_responses(
    odd, registry, topic, consumer
):
    earlier_df, later_df = split_out_of_order(odd.messages, 2)
    registry.promote("old", odd.saved_models["old"])
    topic.send(earlier_df, "earlier")
    original_responses = collect_rows(
        serving.serve_live_model(topic, registry, consumer).finish()
    )
    drop_last_commit(consumer)
    registry.promote("current", odd.saved_models["current"])
    topic.send(later_df, "later")
    responses_df = serving.serve_live_model(topic, registry, consumer).finish()
    assert_rows(
        responses_df.join(earlier_df, "message_id", "left_semi"), original_responses
    )
    assert_rows(
        responses_df.join(later_df, "message_id", "left_semi")
        .select("model_name")
        .distinct(),
        [("current",)],
    )


def test_small_batch_lookup_prunes_buckets_by_user(spark, odd, monkeypatch):
    monkeypatch.setattr(
        bucketed, "BUCKET_BYTES", estimate_size_bytes(odd.model.users) // 10
    )
    lookup = serving.build_personal_lists(odd.model, odd.movies)
    user_df = odd.model.users.orderBy("user_id").limit(1)
    pruned_df = lookup.near(user_df)
    assert "PartitionFilters: [isnotnull(bucket" in physical_plan(pruned_df)
    assert (
        pruned_df.join(user_df, "user_id").count()
        == 5
        <= pruned_df.count()
        < lookup.near(odd.model.users).count() / 3
    )


def test_model_is_loaded_once_and_responses_are_compacted(
    odd, registry, topic, standing, monkeypatch
):
    original_load, loaded = SavedModel.load, []
    monkeypatch.setattr(
        SavedModel,
        "load",
        lambda self, spark: loaded.append(self) or original_load(self, spark),
    )
    with serving.serve_live_model(topic, registry, standing) as job:
        for index, messages_df in enumerate(split_out_of_order(odd.messages, 3)):
            topic.send(messages_df, f"part-{index}")
            job.catch_up()
    assert loaded == [odd.saved_models["current"]]
    assert {Path(file).parent.name for file in job.result().inputFiles()} == {
        "000000001-pack",
        "000000002-changes",
    }


def test_upserts_are_merged_one_bucket_at_a_time(spark, tmp_path):
    schema = "id BIGINT, amount BIGINT"
    expected = dict.fromkeys(range(30), 0)
    table = bucketed.UpsertTable(
        spark, str(tmp_path), schema, ["id"], ["amount"], n_buckets=3
    )
    table.begin(create_df(spark, schema, expected.items()))
    for version in range(4):
        changes = dict.fromkeys(range(8 * version, 8 * version + 12), version + 1)
        table.add(create_df(spark, schema, [*changes.items(), (0, -1)]), version)
        table.compact()
        assert_rows(table.read(), (expected := expected | changes).items())
    assert all(
        spark.read.parquet(str(bucket_dir)).count() < 20
        for bucket_dir in tmp_path.glob("*-buckets/*-*")
    )
    assert (
        len(
            {Path(file).parent for file in table.read().inputFiles() if "/log/" in file}
        )
        == 2
    )


def test_offer_matches_first_strictly_later_rating_within_one_hour(
    spark, odd, topic, consumer
):
    seconds_and_values = [
        *((0, "907"), (0, "907|1|1"), (3600, "907|1|2"), (3600, "907|1|9")),
        *((0, "908"), (3600.000001, "908|1|9")),
        *((3599, "909"), (3599.5, "909|2|9"), (3601, "909|1|4")),
    ]
    for message_id, (seconds, value) in reversed(list(enumerate(seconds_and_values))):
        message = (
            message_id,
            None,
            value,
            datetime(2025, 3, 9) + timedelta(seconds=seconds),
        )
        topic.send(
            create_df(spark, schemas.MESSAGES, [message]).coalesce(1),
            f"message-{message_id}",
        )
    job = watch_uptake(
        replace(topic, options={"maxFilesPerTrigger": "7"}), odd, consumer
    )
    assert_rows(job.finish(), [("default", 2, 9, 4, 2, 3.0)])


def test_uptake_joins_ratings_to_offers_once_without_rereading_current_batch(
    odd, consumer, monkeypatch
):
    plans, original_add = {}, VersionedTable.add

    def capture_plan_and_add(table, df, version):
        plans[Path(table.path).name] = physical_plan(df)
        original_add(table, df, version)

    monkeypatch.setattr(VersionedTable, "add", capture_plan_and_add)
    watch_uptake(odd.request_log, odd, consumer).finish()
    assert (plans["totals"].count("FileScan"), plans["totals"].count("Join ")) == (3, 1)


@pytest.mark.parametrize("cuts", [(0, 10), (0, 0, 3, 5, 10)])
def test_uptake_counts_duplicate_messages_and_skips_missing_timestamp_or_value(
    spark, odd, topic, consumer, cuts
):
    # Synthetic (message ID, seconds, value) records covering duplicate, incomplete and malformed messages.
    records = [
        *((1, 0, "907"), (1, 0, "907"), (2, 3700, "907|1|5")),
        *((3, None, "907|1|1"), (4, 5, None)),
        *(
            (5, 5, ""),
            (6, 130, "907|1|4"),
            (None, 130, "907|1|2"),
            (7, 150, "907|1|3"),
            (8, None, "908"),
        ),
    ]
    timestamps = {
        seconds: datetime(2025, 3, 9) + timedelta(seconds=seconds)
        for seconds in (0, 5, 130, 150, 3700)
    }
    messages = [
        (message_id, None, value, timestamps.get(seconds))
        for message_id, seconds, value in records
    ]
    for start, stop in pairwise(cuts):
        topic.send(
            create_df(spark, schemas.MESSAGES, messages[start:stop]).coalesce(1),
            f"until-{stop}",
        )
    job = watch_uptake(
        replace(topic, options={"maxFilesPerTrigger": "1"}), odd, consumer
    )
    assert_rows(job.finish(), [("default", 2, 6, 5, 1, (2 + 2 + 3 + 3 + 5) / 5)])


@pytest.mark.parametrize(
    ("min_common", "live_after"), [(1, "job-1"), (1000, "current")]
)
def test_promotes_retrained_model_once_and_only_with_enough_evaluation_data(
    spark, odd, odd_dir, registry, consumer, min_common, live_after
):
    def run_retraining():
        return retraining.retrain(
            odd.request_log, odd.ratings, registry, consumer, min_common=min_common
        ).finish()

    run_retraining()
    drop_last_commit(consumer)
    [decision], (name, saved_model) = run_retraining().collect(), registry.live()
    assert decision.candidate_rmse < decision.live_rmse and (
        decision.live_model,
        name,
    ) == ("current", live_after)
    assert odd.model.users.join(
        saved_model.load(spark).users, "user_id", "left_anti"
    ).isEmpty()

    ratings = [
        rating
        for table in ("ratings", "valid_messages")
        for (rating,) in fetch_sql_rows(odd_dir, table, "rating")
    ]
    n_in_range = sum(0.5 <= rating <= 5 for rating in ratings)
    assert (
        decision.n_train + decision.n_holdout + decision.n_unused == n_in_range
        and decision.n_unused <= 1
    )
    assert (
        n_in_range + decision.n_quarantined
        == odd.ratings.count() + odd.messages.count()
    )


def test_requests_are_served_during_retraining(
    odd, registry, topic, consumer, standing
):
    (earlier_df, later_df), refit_started, resume_refit = (
        split_out_of_order(odd.messages, 2),
        Event(),
        Event(),
    )
    topic.send(earlier_df, "earlier")

    def block_refit():
        refit_started.set()
        resume_refit.wait(300)

    with serving.serve_live_model(topic, registry, standing) as server:
        trainer = retraining.retrain(
            topic, odd.ratings, registry, consumer, on_refit=block_refit
        )
        assert refit_started.wait(300)
        topic.send(later_df, "later")
        server.catch_up()
        decision_pending = trainer.result().isEmpty()
        resume_refit.set()
        assert decision_pending and trainer.finish().count() == 1
    assert not server.result().join(later_df, "message_id", "left_semi").isEmpty()
