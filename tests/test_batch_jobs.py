"""Tests for batch job outputs, including recovery after a failure and idempotent reruns."""

from dataclasses import replace

import pytest
from pyspark.ml.recommendation import ALS

from matinee.operators.als import broadcast_solver
from matinee.operators.als.broadcast_solver import BroadcastSolver
from matinee.operators.als.fitting import AlsParams
from matinee.operators.content import infer_vectors_from_content
from matinee.operators.evaluation import error_of
from matinee.operators.model import FactorModel
from matinee.operators.parsing import FEEDS
from matinee.operators.requests import decode_messages
from matinee.operators.time_split import RATING_COLUMNS
from matinee.plans import chain, grid, ingest, splitting, training
from matinee.sources.models import ModelRegistry, SavedModel
from matinee.sources.topics import FolderTopic
from matinee.sources.warehouse import Warehouse
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    fail,
    collect_rows,
    fetch_sql_rows,
)

FAST_FIT_SETTINGS = AlsParams(rank=2, reg=0.1, iterations=2)
SMALL_GRID = grid.ParamGrid(regs=[5.0, 0.1, 9.0], iterations=[1, 3])


@pytest.fixture
def output(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_load_retry_leaves_no_partial_or_duplicate_data(
    odd_files, odd_dir, output, monkeypatch
):
    original_rows = collect_rows(
        output.publish("ratings", ingest.load(odd_files, FEEDS[0]).limit(3))
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        quarantine = ingest.quarantine
        failing_filter = "IF(feed = 'links', raise_error('stopped by the test'), true)"
        patch.setattr(
            ingest,
            "quarantine",
            lambda delivery: quarantine(delivery).filter(failing_filter),
        )
        ingest.publish_delivery(odd_files, output)
    assert_rows(output.read("ratings"), original_rows)
    assert not output.has("movies")

    assert_matches_sql(
        ingest.publish_delivery(odd_files, output), odd_dir, "etl_publish_tables"
    )
    for feed in FEEDS:
        assert_matches_sql(output.read(feed.name), odd_dir, f"load_{feed.name}")
    expected = fetch_sql_rows(odd_dir, "quarantine_bad_lines", "feed, raw_line, reason")
    assert_rows(output.read("quarantine").drop("file_name"), expected)
    assert_matches_sql(output.catalog(), odd_dir, "delivered_movies")


def test_quarantine_keeps_source_file_names_for_restored_delivery(odd, odd_dir, output):
    ingest.publish_delivery(
        odd.delivery.restore(f"{output.root}/delivery", FEEDS), output
    )
    expected = fetch_sql_rows(
        odd_dir, "quarantine_bad_lines", "feed, file_name, raw_line, reason"
    )
    assert_rows(output.read("quarantine"), expected)


def test_inferred_movie_vectors_are_appended_and_independent_of_block_size(
    spark, odd, output
):
    saved_model = SavedModel(output.root)
    model = FactorModel(odd.model.users, odd.model.movies.filter("movie_id % 3 > 0"))
    added_df = training.add_movies_by_content(model, odd.movies, odd.tags, saved_model)
    assert not added_df.isEmpty()
    assert_rows(
        saved_model.load(spark).movies,
        collect_rows(model.movies) + collect_rows(added_df.drop("nearest_id")),
        tolerance=0,
    )
    assert_rows(
        infer_vectors_from_content(
            odd.movies, odd.tags, model.movies, terms_per_block=10
        ),
        collect_rows(added_df),
    )


def test_strict_load_reports_first_bad_line_and_publishes_only_valid_files(
    odd_files, output
):
    report_df = ingest.publish_clean_files(odd_files, output).select(
        "feed", "file_name", "first_bad_line"
    )
    rejected_files = [(feed.name, "2.csv", f"{feed.header} ") for feed in FEEDS]
    assert_rows(
        report_df, rejected_files + [(feed.name, "1.csv", None) for feed in FEEDS]
    )
    for feed in FEEDS:
        assert_rows(output.read(feed.name, "file_name STRING"), [("1.csv",)] * 14)


@pytest.mark.parametrize(
    ("upsert", "table"),
    [(ingest.upsert_ratings, "ratings"), (ingest.upsert_movies, "movies")],
)
def test_upsert_is_idempotent(odd, odd_files, output, upsert, table):
    first_df, second_df = (
        upsert(odd_files, getattr(odd, table), output.root) for _ in range(2)
    )
    assert_rows(second_df.drop("outcome"), collect_rows(first_df.drop("outcome")))
    assert [
        merged_df.filter("outcome = 'inserted'").isEmpty()
        for merged_df in (first_df, second_df)
    ] == [False, True]


def test_new_split_overwrites_all_four_tables(spark, odd, output):
    splitting.publish_split(odd.ratings.union(odd.ratings), output)
    splitting.publish_split(odd.ratings, output, train_share=0.25)
    sorted_rows = brute_force.sort_by_time(collect_rows(odd.ratings))
    assert_rows(
        output.read("train"), [row[:3] for row in sorted_rows[: len(sorted_rows) // 4]]
    )
    assert_rows(
        output.read("test"),
        [row[:3] for row in sorted_rows[::-1][: len(sorted_rows) * 3 // 4]],
    )
    for name, expected in {
        "ratings_oldest_first": sorted_rows,
        "ratings_newest_first": sorted_rows[::-1],
    }.items():
        files = sorted(output.read(name).inputFiles())
        assert [
            row for file in files for row in collect_rows(spark.read.parquet(file))
        ] == expected


def test_replayed_messages_decode_to_test_ratings_newest_first(spark, odd, output):
    topic = FolderTopic(spark, output.root)
    splitting.replay_test_set(odd.ratings, topic)
    decoded_df = (
        decode_messages(topic.read()).orderBy("message_id").select(*RATING_COLUMNS)
    )
    assert collect_rows(decoded_df) == [
        row[:3] for row in reversed(brute_force.split(collect_rows(odd.ratings))[1])
    ]


def test_reloaded_model_reproduces_reported_rmse(spark, odd, output):
    saved_model = SavedModel(output.root)
    report = training.fit_and_save(
        odd.split.train, odd.split.test, saved_model, FAST_FIT_SETTINGS
    ).first()
    assert saved_model.details(spark) == {
        "rank": 2,
        "reg": 0.1,
        "iterations": 2,
        **report.asDict(),
    }
    assert error_of(saved_model.load(spark).predict(odd.split.test)) == pytest.approx(
        (report.n_scored, report.rmse)
    )


def test_spark_ml_model_reloads_in_both_formats(spark, odd, output):
    report = training.fit_and_save_spark_ml(
        odd.split.train, odd.split.test, output.root, FAST_FIT_SETTINGS
    ).first()
    for model in (
        training.load_spark_ml_model(spark, output.root),
        SavedModel(output.root).load(spark),
    ):
        assert error_of(model.predict(odd.split.test)) == pytest.approx(
            (report.n_scored, report.rmse), rel=1e-5
        )


def test_spark_ml_fit_bounds_task_size_for_skewed_user(spark, output, monkeypatch):
    ratings_df = spark.range(6000).selectExpr(
        "IF(id % 3 = 0, 77, id) AS user_id", "id % 20 AS movie_id", "4D AS rating"
    )
    pack = broadcast_solver.pack

    def pack_with_size_check(batches, *args):
        batches = list(batches)
        assert sum(map(len, batches)) < 6000 / 5
        return pack(batches, *args)

    monkeypatch.setattr(broadcast_solver, "pack", pack_with_size_check)
    monkeypatch.setattr(broadcast_solver, "_RATINGS_PER_TASK", (1000, 1000))
    monkeypatch.setattr(ALS, "fit", fail)
    assert (
        training.fit_and_save_spark_ml(
            ratings_df, ratings_df, output.root, FAST_FIT_SETTINGS
        )
        .first()
        .n_scored
        == 6000
    )


def test_tune_rank_saves_best_model_with_its_params(spark, odd, output):
    saved_model = SavedModel(output.root)
    best_run = (
        training.tune_rank(
            odd.split.train, odd.split.test, saved_model, [3, 2], iterations=2
        )
        .filter("is_best")
        .first()
    )
    assert (
        saved_model.load(spark).rank
        == saved_model.details(spark)["model_rank"]
        == best_run.model_rank
    )
    assert error_of(
        saved_model.load(spark).predict(odd.split.test)
    ).rmse == pytest.approx(best_run.test_rmse)


def test_promotes_best_model_and_prefers_earlier_model_on_tie(spark, odd, output):
    registry = ModelRegistry(spark, output.root)
    best_name = (
        training.promote_best_model(odd.saved_models, odd.split.test, registry)
        .filter("is_best")
        .first()
        .model_name
    )
    assert registry.live() == (best_name, odd.saved_models[best_name])
    training.promote_best_model(
        dict.fromkeys(["earlier", "later"], odd.saved_models["old"]),
        odd.split.test,
        registry,
    )
    assert registry.live()[0] == "earlier"


class TestGrid:
    def test_each_saved_model_reproduces_recorded_rmse(self, spark, odd, output):
        runs = grid.run_grid_search(
            odd.split.train, odd.split.test, output.root, SMALL_GRID
        ).collect()
        saved_runs = [run for run in runs if run.saved]
        assert 1 < len({run.path for run in saved_runs}) == len(saved_runs) < len(runs)
        for run in saved_runs:
            assert error_of(
                SavedModel(run.path).load(spark).predict(odd.split.test)
            ).rmse == pytest.approx(run.rmse)
        assert (
            grid.resolve_saved_model(spark, output.root).path
            == min(runs, key=lambda run: run.rmse).path
        )

    def test_restart_reuses_completed_runs_unless_data_changes(
        self, odd, output, monkeypatch
    ):
        advance, calls = BroadcastSolver.advance, []

        def fail_on_second_call(solver, fits):
            calls.append(fits)
            return fail() if len(calls) == 2 else advance(solver, fits)

        monkeypatch.setattr(BroadcastSolver, "advance", fail_on_second_call)
        train_df = odd.split.train
        test_df = odd.split.test
        with pytest.raises(InterruptedError):
            grid.run_grid_search(train_df, test_df, output.root, SMALL_GRID)
        for run in grid.run_grid_search(
            train_df, test_df, output.root, SMALL_GRID
        ).collect():
            model = brute_force.als(collect_rows(train_df), 1, run.reg, run.iterations)
            assert (run.n_scored, run.rmse) == pytest.approx(
                brute_force.count_and_rmse(collect_rows(test_df), *model)
            )
        assert len(calls) == 2 + 2
        grid.run_grid_search(test_df, train_df, output.root, SMALL_GRID)
        assert len(calls) == 2 + 2 + 3

    def test_no_best_run_without_scored_test_ratings(self, spark, odd, output):
        runs_df = grid.run_grid_search(
            odd.ratings, odd.ratings.limit(0), output.root, grid.ParamGrid([0.1], [1])
        )
        assert_rows(
            runs_df.select("n_scored", "rmse", "saved", "is_best"),
            [(0, None, False, False)],
        )
        with pytest.raises(LookupError):
            grid.get_best_run(spark, output.root)


def test_pipeline_resumes_after_completed_stages(
    spark, odd_files, odd_dir, output, monkeypatch
):
    pipeline = chain.BatchPipeline(
        odd_files, output, "monday", settings=FAST_FIT_SETTINGS, k=2
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chain, "fit_and_save", fail)
        pipeline.recommendations()

    monkeypatch.setattr(chain, "load", fail)
    monkeypatch.setattr(chain, "split_tables", fail)
    train, test = brute_force.split(fetch_sql_rows(odd_dir, "load_ratings"))
    model = brute_force.als(train, 2, 0.1, 2)
    assert_rows(
        pipeline.recommendations().drop("title"), brute_force.top_k_matches(*model, k=2)
    )
    assert pipeline.model.details(spark)["rmse"] == pytest.approx(
        brute_force.count_and_rmse(test, *model)[1]
    )

    with pytest.raises(InterruptedError):
        replace(pipeline, run_id="tuesday").recommendations()
