"""End-to-end tests that run the CLI commands in sequence, as an operator of the service would."""

import shlex
import shutil
from itertools import count

import pytest
from pyspark.mllib.recommendation import ALS
from pyspark.sql.functions import posexplode

from matinee import cli
from matinee.cli.options import Call
from matinee.operators.content import infer_vectors_from_content
from matinee.queries.catalog import QUERIES
from matinee.sources.topics import KafkaTopic
from tests import brute_force
from tests.helpers import assert_matches_sql, assert_rows, collect_rows, fetch_sql_rows

WAREHOUSE_ARGS = "--warehouse {home}/warehouse"
MODEL_ARGS = "--model {home}/models"
STREAM_ARGS = "--topic {home}/topic --state {home}/state --until-caught-up"
SAMPLE_WAREHOUSE_ARGS = "--warehouse {odd}"
REQUEST_LOG_ARGS = (
    "--topic {odd}/request_messages.parquet --state {home}/logged --until-caught-up"
)


@pytest.fixture(scope="module")
def run(spark, odd_files, odd_dir, tmp_path_factory):
    """Load, split, tune and replay, then yield a function that runs a command and returns its output DataFrame."""
    base_dir = tmp_path_factory.mktemp("service")
    run_counter = count()
    paths = {
        "home": base_dir,
        "delivery": odd_files.root,
        "odd": shutil.copytree(odd_dir, base_dir / "odd"),
    }

    def run_command(command):
        output_path = f"{base_dir}/result-{next(run_counter)}"
        cli.main([*shlex.split(command.format(**paths)), "--output", output_path])
        return spark.read.parquet(output_path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "start_session", lambda *_: spark)
        run_command(f"load --delivery {{delivery}} {WAREHOUSE_ARGS}")
        run_command(f"split {WAREHOUSE_ARGS}")
        run_command(f"popular {WAREHOUSE_ARGS}")
        run_command(
            f"tune {WAREHOUSE_ARGS} --save-to {{home}}/models --regs 9 0.5 --iterations 2"
        )
        run_command(
            f"promote {WAREHOUSE_ARGS} --registry {{home}}/registry --candidate tuned={{home}}/models"
        )
        run_command(f"replay {WAREHOUSE_ARGS} --topic {{home}}/topic")
        run_command(f"split {SAMPLE_WAREHOUSE_ARGS}")
        run_command(f"popular {SAMPLE_WAREHOUSE_ARGS}")
        yield run_command


@pytest.fixture(scope="module")
def sets(odd_dir):
    return brute_force.split(fetch_sql_rows(odd_dir, "load_ratings"))


@pytest.fixture(scope="module")
def best_lists(sets):
    return sorted(brute_force.top_k_matches(*brute_force.als(sets[0], 1, 0.5, 2), k=2))


def test_popular_movies_are_deduplicated_and_use_corrected_titles(run, odd_dir):
    assert_matches_sql(
        run(f"sql 'SELECT * FROM popular_movies' {WAREHOUSE_ARGS}"),
        odd_dir,
        "raw_files_to_popular_movies",
    )


def test_single_user_recommendations_use_best_model(run, best_lists):
    assert_rows(
        run(f"recommend {WAREHOUSE_ARGS} {MODEL_ARGS} --position 3 --length 2").drop(
            "title"
        ),
        best_lists[4:6],
    )


@pytest.mark.parametrize(
    "line",
    [
        f"export {WAREHOUSE_ARGS} {MODEL_ARGS} --table exported",
        f"upsert {MODEL_ARGS} --name tuned --store-format orc --store-option path={{home}}/store",
        "chain --delivery {delivery} --warehouse {home}/chain --run-id monday --reg 0.5 --iterations 2",
    ],
    ids=lambda command: command.split()[0],
)
def test_batch_commands_recommend_for_all_users(run, best_lists, line):
    assert_rows(
        run(f"{line} --length 2").select("user_id", "place", "movie_id", "score"),
        best_lists,
    )


@pytest.mark.parametrize(
    "line",
    [f"serve {MODEL_ARGS}", "serve-live --registry {home}/registry"],
    ids=["fixed", "live"],
)
def test_serving_returns_personalized_recommendations_or_refreshed_fallback(
    run, sets, best_lists, line
):
    popular_movies = collect_rows(
        run(f"refresh-popular {STREAM_ARGS} {WAREHOUSE_ARGS}").select(
            "place", "movie_id"
        )
    )
    responses_df = run(
        f"{line} {STREAM_ARGS} {WAREHOUSE_ARGS} --length 2 --refreshed-by refresh-popular"
    )
    expected = [
        (user_id, *entry)
        for user_id, *_ in sets[1]
        for entry in [row[1:3] for row in best_lists if row[0] == user_id]
        or popular_movies
    ]
    assert_rows(responses_df.select("user_id", "place", "movie_id"), expected)


SQL_QUERY_BY_COMMAND = {
    f"merge ratings --delivery {{delivery}} {SAMPLE_WAREHOUSE_ARGS} --target {{home}}/merged-ratings": "merge_rating_delivery",
    f"merge movies --delivery {{delivery}} {SAMPLE_WAREHOUSE_ARGS} --target {{home}}/merged-movies": "merge_movie_delivery",
    f"movie-cards --delivery {{delivery}} {WAREHOUSE_ARGS}": "raw_files_to_movie_cards",
    f"newest {SAMPLE_WAREHOUSE_ARGS}": "newest_movies_default_list",
    f"land {REQUEST_LOG_ARGS}": "land_request_stream",
    "load-files tags --delivery {delivery} --state {home}/state --until-caught-up": "load_tags",
    f"cache {REQUEST_LOG_ARGS} --model {{odd}} --store-option path={{home}}/cache": "stream_recommendation_cache",
    f"collect-ratings {REQUEST_LOG_ARGS} {SAMPLE_WAREHOUSE_ARGS} --buckets 2": "stream_upsert_ratings",
    f"watch-load {REQUEST_LOG_ARGS} {SAMPLE_WAREHOUSE_ARGS}": "stream_request_counts",
    f"watch-trends {REQUEST_LOG_ARGS} --topic-option maxFilesPerTrigger=1": "stream_trending_movies",
    f"watch-error {REQUEST_LOG_ARGS} --model {{odd}}": "stream_model_rmse",
    f"watch-uptake {REQUEST_LOG_ARGS} {SAMPLE_WAREHOUSE_ARGS} --model {{odd}}": "stream_recommendation_uptake",
}


@pytest.mark.parametrize(
    ("line", "statement"),
    SQL_QUERY_BY_COMMAND.items(),
    ids=SQL_QUERY_BY_COMMAND.values(),
)
def test_command_output_matches_reference_sql(run, odd_dir, line, statement):
    assert_matches_sql(run(line), odd_dir, statement)


def test_strict_load_tables_resolve_by_database_name_alone(run):
    report_df = run(
        "load --strict --delivery {delivery} --warehouse {home}/strict --database strict"
    )
    assert_rows(
        report_df.select("file_name", "n_published"), [("1.csv", 14), ("2.csv", 0)] * 4
    )
    assert_rows(
        run("split --database strict").groupBy("split_name").count(),
        [("train", 8), ("test", 5)],
    )


def test_training_commands_report_expected_rmse(run, sets):
    train, test = sets
    expected_fit_metrics = brute_force.count_and_rmse(
        test, *brute_force.als(train, 1, 1.0, 1)
    )
    assert_rows(
        run(f"fit {WAREHOUSE_ARGS} --save-to {{home}}/fitted --iterations 1"),
        [(len(train), len(test), *expected_fit_metrics)],
    )
    tuning_df = run(
        f"tune-rank {WAREHOUSE_ARGS} --save-to {{home}}/best-rank --ranks 1 2"
    )
    expected_rank_metrics = [
        (
            rank,
            *brute_force.count_and_rmse(test, *brute_force.als(train, rank, 0.1, 10)),
        )
        for rank in (1, 2)
    ]
    assert_rows(
        tuning_df.select("model_rank", "n_scored", "test_rmse"),
        expected_rank_metrics,
        tolerance=1e-6,
    )


def test_remaining_commands_match_their_queries(spark, run, odd, odd_dir):
    vectors_df = run(
        f"refit {SAMPLE_WAREHOUSE_ARGS} --model {{odd}} --save-to {{home}}/refitted"
    )
    exploded_df = vectors_df.select("side", "entity_id", posexplode("features"))
    assert_rows(
        exploded_df, collect_rows(QUERIES["refit_from_saved_model"](spark, odd_dir))
    )
    assert_rows(
        run(f"watch-users {REQUEST_LOG_ARGS}"),
        collect_rows(QUERIES["stream_approx_active_users"](spark, odd_dir)),
    )
    store_args = "--store-option path={home}/revised"
    refreshed_df = run(
        f"refresh --delivery {{delivery}} {SAMPLE_WAREHOUSE_ARGS} --model {{odd}} --revision 2 {store_args}"
    )
    assert_rows(
        refreshed_df,
        collect_rows(
            QUERIES["refresh_store_after_delivery"](spark, odd_dir).filter(
                "revision = 2"
            )
        ),
    )
    added_df = run(
        f"add-movies {SAMPLE_WAREHOUSE_ARGS} --model {{odd}} --save-to {{home}}/extended"
    )
    assert_rows(
        added_df,
        collect_rows(
            infer_vectors_from_content(odd.movies, odd.tags, odd.model.movies)
        ),
    )


def test_streaming_fold_in_and_retrain_use_saved_model(run, odd_dir):
    assert not run(f"fold-in {STREAM_ARGS} --model {odd_dir}").isEmpty()
    run(
        f"promote {WAREHOUSE_ARGS} --registry {{home}}/retrained --candidate saved={odd_dir}"
    )
    assert (
        run(f"retrain {STREAM_ARGS} {WAREHOUSE_ARGS} --registry {{home}}/retrained")
        .first()
        .live_model
        == "saved"
    )


def test_imports_spark_mllib_model(spark, run, tmp_path):
    mllib_model = ALS.train(
        spark.sparkContext.parallelize([(1, 7, 4.0), (2, 7, 5.0)], 1),
        rank=1,
        iterations=1,
        blocks=1,
    )
    mllib_model.save(spark.sparkContext, str(tmp_path / "trained"))
    vectors_df = run(
        f"import-model --source {tmp_path}/trained --save-to {{home}}/imported"
    )
    factors = {
        (side, entity_id): factor
        for side, entity_id, [factor] in collect_rows(vectors_df)
    }
    assert factors["user", 2] * factors["movie", 7] == pytest.approx(
        mllib_model.predict(2, 7)
    )


def test_query_prints_to_stdout_by_default(run, odd_dir, capsys):
    cli.main(["query", "audit_ratings", "--data", odd_dir])
    assert "repeated_pair" in capsys.readouterr().out


def test_kafka_option_creates_kafka_topic(spark):
    command = "land --topic requests --kafka broker.invalid:9092 --topic-option maxOffsetsPerTrigger=5 --state state"
    context = Call(spark, cli.build_parser().parse_args(command.split()))
    assert context.topic == KafkaTopic(
        spark, "broker.invalid:9092", "requests", {"maxOffsetsPerTrigger": "5"}
    )
    assert (context.consumer.name, context.consumer.interval) == ("land", "5 seconds")


@pytest.mark.parametrize(
    "line", ["", "split", "query nothing --data x", "split --warehouse x --conf bare"]
)
def test_invalid_arguments_exit_with_usage(line, capsys):
    with pytest.raises(SystemExit):
        cli.main(line.split())
    assert "usage: matinee" in capsys.readouterr().err
