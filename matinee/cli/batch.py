"""CLI commands for batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matinee.cli.options import (
    DELIVERY_OPTION,
    FIT_OPTIONS,
    LIST_LENGTH_OPTION,
    MODEL_OPTION,
    REGISTRY_OPTION,
    TRAIN_SHARE_OPTION,
    STORE_OPTIONS,
    TOPIC_OPTIONS,
    WAREHOUSE_OPTIONS,
    Call,
    CommandRegistry,
    option,
    pairs,
)
from matinee.operators.parsing import RATINGS
from matinee.plans import grid, ingest, lists, splitting, training
from matinee.plans.chain import BatchPipeline
from matinee.queries.catalog import QUERIES
from matinee.sources.database import get_configured_database
from matinee.sources.models import SavedModel, read_spark_model

command = CommandRegistry()

_SAVE_TO_OPTION = option("--save-to", "folder to save to", required=True)


@command(
    DELIVERY_OPTION
    | WAREHOUSE_OPTIONS
    | option("--strict", "refuse every file with a malformed line", action="store_true")
)
def load(call: Call) -> DataFrame:
    """Parse the four delivered feeds and overwrite their tables and the movie catalog."""
    publish = (
        ingest.publish_clean_files if call.args.strict else ingest.publish_delivery
    )
    return publish(call.delivery, call.warehouse)


@command(
    option("feed", "what to merge", choices=["ratings", "movies"])
    | DELIVERY_OPTION
    | WAREHOUSE_OPTIONS
    | option(
        "--target",
        "folder of the merged table, which begins as the warehouse's",
        required=True,
    )
)
def merge(call: Call) -> DataFrame:
    """Upsert delivered ratings or movies into a table, keeping the latest row per key."""
    if call.args.feed == "ratings":
        return ingest.upsert_ratings(
            call.delivery, call.table("ratings"), call.args.target
        )
    return ingest.upsert_movies(call.delivery, call.catalog, call.args.target)


@command(DELIVERY_OPTION | WAREHOUSE_OPTIONS)
def movie_cards(call: Call) -> DataFrame:
    """Publish one denormalized record per delivered movie, combining all four feeds."""
    return ingest.publish_movie_cards(call.delivery, call.warehouse)


@command(WAREHOUSE_OPTIONS | TRAIN_SHARE_OPTION)
def split(call: Call) -> DataFrame:
    """Split the ratings chronologically into train and test tables."""
    return splitting.publish_split(
        call.table("ratings"), call.warehouse, call.args.train_share
    )


@command(WAREHOUSE_OPTIONS | LIST_LENGTH_OPTION)
def popular(call: Call) -> DataFrame:
    """Publish the most-rated movies in the training set as a default list."""
    return lists.publish_popular_movies(
        call.table("train"), call.catalog, call.warehouse, call.args.length
    )


@command(WAREHOUSE_OPTIONS | LIST_LENGTH_OPTION)
def newest(call: Call) -> DataFrame:
    """Publish the latest releases as a default list."""
    return lists.publish_newest_movies(
        call.table("ratings"), call.catalog, call.warehouse, call.args.length
    )


@command(
    WAREHOUSE_OPTIONS
    | _SAVE_TO_OPTION
    | FIT_OPTIONS
    | option("--spark-ml", "fit and save a pyspark.ml model", action="store_true")
)
def fit(call: Call) -> DataFrame:
    """Fit one model, save it and report its test error."""
    train_df = call.table("train")
    test_df = call.table("test")
    if call.args.spark_ml:
        return training.fit_and_save_spark_ml(
            train_df, test_df, call.args.save_to, call.settings
        )
    return training.fit_and_save(
        train_df, test_df, SavedModel(call.args.save_to), call.settings
    )


@command(
    WAREHOUSE_OPTIONS
    | _SAVE_TO_OPTION
    | option(
        "--regs",
        "regularizations to try",
        type=float,
        nargs="+",
        default=grid.ParamGrid.regs,
    )
    | option(
        "--iterations",
        "numbers of iterations to try",
        type=int,
        nargs="+",
        default=grid.ParamGrid.iterations,
    )
    | option(
        "--rank", "length of the factor vectors", type=int, default=grid.ParamGrid.rank
    )
)
def tune(call: Call) -> DataFrame:
    """Run a hyperparameter grid search, saving each model that improves on the best so far."""
    param_grid = grid.ParamGrid(call.args.regs, call.args.iterations, call.args.rank)
    return grid.run_grid_search(
        call.table("train"), call.table("test"), call.args.save_to, param_grid
    )


@command(
    WAREHOUSE_OPTIONS
    | _SAVE_TO_OPTION
    | option(
        "--ranks", "vector lengths to try", type=int, nargs="+", default=training.RANKS
    )
)
def tune_rank(call: Call) -> DataFrame:
    """Evaluate several ALS ranks and save the best model."""
    return training.tune_rank(
        call.table("train"),
        call.table("test"),
        SavedModel(call.args.save_to),
        call.args.ranks,
    )


@command(WAREHOUSE_OPTIONS | MODEL_OPTION | _SAVE_TO_OPTION)
def refit(call: Call) -> DataFrame:
    """Refit a saved model on all ratings and save it to a new path."""
    return training.refit_and_save(
        call.table("ratings"), call.model, SavedModel(call.args.save_to)
    ).vectors()


@command(WAREHOUSE_OPTIONS | MODEL_OPTION | _SAVE_TO_OPTION)
def add_movies(call: Call) -> DataFrame:
    """Infer factors for cold-start movies from their genres and tags, and save the extended model to a new path."""
    return training.add_movies_by_content(
        call.model, call.catalog, call.table("tags"), SavedModel(call.args.save_to)
    )


@command(
    option(
        "--source",
        "folder of an ALS model that spark.mllib or spark.ml has saved",
        required=True,
    )
    | _SAVE_TO_OPTION
)
def import_model(call: Call) -> DataFrame:
    """Convert an externally trained model to the format used by the other commands."""
    model = read_spark_model(call.spark, call.args.source)
    return (
        SavedModel(call.args.save_to)
        .save(model, {"imported_from": call.args.source})
        .vectors()
    )


@command(
    WAREHOUSE_OPTIONS
    | REGISTRY_OPTION
    | pairs("--candidate", "name and folder of a model; on a tie the earlier one wins")
)
def promote(call: Call) -> DataFrame:
    """Evaluate saved models on the test set and promote the best one to live."""
    candidates = {
        name: grid.resolve_saved_model(call.spark, path)
        for name, path in call.args.candidate
    }
    return training.promote_best_model(candidates, call.table("test"), call.registry)


@command(
    WAREHOUSE_OPTIONS
    | MODEL_OPTION
    | LIST_LENGTH_OPTION
    | option(
        "--position",
        "the user's position among the training users",
        type=int,
        default=lists.SPOT_CHECK_POSITION,
    )
)
def recommend(call: Call) -> DataFrame:
    """Return recommendations with movie titles for one training user."""
    recs_df = lists.titles_for_user(
        call.model,
        call.table("train"),
        call.catalog,
        call.args.position,
        call.args.length,
    )
    return recs_df.orderBy("place")


@command(
    WAREHOUSE_OPTIONS
    | MODEL_OPTION
    | LIST_LENGTH_OPTION
    | option("--table", "table to replace", required=True)
    | option(
        "--in-place",
        "copy the rows into the table, keeping its indexes and grants",
        action="store_true",
    )
)
def export(call: Call) -> DataFrame:
    """Overwrite a table in the database at spark.matinee.jdbc.url with recommendations for all training users."""
    database = get_configured_database(call.spark)
    args = call.args
    return lists.export_lists(
        call.model,
        call.table("train"),
        database,
        args.table,
        args.length,
        args.in_place,
    )


@command(
    MODEL_OPTION
    | STORE_OPTIONS
    | LIST_LENGTH_OPTION
    | option("--name", "name of the model, kept with each row", required=True)
)
def upsert(call: Call) -> DataFrame:
    """Upsert all of a model's recommendations into a keyed store."""
    store = call.list_store(lists.STORED_LISTS)
    lists.upsert_lists(call.model, call.args.name, store, call.args.length)
    return store.read()


@command(
    DELIVERY_OPTION
    | WAREHOUSE_OPTIONS
    | MODEL_OPTION
    | STORE_OPTIONS
    | LIST_LENGTH_OPTION
    | option("--revision", "number kept with each row", type=int, default=1)
)
def refresh(call: Call) -> DataFrame:
    """Recompute recommendations only for users with delivered ratings and upsert them into a keyed store."""
    store = call.list_store(lists.REVISED_LISTS)
    affected_users = lists.affected_users(
        call.model, call.table("ratings"), ingest.load(call.delivery, RATINGS)
    )
    lists.revise_lists(affected_users, call.args.revision, store, call.args.length)
    return store.read()


@command(
    DELIVERY_OPTION
    | WAREHOUSE_OPTIONS
    | TRAIN_SHARE_OPTION
    | FIT_OPTIONS
    | LIST_LENGTH_OPTION
    | option(
        "--run-id",
        "name of the delivery; giving it again resumes the run",
        required=True,
    )
)
def chain(call: Call) -> DataFrame:
    """Run the batch pipeline on a delivery: build the default list, a saved model and recommendations with titles for all training users."""
    args = call.args
    pipeline = BatchPipeline(
        call.delivery,
        call.warehouse,
        args.run_id,
        args.train_share,
        call.settings,
        args.length,
    )
    pipeline.popular_movies()
    return pipeline.recommendations()


@command(
    WAREHOUSE_OPTIONS
    | TOPIC_OPTIONS
    | TRAIN_SHARE_OPTION
    | option(
        "--shipment",
        "name of this lot of messages; a topic takes each once",
        default=splitting.TEST_SHIPMENT_ID,
    )
)
def replay(call: Call) -> DataFrame:
    """Replay the test ratings to a topic as messages, numbered newest first."""
    splitting.replay_test_set(
        call.table("ratings"), call.topic, call.args.train_share, call.args.shipment
    )
    return call.topic.read()


@command(
    option("name", "one of: %(choices)s", choices=QUERIES, metavar="NAME")
    | option(
        "--data",
        "folder of the service's Parquet tables, which stay untouched",
        required=True,
    )
)
def query(call: Call) -> DataFrame:
    """Run any job or report with its default settings."""
    return QUERIES[call.args.name](call.spark, call.args.data)


@command(
    option("statement", "Spark SQL that names warehouse tables") | WAREHOUSE_OPTIONS
)
def sql(call: Call) -> DataFrame:
    """Run a SQL statement against the warehouse."""
    call.warehouse.register_views()
    return call.spark.sql(call.args.statement)
