"""Queries that load, validate and merge a delivery of raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matinee.operators import parsing, quality
from matinee.plans import ingest, named
from matinee.plans.chain import BatchPipeline
from matinee.queries.tables import (
    Tables,
    create_scratch_database,
    create_scratch_warehouse,
)
from matinee.sources.deliveries import TextDelivery
from matinee.support.frames import union_all
from matinee.support.scratch import materialize, new_scratch_path

DATABASE_SETTING = "spark.matinee.database"


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw ratings files into typed rows.

    A line needs two ids, a decimal and a timestamp; extra fields are ignored. Values are cast but not validated, so
    duplicates and out-of-range ratings are loaded and can be reported by ``audit_ratings``.
    """
    return _load(spark, data_dir, parsing.RATINGS)


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw movies files into typed rows, preserving commas in quoted titles.

    Inside a quoted field, a doubled quote is an escaped quote. An unterminated quote, or text after the closing
    quote, makes the line malformed. Movies are not deduplicated.
    """
    return _load(spark, data_dir, parsing.MOVIES)


def load_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw tags files into typed rows, stripping commas and quotes from the tags.

    User-entered tags can contain commas, and the feed does not always quote them. Everything between the two ids
    and the last field is therefore treated as the tag, even if it is empty.
    """
    return _load(spark, data_dir, parsing.TAGS)


def load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw links files, which map each movie to its ids in two external catalogs.

    Ids are numeric, so leading zeros are lost. A line missing the last id has a trailing comma and is dropped.
    """
    return _load(spark, data_dir, parsing.LINKS)


def etl_publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all four feeds as typed tables and return each feed's line counts by outcome.

    Each line is counted once: as a header, as dropped for a trailing comma, as malformed, or as a row read back
    from the published table. Lines in the first three categories are quarantined.
    """
    return ingest.publish_delivery(
        _restore_text_delivery(spark, data_dir, *parsing.FEEDS),
        create_scratch_warehouse(spark),
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every rejected line with its source file and rejection reason.

    Lines are stored verbatim so that the sender can fix and resend them.
    """
    return ingest.publish_quarantine(
        Tables(spark, data_dir).delivery, create_scratch_warehouse(spark)
    )


def strict_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only files with no malformed lines, and return each file's validation result.

    One malformed line suggests a corrupt file, so the whole file is rejected. Headers and lines with a trailing
    comma are expected and do not fail validation.
    """
    validation_results = ingest.publish_clean_files(
        Tables(spark, data_dir).delivery, create_scratch_warehouse(spark)
    )
    return validation_results.drop("first_bad_line")


def check_delivery_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by finding user and movie ids present in one feed but missing from another.

    Downstream joins silently drop these orphan ids. Each result names the failed check and counts the rows with
    that id; the result is empty for a consistent delivery.
    """
    delivery = Tables(spark, data_dir).delivery
    return quality.find_orphan_ids(
        {feed.name: ingest.load(delivery, feed) for feed in parsing.FEEDS}
    )


def merge_rating_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the warehouse ratings, keeping the latest rating per user and movie.

    Ratings are ordered by event time, not arrival time, so late data cannot overwrite a newer rating. ``outcome``
    indicates whether the pair was inserted, updated or kept.
    """
    tables = Tables(spark, data_dir)
    return ingest.upsert_ratings(
        tables.delivery, tables.ratings, new_scratch_path(spark, "ratings")
    )


def merge_movie_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery's new and corrected movies into the movie catalog.

    Each movie's last valid line is used, and no movie is deleted. ``outcome`` indicates whether it was inserted,
    updated or kept; a line identical to the stored values does not count as an update.
    """
    tables = Tables(spark, data_dir)
    return ingest.upsert_movies(
        tables.delivery, tables.movies, new_scratch_path(spark, "movies")
    )


def raw_files_to_movie_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per delivered movie, with its external ids and its rating and tag aggregates.

    These records are displayed with recommendations. Text and ids come from the movie's last valid lines.
    """
    return ingest.publish_movie_cards(
        Tables(spark, data_dir).delivery, create_scratch_warehouse(spark)
    )


def raw_files_to_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw files through typed tables and the time split to the default recommendations.

    Every stage publishes its tables, which preserves lineage and lets a restart skip completed stages.
    """
    return _create_pipeline(spark, data_dir).popular_movies()


def raw_files_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw files through training to recommendations with titles for every training user.

    The model uses the same defaults as ``fit_evaluate_save_als`` and is saved with its test RMSE. Rejected lines
    are quarantined, and a restart skips completed stages.
    """
    return _create_pipeline(spark, data_dir).recommendations()


def run_jobs_by_table_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load, split and rank jobs against a shared catalog database, and summarize their nine output tables.

    The jobs reference tables by name instead of by path, so each can be scheduled and rerun independently. The
    database is set by ``spark.matinee.database`` and defaults to a new scratch database.
    """
    database = spark.conf.get(DATABASE_SETTING, None) or create_scratch_database(spark)
    named.load(spark, database, Tables(spark, data_dir).delivery)
    named.split(spark, database)
    named.rank(spark, database)
    return named.summarize_published_tables(spark, database).drop("last_rated_at")


def replace_ratings_through_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the live ratings table after each of four attempts to overwrite it.

    The first attempt publishes the warehouse ratings. The second is a strict load of the delivery, which fails on any
    malformed line and must then leave the table unchanged. The last two loads quarantine malformed lines instead.
    """
    tables = Tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)

    def summarize_attempt(attempt_no: int, published: bool) -> DataFrame:
        attempt_cols = lit(attempt_no).alias("attempt_no"), lit(published).alias(
            "published"
        )
        metric_cols = ["n_rows", "n_users", "n_movies", "mean_rating", "last_rated_at"]
        return materialize(
            quality.summarize_table(warehouse.read("ratings")).select(
                *attempt_cols, *metric_cols
            ),
            "attempt",
        )

    warehouse.publish("ratings", tables.ratings)
    summaries = [summarize_attempt(1, True)]
    for attempt_no, strict in enumerate([True, False, False], start=2):
        summaries.append(
            summarize_attempt(
                attempt_no,
                ingest.replace_ratings(tables.delivery, warehouse, strict=strict),
            )
        )
    return union_all(summaries)


def _restore_text_delivery(
    spark: SparkSession, data_dir: str, *feeds: parsing.Feed
) -> TextDelivery:
    return Tables(spark, data_dir).delivery.restore(
        new_scratch_path(spark, "delivery"), feeds
    )


def _load(spark: SparkSession, data_dir: str, feed: parsing.Feed) -> DataFrame:
    return ingest.load(_restore_text_delivery(spark, data_dir, feed), feed)


def _create_pipeline(spark: SparkSession, data_dir: str) -> BatchPipeline:
    return BatchPipeline(
        Tables(spark, data_dir).delivery,
        create_scratch_warehouse(spark),
        run_id=data_dir,
    )
