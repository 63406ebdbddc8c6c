"""Jobs that ingest a delivery into the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from matinee import schemas
from matinee.operators.merging import (
    get_latest_row_per_movie,
    merge_movies,
    merge_ratings,
)
from matinee.operators.parsing import (
    FEEDS,
    HEADER,
    LINKS,
    MALFORMED,
    MOVIES,
    RATINGS,
    STRICT_LOAD_ERROR_PREFIX,
    TAGS,
    TRAILING_COMMA,
    Feed,
    loaded_rows,
    get_rejected_lines,
    strictly_loaded_rows,
)
from matinee.operators.profiles import movie_cards
from matinee.operators.quality import validate_files
from matinee.sources.deliveries import AcceptedDelivery, Delivery
from matinee.sources.versioned import VersionedTable
from matinee.sources.warehouse import Warehouse
from matinee.support.frames import union_all
from matinee.support.threads import run_concurrently

_log = logging.getLogger(__name__)

_REJECTION_COUNTS = {
    "n_headers": HEADER,
    "n_dropped": TRAILING_COMMA,
    "n_malformed": MALFORMED,
}


def load(delivery: Delivery, feed: Feed) -> DataFrame:
    """Parse one feed into typed rows."""
    return loaded_rows(delivery.lines(feed), feed)


def catalog(delivery: Delivery) -> DataFrame:
    """Return the latest row for each delivered movie; later lines override earlier ones."""
    return get_latest_row_per_movie(delivery.ordered_lines(MOVIES), MOVIES)


def quarantine(delivery: Delivery, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the rejected lines with their feed, file and rejection reason."""
    return union_all(get_rejected_lines(delivery.lines(feed), feed) for feed in feeds)


def publish_delivery(delivery: Delivery, output: Warehouse) -> DataFrame:
    """Overwrite ``ratings``, ``movies``, ``tags``, ``links``, ``catalog`` and ``quarantine``.

    Returns a reconciliation report that counts the loaded and rejected lines of each feed.
    """
    feed_loaders = {feed.name: partial(load, delivery, feed) for feed in FEEDS}
    table_builders = {
        **feed_loaders,
        "catalog": partial(catalog, delivery),
        "quarantine": partial(quarantine, delivery),
    }
    # Planning a scan triggers a file listing, so the DataFrames are also built concurrently.
    tables = output.publish_all(
        dict(
            zip(table_builders, run_concurrently(output.spark, table_builders.values()))
        )
    )
    rejection_aggs = (
        count_if(col("reason") == reason).alias(name)
        for name, reason in _REJECTION_COUNTS.items()
    )
    rejected_counts = tables["quarantine"].groupBy("feed").agg(*rejection_aggs)
    count_aggs = count("*").alias("n_rows"), count_distinct("movie_id").alias(
        "n_movies"
    )
    loaded_counts = union_all(
        tables[name].agg(*count_aggs).withColumn("feed", lit(name))
        for name in feed_loaders
    )
    count_cols = [*_REJECTION_COUNTS, "n_rows"]
    report = loaded_counts.join(rejected_counts, "feed", "left").fillna(0)
    return report.select(
        "feed", sum(map(col, count_cols)).alias("n_lines"), *count_cols, "n_movies"
    )


def publish_quarantine(delivery: Delivery, output: Warehouse) -> DataFrame:
    """Overwrite only ``quarantine``, so that rejected lines can be fixed and redelivered."""
    return output.publish("quarantine", quarantine(delivery))


def publish_clean_files(delivery: Delivery, output: Warehouse) -> DataFrame:
    """Load in strict mode: validate every file first, then publish rows only from files with no malformed lines.

    The ``file_verdicts`` table records each rejected file's first malformed line. Published rows keep their ``file_name``.
    """
    validation_results = union_all(
        validate_files(delivery.numbered_lines(feed), feed) for feed in FEEDS
    )
    published_results = output.publish("file_verdicts", validation_results)
    accepted = AcceptedDelivery(delivery, published_results)
    feed_dfs = {
        feed.name: loaded_rows(accepted.lines(feed), feed, "file_name")
        for feed in FEEDS
    }
    tables = output.publish_all({**feed_dfs, "catalog": catalog(accepted)})
    row_sources = union_all(
        tables[name].select(lit(name).alias("feed"), "file_name") for name in feed_dfs
    )
    published_counts = row_sources.groupBy("feed", "file_name").agg(
        count("*").alias("n_published")
    )
    return published_results.join(
        published_counts, ["feed", "file_name"], "left"
    ).fillna(0, "n_published")


def replace_ratings(
    delivery: Delivery, output: Warehouse, table: str = "ratings", strict: bool = False
) -> bool:
    """Overwrite ``table`` with the delivered ratings and ``quarantine`` with the rejected lines.

    With ``strict``, a malformed line aborts the write instead: both tables are left unchanged and ``False`` is
    returned. Any other error is re-raised and also leaves both tables unchanged.
    """
    ratings = (strictly_loaded_rows if strict else loaded_rows)(
        delivery.lines(RATINGS), RATINGS
    )
    try:
        output.publish_all(
            {table: ratings, "quarantine": quarantine(delivery, [RATINGS])}
        )
    except (PySparkException, Py4JJavaError) as exc:
        if STRICT_LOAD_ERROR_PREFIX not in str(exc):
            raise
        _log.warning("%s stays as it was: the delivery has a malformed line", table)
        return False
    return True


def publish_movie_cards(delivery: Delivery, output: Warehouse) -> DataFrame:
    """Overwrite ``movie_cards`` with one record per delivered movie, combining all four feeds."""
    movies = catalog(delivery)
    links = get_latest_row_per_movie(delivery.ordered_lines(LINKS), LINKS)
    return output.publish(
        "movie_cards",
        movie_cards(movies, links, load(delivery, RATINGS), load(delivery, TAGS)),
    )


def upsert_ratings(delivery: Delivery, start: DataFrame, target: str) -> DataFrame:
    """Upsert the delivered ratings into the versioned table at ``target``, seeding it from ``start`` if it is new."""
    return _upsert(
        merge_ratings, load(delivery, RATINGS), start, target, schemas.RATINGS
    )


def upsert_movies(delivery: Delivery, start: DataFrame, target: str) -> DataFrame:
    """Upsert the delivered movies into the versioned table at ``target``, seeding it from ``start`` if it is new."""
    return _upsert(merge_movies, catalog(delivery), start, target, schemas.MOVIES)


def _upsert(
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    updates: DataFrame,
    start: DataFrame,
    path: str,
    schema: str,
) -> DataFrame:
    table = VersionedTable(start.sparkSession, path, f"{schema}, outcome STRING")
    table.replace(merge_fn(table.read() if table.next_version() else start, updates))
    return table.read()
