"""Jobs that apply streamed ratings to the ratings table, the default list and the factors of new users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from matinee import schemas
from matinee.operators.als.fitting import (
    UPDATE_REG,
    compute_new_user_sums,
    with_user_vectors,
)
from matinee.operators.als.least_squares import merge_equation_sums
from matinee.operators.model import FactorModel
from matinee.operators.popularity import default_list, count_ratings
from matinee.operators.ranking import LIST_LENGTH, latest_per_key
from matinee.operators.requests import get_invalid_messages, extract_ratings
from matinee.sources.bucketed import UpsertTable
from matinee.sources.topics import Topic
from matinee.sources.versioned import VersionedTable
from matinee.streaming.consumer import Consumer, StreamJob
from matinee.support.frames import cached
from matinee.support.sizing import count_chunks
from matinee.support.threads import run_concurrently

REPORTED_RATINGS_SCHEMA = f"{schemas.RATINGS}, message_id BIGINT"
RATING_BUCKETS = 24

# Tables seeded from the warehouse store the seed data as this version and batch n as version n + 1.
_INITIAL_VERSION = 0


def upsert_ratings(
    topic: Topic,
    initial_ratings: DataFrame,
    consumer: Consumer,
    n_buckets: int = RATING_BUCKETS,
) -> StreamJob:
    """Upsert the latest rating per user and movie into the ``ratings`` table, seeded with ``initial_ratings``.

    Ties within a second go to the later message, and messages win ties against warehouse rows. Precedence is
    independent of arrival order, so a late message never overwrites a newer rating. Buckets are compacted
    round-robin, so no batch waits for more than one of them; use more buckets for larger tables.
    """
    key_cols = ["user_id", "movie_id"]
    order_cols = ["rated_at", "message_id", "rating"]
    ratings = UpsertTable(
        consumer.spark,
        consumer.path("ratings"),
        REPORTED_RATINGS_SCHEMA,
        key_cols,
        order_cols,
        n_buckets,
    )
    quarantine = consumer.table("quarantine", schemas.MESSAGES)
    ratings.begin(initial_ratings.withColumn("message_id", lit(None).cast("bigint")))

    def upsert_batch(messages: DataFrame, batch_id: int) -> None:
        run_concurrently(
            consumer.spark,
            [
                lambda: ratings.add(extract_ratings(messages), batch_id),
                lambda: quarantine.add(get_invalid_messages(messages), batch_id),
            ],
        )
        if (batch_id + 1) % count_chunks(consumer.compact_every, n_buckets) == 0:
            ratings.compact()

    return StreamJob(
        consumer.for_each_batch(topic.stream(), upsert_batch, [quarantine]),
        ratings.read,
    )


def refresh_default_list(
    topic: Topic,
    ratings: DataFrame,
    movies: DataFrame,
    consumer: Consumer,
    k: int = LIST_LENGTH,
) -> StreamJob:
    """Overwrite ``popular_movies`` after each batch, ranking by the sum of warehouse and streamed rating counts.

    Warehouse counts are computed once, when the consumer first starts. The state store holds one count per movie.
    """
    base_counts = consumer.table(
        "warehouse_counts", "movie_id BIGINT, n_ratings BIGINT, n_streamed BIGINT"
    )
    base_counts.add(
        count_ratings(ratings, "movie_id").withColumn(
            "n_streamed", lit(0).cast("bigint")
        ),
        _INITIAL_VERSION,
    )
    popular_movies = get_default_list_table(consumer)
    popular_movies.replace(
        default_list(base_counts.read(), movies, k), _INITIAL_VERSION
    )
    streamed_counts = count_ratings(
        extract_ratings(topic.stream()), "movie_id"
    ).withColumn("n_streamed", col("n_ratings"))

    def publish_list(counts: DataFrame, batch_id: int) -> None:
        totals = (
            base_counts.read()
            .unionByName(counts)
            .groupBy("movie_id")
            .sum("n_ratings", "n_streamed")
        )
        popular_movies.replace(
            default_list(totals.toDF(*counts.columns), movies, k), batch_id + 1
        )

    return StreamJob(
        consumer.for_each_batch(streamed_counts, publish_list, output_mode="complete"),
        popular_movies.read,
    )


def get_default_list_table(consumer: Consumer) -> VersionedTable:
    """Return the default list table maintained by ``consumer``. Serving jobs can safely read it at any time."""
    return consumer.table(
        "popular_movies", f"{schemas.DEFAULT_LIST}, n_streamed BIGINT"
    )


def fold_in_users(
    topic: Topic, model: FactorModel, consumer: Consumer, reg: float = UPDATE_REG
) -> StreamJob:
    """Maintain a factor vector in ``new_users`` for each user not in the model, fitted on all their streamed ratings.

    Each row also stores the user's least-squares sums, whose size is independent of the number of ratings.
    A batch updates the sums and solves for the factors of only the users it contains.
    """
    schema = (
        "user_id BIGINT, sums ARRAY<DOUBLE>, features ARRAY<DOUBLE>, n_ratings BIGINT"
    )
    new_users = consumer.table(
        "new_users", schema, lambda df: latest_per_key(df, ["user_id"], ["n_ratings"])
    )

    def upsert_batch(messages: DataFrame, batch_id: int) -> None:
        with cached(
            compute_new_user_sums(extract_ratings(messages), model)
        ) as batch_sums:
            prior_sums = (
                new_users.read(before=batch_id)
                .select("user_id", "sums")
                .join(batch_sums, "user_id", "left_semi")
            )
            sums = (
                prior_sums.unionByName(batch_sums)
                .groupBy("user_id")
                .agg(merge_equation_sums(model.rank).alias("sums"))
            )
            new_users.add(with_user_vectors(sums, model.rank, reg), batch_id)

    return StreamJob(
        consumer.for_each_batch(topic.stream(), upsert_batch, [new_users]),
        lambda: new_users.read().drop("sums"),
    )
