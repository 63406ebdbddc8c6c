"""Ingestion jobs for raw messages and rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matinee import schemas
from matinee.operators.parsing import Feed, loaded_rows, get_rejected_lines
from matinee.sources.deliveries import TextDelivery
from matinee.sources.topics import Topic
from matinee.streaming.consumer import Consumer, StreamJob
from matinee.support.threads import run_concurrently


def land_messages(topic: Topic, consumer: Consumer) -> StreamJob:
    """Append every message, unchanged, to the consumer's ``landing`` table through Spark's file sink."""
    landing_path = consumer.path("landing")
    query = consumer.start(
        topic.stream().writeStream.format("parquet").option("path", landing_path)
    )
    return StreamJob(
        query,
        lambda: consumer.spark.read.schema(schemas.MESSAGES).parquet(landing_path),
    )


def load_files(source: TextDelivery, feed: Feed, consumer: Consumer) -> StreamJob:
    """Ingest each new file of a feed exactly once.

    Valid lines go to a table named after the feed, and rejected lines go to ``quarantine``.
    """
    feed_table = consumer.table(feed.name, feed.schema)
    quarantine = consumer.table("quarantine", schemas.QUARANTINE)

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        run_concurrently(
            consumer.spark,
            [
                lambda: feed_table.add(loaded_rows(lines, feed), batch_id),
                lambda: quarantine.add(get_rejected_lines(lines, feed), batch_id),
            ],
        )

    return StreamJob(
        consumer.for_each_batch(
            source.stream(feed), load_batch, [feed_table, quarantine]
        ),
        feed_table.read,
    )
