"""Message topics. Every topic reads and writes DataFrames with the ``schemas.MESSAGES`` schema."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    expr,
    get,
    lit,
    pmod,
    shiftleft,
    struct,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamReader

from matinee import schemas
from matinee.support.files import NO_FILE_AGE_LIMIT, SharedPath

_ID_HEADER = "message_id"
_SHIPMENT_HEADER = "shipment"
_DEDUP_KEY = ["shipment", "message_id"]
_PARTITION_BITS = 16
_DEFAULT_RATE_LIMIT = {"maxBytesPerTrigger": str(64 << 30)}


class Topic(Protocol):
    def stream(self) -> DataFrame:
        """Return the messages as a streaming DataFrame."""

    def read(self) -> DataFrame:
        """Return the topic's current messages as a batch DataFrame."""

    def send(self, messages: DataFrame, shipment_id: str) -> None:
        """Write messages from all executors in parallel. ``shipment_id`` is the batch's idempotency key."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, with no file age limit.

    ``options`` are passed to the stream reader and can override the default rate limit.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def stream_options(self) -> dict[str, str]:
        has_rate_limit = any(
            name.lower().endswith("pertrigger") for name in self.options
        )
        return {
            **NO_FILE_AGE_LIMIT,
            **({} if has_rate_limit else _DEFAULT_RATE_LIMIT),
            **self.options,
        }

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.MESSAGES).options(
            **self.stream_options
        )
        source_path = SharedPath(self.spark, self.path)
        if source_path.is_file():
            # The file stream source only accepts directories and globs, so match a single file with a glob.
            parent_dir, file_name = str(source_path).rsplit("/", 1)
            return reader.parquet(f"{parent_dir}/{{{file_name}}}")
        if not source_path.exists():
            source_path.make_folder()
        return reader.parquet(self.path, recursiveFileLookup=True)

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.MESSAGES).parquet(
            self.path, recursiveFileLookup=True
        )

    def send(self, messages: DataFrame, shipment_id: str) -> None:
        """Write a batch of messages atomically, skipping it if ``shipment_id`` has already been written."""
        target_path = f"{self.path}/{shipment_id}"
        if not SharedPath(self.spark, target_path).exists():
            staging_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
            messages.write.parquet(staging_path)
            SharedPath(self.spark, staging_path).rename(target_path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which ``options`` are passed unchanged.

    Kafka delivers at least once and does not guarantee ordering across concurrent producers, so each record carries
    ``shipment`` (the producer's batch id) and ``message_id`` headers. Resending a batch writes only the missing
    messages, and readers deduplicate on both headers. Streams only drop duplicates read within ``repeat_window``
    of each other.

    All messages in a batch share one key. They are distributed across the topic's ``n_partitions`` by message id
    or, if that is not set, by configuring the producer's partitioner to ignore keys.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    n_partitions: int | None = None
    repeat_window: str = "1 day"

    def stream(self) -> DataFrame:
        messages = from_kafka_records(self._records(self.spark.readStream))
        has_shipment_id = col("shipment").isNotNull()
        # The watermark uses processing time, so it only expires state and never drops a message as late.
        timestamped = messages.filter(has_shipment_id).withColumn(
            "read_at", current_timestamp()
        )
        deduped = timestamped.withWatermark(
            "read_at", self.repeat_window
        ).dropDuplicatesWithinWatermark(_DEDUP_KEY)
        return (
            deduped.drop("read_at")
            .unionByName(messages.filter(~has_shipment_id))
            .drop("shipment")
        )

    def read(self) -> DataFrame:
        return (
            from_kafka_records(self._records(self.spark.read))
            .dropDuplicates(_DEDUP_KEY)
            .drop("shipment")
        )

    def send(self, messages: DataFrame, shipment_id: str) -> None:
        sent = from_kafka_records(self._records(self.spark.read)).filter(
            col("shipment") == shipment_id
        )
        missing = messages.join(sent.select("message_id"), "message_id", "left_anti")
        self._produce(to_kafka_records(missing, shipment_id, self.n_partitions))

    def _records(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection,
        }
        return reader.format("kafka").options(**options).load()

    def _produce(self, records: DataFrame) -> None:
        options = {
            "topic": self.name,
            "kafka.partitioner.ignore.keys": "true",
            **self._connection,
        }
        records.write.format("kafka").options(**options).save()

    @property
    def _connection(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "includeHeaders": "true",
            **self.options,
        }


def to_kafka_records(
    messages: DataFrame, shipment_id: str, n_partitions: int | None = None
) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    headers = {
        _ID_HEADER: col("message_id").cast("string"),
        _SHIPMENT_HEADER: lit(shipment_id),
    }
    entries = (
        struct(lit(k).alias("key"), v.cast("binary").alias("value"))
        for k, v in headers.items()
    )
    partition = (
        [pmod("message_id", lit(n_partitions)).cast("int").alias("partition")]
        if n_partitions
        else []
    )
    return messages.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        array(*entries).alias("headers"),
        *partition,
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages with an additional ``shipment`` column.

    Records from external producers get a ``message_id`` derived from their offset and partition.
    """
    fallback_id = shiftleft("offset", _PARTITION_BITS) + col("partition")
    since_epoch = expr("INTERVAL 1 MILLISECOND") * unix_millis("timestamp")
    return records.select(
        coalesce(_get_header(_ID_HEADER).try_cast("bigint"), fallback_id).alias(
            "message_id"
        ),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        (expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch).alias("sent_at"),
        _get_header(_SHIPMENT_HEADER).alias("shipment"),
    )


def _get_header(name: str) -> Column:
    return get(F.filter("headers", lambda header: header["key"] == name), 0)[
        "value"
    ].cast("string")
