"""Named stream consumers, which define a job's checkpoint location, output tables and trigger."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matinee.sources.versioned import VersionedTable
from matinee.support.frames import cached
from matinee.support.sizing import has_known_size


class Compactable(Protocol):
    def compact(self) -> None:
        """Merge the table's small incremental writes into one."""


@dataclass(frozen=True)
class StreamJob:
    """A running query and a callable that reads its current result. Exiting a ``with`` block stops the query."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, *_: object) -> None:
        self.query.stop()

    def catch_up(self) -> None:
        """Block until all available data has been processed."""
        self.query.processAllAvailable()

    def finish(self) -> DataFrame:
        """Block until the query terminates and return its result."""
        with self:
            self.query.awaitTermination()
        return self.result()


@dataclass(frozen=True)
class Consumer:
    """Stores a job's checkpoint and tables under ``<folder>/<name>``. Restarting with the same path resumes the job.

    A micro-batch is triggered every ``interval``. With ``until_caught_up``, the job instead processes all available
    data and stops. Its tables are compacted every ``compact_every`` batches.
    """

    spark: SparkSession
    folder: str
    name: str
    interval: str = "5 seconds"
    until_caught_up: bool = False
    compact_every: int = 720

    def path(self, name: str) -> str:
        return f"{self.folder}/{self.name}/{name}"

    def table(
        self,
        name: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), schema, combine)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger_options = (
            {"availableNow": True}
            if self.until_caught_up
            else {"processingTime": self.interval}
        )
        return (
            writer.option("checkpointLocation", self.path("position"))
            .trigger(**trigger_options)
            .start()
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        tables_to_compact: Sequence[Compactable] = (),
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its id.

        The last batch is replayed after a failure. File-based batches are cheap to re-read. Batches from a broker or
        the state store are cached, so they are fetched only once and join planning has accurate size statistics.
        """

        def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
            is_file_batch = output_mode == "append" and has_known_size(batch_df)
            with nullcontext(batch_df) if is_file_batch else cached(batch_df) as df:
                process_batch(df, batch_id)
            if (batch_id + 1) % self.compact_every == 0:
                for table in tables_to_compact:
                    table.compact()

        return self.start(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_and_compact)
        )
