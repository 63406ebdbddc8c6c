"""Deliveries: the raw lines of the four feeds, stored as text files or in archive tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    struct,
    url_decode,
)

from matinee.operators.joins import lookup_join
from matinee.operators.parsing import Feed
from matinee.sources.warehouse import Warehouse
from matinee.support.files import NO_FILE_AGE_LIMIT, SharedPath
from matinee.support.threads import run_concurrently

# Spark's placeholder for a null or empty partition value in directory names.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class Delivery(Protocol):
    def lines(self, feed: Feed) -> DataFrame:
        """Return the feed's lines as ``file_name`` and ``raw_line`` columns."""

    def ordered_lines(self, feed: Feed) -> DataFrame:
        """Return the lines with a ``position`` sort key for delivery order.

        The key need not be numeric, which avoids the cost of numbering the lines.
        """

    def numbered_lines(self, feed: Feed) -> DataFrame:
        """Return the lines with a ``line_id`` that increases in delivery order."""


@dataclass(frozen=True)
class TextDelivery:
    """Text files under ``<root>/ratings``, ``/movies``, ``/tags`` and ``/links``, delivered in file name order.

    For batch jobs, a feed may also be a single file, such as ``<root>/ratings.csv``. Files in a Spark partition
    directory ``file_name=<name>`` are treated as a single file with that name.
    """

    spark: SparkSession
    root: str

    def folder(self, feed: Feed) -> str:
        return f"{self.root}/{feed.name}"

    def lines(self, feed: Feed) -> DataFrame:
        return self._text(feed).select(*_line_columns())

    def ordered_lines(self, feed: Feed) -> DataFrame:
        scan_id = monotonically_increasing_id().alias("scan_id")
        position = struct("_metadata.file_path", "_metadata.file_block_start", scan_id)
        return self._text(feed).select(position.alias("position"), *_line_columns())

    def numbered_lines(self, feed: Feed) -> DataFrame:
        """Number the lines from 1 without a global sort; only the line counts per file split are sorted."""
        lines = self.ordered_lines(feed).select("position.*", "file_name", "raw_line")
        split_key = ["file_path", "file_block_start"]
        cumulative_count = F.sum("n_lines").over(Window.orderBy(*split_key))
        offsets = (
            lines.groupBy(*split_key)
            .agg(count("*").alias("n_lines"), F.max("scan_id").alias("last_id"))
            .select(*split_key, (cumulative_count - col("last_id")).alias("shift"))
        )
        line_id = (col("scan_id") + col("shift")).alias("line_id")
        return lines.join(offsets, split_key).select(line_id, "file_name", "raw_line")

    def stream(self, feed: Feed, files_per_batch: int = 1000) -> DataFrame:
        """Stream the lines of a feed's files as they arrive. Files must be moved into the directory atomically."""
        SharedPath(self.spark, self.folder(feed)).make_folder()
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT
        )
        return reader.text(self.folder(feed), recursiveFileLookup=True).select(
            *_line_columns()
        )

    def receive(
        self, feed: Feed, numbered_lines: DataFrame, whole_files: bool = False
    ) -> None:
        """Append lines to a feed, partitioned by ``file_name`` and sorted by ``line_id``.

        Large files are split across tasks. Set ``whole_files`` to write one file per name, as streaming reads require.
        """
        sort_columns = ["file_name", "line_id"]
        repartitioned_df = (
            numbered_lines.repartition("file_name")
            if whole_files
            else numbered_lines.repartitionByRange(*sort_columns)
        )
        lines = repartitioned_df.sortWithinPartitions(*sort_columns).select(
            "file_name", "raw_line"
        )
        lines.write.partitionBy("file_name").mode("append").text(self.folder(feed))

    def _text(self, feed: Feed) -> DataFrame:
        return self.spark.read.text(
            self.folder(feed) + "{,.csv,.txt}", recursiveFileLookup=True
        )


@dataclass(frozen=True)
class ArchivedDelivery:
    """A delivery archived with one row per line in the tables ``rating_lines``, ``movie_lines`` and so on."""

    archive: Warehouse

    def lines(self, feed: Feed) -> DataFrame:
        return self.numbered_lines(feed).drop("line_id")

    def ordered_lines(self, feed: Feed) -> DataFrame:
        return self.numbered_lines(feed).withColumnRenamed("line_id", "position")

    def numbered_lines(self, feed: Feed) -> DataFrame:
        return self.archive.read(feed.archive_table)

    def restore(self, root: str, feeds: Iterable[Feed]) -> TextDelivery:
        """Write the lines of ``feeds`` as text files under ``root``, which must not already contain them."""
        delivery = TextDelivery(self.archive.spark, root)
        run_concurrently(
            delivery.spark,
            (
                partial(delivery.receive, feed, self.numbered_lines(feed))
                for feed in feeds
            ),
        )
        return delivery


@dataclass(frozen=True)
class AcceptedDelivery:
    """A delivery filtered to the files accepted in ``verdicts`` (columns ``feed``, ``file_name`` and ``accepted``)."""

    whole: Delivery
    verdicts: DataFrame

    def lines(self, feed: Feed) -> DataFrame:
        return self._accepted(self.whole.lines(feed), feed)

    def ordered_lines(self, feed: Feed) -> DataFrame:
        return self._accepted(self.whole.ordered_lines(feed), feed)

    def numbered_lines(self, feed: Feed) -> DataFrame:
        return self._accepted(self.whole.numbered_lines(feed), feed)

    def _accepted(self, lines: DataFrame, feed: Feed) -> DataFrame:
        accepted_files = self.verdicts.filter(
            (col("feed") == feed.name) & col("accepted")
        ).select("file_name")
        return lookup_join(lines, accepted_files, "file_name", "left_semi")


def _line_columns() -> list[Column]:
    encoded_partition = nullif(
        regexp_extract("_metadata.file_path", "/file_name=([^/]+)/[^/]+$", 1), lit("")
    )
    partition_value = replace(
        _decode_file_name(_decode_file_name(encoded_partition)),
        lit(_NULL_PARTITION_VALUE),
    )
    file_name = coalesce(partition_value, _decode_file_name(col("_metadata.file_name")))
    return [file_name.alias("file_name"), col("value").alias("raw_line")]


def _decode_file_name(name: Column) -> Column:
    """Decode a URI-encoded file name from Spark, treating a plus sign as a literal rather than a space."""
    return url_decode(replace(name, lit("+"), lit("%2B")))
