"""Versioned tables that can be read during writes. Each write creates a directory, visible once committed."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from matinee.support.files import SharedPath
from matinee.support.frames import create_local_df

SUCCESS_MARKER = "_SUCCESS"

_CHANGES = "changes"
_PACK = "pack"
_SNAPSHOT = "snapshot"


class _VersionFolder(NamedTuple):
    version: int
    kind: str
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table consisting of its latest snapshot and the deltas appended since.

    Each version is written at most once, so replaying a micro-batch after a failure is idempotent.
    ``combine`` merges rows across versions, for example by keeping the latest row or summing per key.
    The cost of an update therefore depends on its own size, not on the size of the table.
    Deltas up to the latest snapshot or pack (compacted deltas) are no longer read, so a retention policy
    can expire them.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def next_version(self) -> int:
        return next((part.version + 1 for part in self._live_parts()), 0)

    def add(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df`` as the given version, which defaults to the next one."""
        self._write(df, _CHANGES, version)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from its current contents."""
        self._write(df, _SNAPSHOT, version)

    def compact(self) -> None:
        """Compact recent deltas to reduce the number of directories that readers scan.

        A table with ``combine`` is rewritten as a snapshot. An append-only table has only its latest deltas
        merged into a pack, so previously compacted rows are never rewritten.
        """
        deltas = list(takewhile(lambda part: part.kind == _CHANGES, self._live_parts()))
        if deltas and self.combine:
            self.replace(self.read(before=deltas[0].version + 1), deltas[0].version)
        elif deltas:
            self._write(self._scan(deltas), _PACK, deltas[0].version)

    def read(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Read the current table, or its state prior to version ``before``, skipping parts older than ``since``."""
        parts = list(
            takewhile(lambda part: part.version >= since, self._live_parts(before))
        )
        df = self._scan(parts)
        return (
            self.combine(df)
            if self.combine and parts and parts[0].kind != _SNAPSHOT
            else df
        )

    def _scan(self, parts: list[_VersionFolder]) -> DataFrame:
        if not parts:
            return create_local_df(self.spark, [], self.schema)
        reader = (
            self.spark.read.format(self.format)
            .options(**self.options)
            .schema(self.schema)
        )
        return reader.load([part.path for part in parts])

    def _live_parts(
        self, before: int | None = None, kinds: str = f"{_CHANGES},{_PACK}"
    ) -> Iterator[_VersionFolder]:
        """Yield committed parts, newest first, back to the latest snapshot. A pack supersedes earlier deltas."""
        for version_dir in SharedPath(self.spark, self.path).glob(
            f"*-{{{kinds},{_SNAPSHOT}}}"
        ):
            version, kind = version_dir.rsplit("/", 1)[1].split("-")
            if (before is None or int(version) < before) and _success_marker_path(
                self.spark, version_dir
            ).exists():
                yield _VersionFolder(int(version), kind, version_dir)
                if kind == _PACK and kinds != _PACK:
                    yield from self._live_parts(int(version), _PACK)
                    return
                if kind == _SNAPSHOT:
                    return

    def _write(self, df: DataFrame, kind: str, version: int | None) -> None:
        version_dir = f"{self.path}/{self.next_version() if version is None else version:09d}-{kind}"
        write_once(
            self.spark,
            df.write.format(self.format).options(**self.options),
            version_dir,
        )


def write_once(spark: SparkSession, writer: DataFrameWriter, output_dir: str) -> None:
    """Write to ``output_dir`` and add a success marker. Skip the write if the marker already exists."""
    marker = _success_marker_path(spark, output_dir)
    if not marker.exists():
        writer.mode("overwrite").save(output_dir)
        if not marker.exists():  # Some clusters disable Spark's own _SUCCESS marker.
            marker.write_json({})


def _success_marker_path(spark: SparkSession, output_dir: str) -> SharedPath:
    return SharedPath(spark, f"{output_dir}/{SUCCESS_MARKER}")
