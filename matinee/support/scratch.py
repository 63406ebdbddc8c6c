"""Scratch storage in the cluster's shared directory, where intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from matinee.session import settings
from matinee.support.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Use small row groups and check their size from the first row, since a single row can be several megabytes.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

_application_folders: dict[tuple[str, str], str] = {}


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors. It is deleted when the application exits."""
    shared_dir = _get_shared_folder(spark)
    key = spark.sparkContext.applicationId, shared_dir
    if key not in _application_folders:
        _application_folders[key] = SharedPath(spark, shared_dir).make_temporary_child(
            "matinee"
        )
    return f"{_application_folders[key]}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating lineage and providing size statistics."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchTable:
    """A temporary table for a large intermediate result, compressed and cleaned up early to minimize disk usage.

    Upstream shuffle files are released once the table is written, and ``drop`` deletes the table itself.
    """

    def __init__(self, rows: DataFrame, label: str):
        spark = rows.sparkSession
        self._folder = SharedPath(spark, new_scratch_path(spark, label))
        with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(str(self._folder))
        self.rows = spark.read.schema(rows.schema).parquet(str(self._folder))

    def drop(self) -> None:
        self._folder.delete()


def _get_shared_folder(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
