"""Directory operations and small JSON files on the file system Spark is configured to use."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

# By default, a file stream ignores files modified more than a week before the newest file it has seen.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


class SharedPath:
    """A path on a Hadoop-compatible file system, such as HDFS or local disk. ``str()`` returns the absolute path."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._spark = spark
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = SharedPath(self._spark, f"{self}/{prefix}-{uuid.uuid4().hex}")
        child.make_folder()
        self._fs.deleteOnExit(child._path)
        return str(child)

    def glob(self, pattern: str) -> Iterator[str]:
        """Lazily yield the paths under this directory that match ``pattern``, in descending name order."""
        matches = self._fs.globStatus(self._path.suffix(f"/{pattern}")) or []
        return (match.getPath().toString() for match in reversed(matches))

    def move_files(self, target_dir: str) -> None:
        """Move this directory's files to ``target_dir``, with Spark's ``_SUCCESS`` marker last."""
        names = [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]
        for name in sorted(names, key=lambda name: name.startswith("_")):
            SharedPath(self._spark, f"{self}/{name}").rename(f"{target_dir}/{name}")

    def rename(self, target: str) -> None:
        if not self._fs.rename(self._path, SharedPath(self._spark, target)._path):
            raise OSError(f"cannot rename {self} to {target}")

    def delete(self) -> None:
        """Recursively delete this path. Intended only for directories created by the current run."""
        self._fs.delete(self._path, True)

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, record: Any) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()

    def commit_json(self, record: Any) -> None:
        """Write a new JSON file atomically, so readers never see a partial write."""
        temp_path = SharedPath(
            self._spark,
            f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )
        temp_path.write_json(record)
        temp_path.rename(str(self))
