"""A directory of named Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matinee import schemas
from matinee.support.files import SharedPath
from matinee.support.threads import run_concurrently

_SUFFIX = ".parquet"
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables stored at ``<root>/<name>.parquet``.

    If ``database`` is set, published tables are also registered in the session catalog as ``<database>.<name>``,
    and registered tables are read through the catalog regardless of their storage location.
    """

    spark: SparkSession
    root: str
    database: str | None = None

    @classmethod
    def of_database(cls, spark: SparkSession, database: str) -> Warehouse:
        """Open a catalog database as a warehouse, creating it if missing, so jobs only need to share its name."""
        _create_database(spark, database)
        return cls(
            spark, unquote(spark.catalog.getDatabase(database).locationUri), database
        )

    def path(self, name: str) -> str:
        if not name.isidentifier():
            raise ValueError(f"not a table name: {name!r}")
        return f"{self.root}/{name}{_SUFFIX}"

    def has(self, name: str) -> bool:
        return (
            self._is_registered(name)
            or SharedPath(self.spark, self.path(name)).exists()
        )

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table, applying ``schema`` or else its declared schema, if any."""
        schema = schema or schemas.TABLES.get(name)
        if self._is_registered(name):
            df = self.spark.table(f"{self.database}.{name}")
            return df.to(StructType.fromDDL(schema)) if schema else df
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def catalog(self) -> DataFrame:
        """Return one row per movie.

        Prefers the ``catalog`` table, because an ingested ``movies`` table holds both original and corrected rows.
        """
        return self.read("catalog" if self.has("catalog") else "movies")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return it reloaded. ``df`` may be derived from the table itself."""
        return self.publish_all({name: df})[name]

    def publish_all(
        self,
        tables: Mapping[str, DataFrame],
        before_swap: Callable[[], None] = lambda: None,
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently.

        All tables are written to a staging directory before any is replaced, so a failed write changes nothing.
        """
        staging = Warehouse(self.spark, f"{self.root}/_staging-{uuid.uuid4().hex}")
        try:
            run_concurrently(
                self.spark,
                [
                    partial(df.write.parquet, staging.path(name))
                    for name, df in tables.items()
                ],
            )
            before_swap()
            swap_tasks = (
                partial(self._swap_in, name, df.schema, staging)
                for name, df in tables.items()
            )
            return dict(zip(tables, run_concurrently(self.spark, swap_tasks)))
        finally:
            SharedPath(self.spark, staging.root).delete()

    def register_views(self) -> None:
        """Register every table as a temporary view under its unqualified name."""
        for path in SharedPath(self.spark, self.root).glob(f"*{_SUFFIX}"):
            name = path.rsplit("/", 1)[1].removesuffix(_SUFFIX)
            self.read(name).createOrReplaceTempView(name)

    def _is_registered(self, name: str) -> bool:
        return self.database is not None and self.spark.catalog.tableExists(
            f"{self.database}.{name}"
        )

    def _swap_in(self, name: str, schema: StructType, staging: Warehouse) -> DataFrame:
        """Recreate the table through Spark and move the staged files in, without recomputing or copying data."""
        staged = SharedPath(self.spark, staging.path(name))
        target = SharedPath(self.spark, self.path(name))
        empty_df = self.spark.read.schema(schema).parquet(str(staged)).limit(0)
        writer = (
            empty_df.write.format("parquet")
            .mode("overwrite")
            .options(path=str(target), **_NO_SUCCESS_MARKER_OPTIONS)
        )
        if self.database is not None:
            _create_database(self.spark, self.database)
            writer.saveAsTable(f"{self.database}.{name}")
            staged.move_files(str(target))
            self.spark.catalog.refreshTable(f"{self.database}.{name}")
        elif target.exists():
            writer.save()
            staged.move_files(str(target))
            self.spark.catalog.refreshByPath(str(target))
        else:
            staged.rename(str(target))
        return self.spark.read.schema(schema).parquet(str(target))


def _create_database(spark: SparkSession, database: str) -> None:
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
