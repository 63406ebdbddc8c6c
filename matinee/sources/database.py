"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from matinee.session import get_settings_by_prefix
from matinee.support.frames import cached

SETTINGS_PREFIX = "spark.matinee.jdbc."

_EMBEDDED_URL = "jdbc:derby:memory:matinee;create=true"
_TEXT_TYPE = "VARCHAR(4000)"
# SQL templates for renaming a table, keyed by the subprotocol in the JDBC URL.
_RENAME_SQL_BY_DIALECT = {
    "db2": "RENAME TABLE {old} TO {unqualified}",
    "derby": "RENAME TABLE {old} TO {unqualified}",
    "sqlserver": "EXEC sp_rename '{old}', '{unqualified}'",
}
_DEFAULT_RENAME_SQL = "ALTER TABLE {old} RENAME TO {unqualified}"
_MULTI_RENAME_DIALECTS = ("mysql", "mariadb")


@dataclass(frozen=True)
class Database:
    """A database identified by a JDBC URL and connection ``properties``, such as user and password.

    At most ``connections`` tasks read or write concurrently, regardless of upstream parallelism.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, in parallel if ``split_by`` names an integer column to partition on."""
        partition_options = {}
        if split_by is not None:
            column = self._quoted(split_by)
            lower_bound, upper_bound = self._one_row(
                f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
            )
            if lower_bound is not None:
                partition_options = {
                    "column": split_by,
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                    "numPartitions": self.connections,
                }
        return self.spark.read.jdbc(
            self.url, table, properties=self._options, **partition_options
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to ``table``, creating the table if needed. Each task commits independently."""
        df.coalesce(self.connections).write.jdbc(
            self.url, table, "append", self._options
        )

    def replace(self, table: str, df: DataFrame, in_place: bool = False) -> None:
        """Overwrite ``table`` with ``df``, creating the table if needed. ``df`` must not contain duplicate rows.

        Tasks write to a staging table, which is then swapped with the target by renaming both in one transaction, so
        readers never see a partial write. With ``in_place``, the database copies the rows into the target instead,
        which is slower but preserves the table's indexes, grants and views.
        """
        self._create(table, df, "ignore")
        with self._staged(table, df) as staging_table:
            if in_place:
                self._transact(
                    f"DELETE FROM {table}", self._copy(df.columns, staging_table, table)
                )
            else:
                self._transact(*self._swap(table, staging_table))

    def upsert(self, table: str, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``df`` into ``table`` in one transaction via a staging table. ``df`` must be unique on ``key``."""
        self._create(table, df, "ignore")
        key_columns = list(map(self._quoted, key))
        with self._staged(table, df) as staging_table:
            join_condition = " AND ".join(
                f"staged.{column} = {table}.{column}" for column in key_columns
            )
            self._transact(
                f"CREATE INDEX {_unqualified_name(staging_table)}_key ON {staging_table} ({', '.join(key_columns)})"
            )
            self._transact(
                f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging_table} staged WHERE {join_condition})",
                self._copy(df.columns, staging_table, table),
            )

    @contextmanager
    def _staged(self, table: str, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a staging table, yield its name and drop it on exit.

        A task that is retried after committing writes its rows twice. A row count check detects this, so the
        database only deduplicates when the counts differ.
        """
        with self._scratch_table(table, df) as staging_table, cached(df) as cached_df:
            self.append(staging_table, cached_df)
            if (
                self._one_row(f"SELECT COUNT(*) AS n FROM {staging_table}")[0]
                == cached_df.count()
            ):
                yield staging_table
            else:
                with self._scratch_table(table, df) as deduplicated_table:
                    self._transact(
                        self._copy(
                            df.columns,
                            staging_table,
                            deduplicated_table,
                            "SELECT DISTINCT",
                        )
                    )
                    yield deduplicated_table

    @contextmanager
    def _scratch_table(self, table: str, template_df: DataFrame) -> Iterator[str]:
        name = f"{table}_{uuid.uuid4().hex[:8]}"
        self._create(name, template_df, "errorifexists")
        try:
            yield name
        finally:
            self._transact(f"DROP TABLE {name}")

    def _create(self, table: str, template_df: DataFrame, mode: str) -> None:
        """Create an empty table with the schema of ``template_df``, using VARCHAR for string columns.

        By default, Spark stores strings as large objects (CLOBs), which several databases cannot compare or index.
        """
        string_columns_ddl = ", ".join(
            f"`{name}` {_TEXT_TYPE}"
            for name, dtype in template_df.dtypes
            if dtype == "string"
        )
        type_options = (
            {"createTableColumnTypes": string_columns_ddl} if string_columns_ddl else {}
        )
        template_df.limit(0).write.jdbc(
            self.url, table, mode, type_options | self._options
        )

    def _copy(
        self, columns: Sequence[str], source: str, target: str, select: str = "SELECT"
    ) -> str:
        column_list = ", ".join(map(self._quoted, columns))
        return (
            f"INSERT INTO {target} ({column_list}) {select} {column_list} FROM {source}"
        )

    def _swap(self, first: str, second: str) -> list[str]:
        """Return the SQL statements that swap the names of two tables."""
        dialect = self.url.split(":")[1]
        renames = [(first, f"{second}_old"), (second, first), (f"{second}_old", second)]
        if dialect in _MULTI_RENAME_DIALECTS:
            return [
                "RENAME TABLE " + ", ".join(f"{old} TO {new}" for old, new in renames)
            ]
        rename_sql = _RENAME_SQL_BY_DIALECT.get(dialect, _DEFAULT_RENAME_SQL)
        return [
            rename_sql.format(old=old, unqualified=_unqualified_name(new))
            for old, new in renames
        ]

    @property
    def _options(self) -> dict[str, str]:
        return {
            "batchsize": str(self.batch_size),
            "fetchsize": str(self.batch_size),
            **self.properties,
        }

    def _one_row(self, query: str) -> Row:
        return self.spark.read.jdbc(
            self.url, f"({query}) one_row", properties=self._options
        ).first()

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def _transact(self, *statements: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database at ``spark.matinee.jdbc.url``; other settings with that prefix are connection properties.

    If no URL is set, a local session falls back to the in-memory Derby database bundled with Spark. It opens no port
    and is not visible to other processes, so a cluster must configure an external database.
    """
    properties = get_settings_by_prefix(spark, SETTINGS_PREFIX)
    if "url" in properties:
        return Database(spark, properties.pop("url"), properties)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    spark._jvm.System.getProperties().putIfAbsent("derby.stream.error.file", os.devnull)
    return Database(spark, _EMBEDDED_URL)


def _unqualified_name(table: str) -> str:
    return table.rpartition(".")[2]
