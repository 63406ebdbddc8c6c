"""A keyed store with upsert semantics: each row overwrites any earlier row with the same key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegralType, StructType

from matinee.operators.ranking import latest_per_key
from matinee.session import get_settings_by_prefix
from matinee.sources.database import Database
from matinee.sources.versioned import VersionedTable
from matinee.support.scratch import new_scratch_path

SETTINGS_PREFIX = "spark.matinee.store."

# Supported file formats, with the options needed to round-trip strings unchanged.
_FILE_FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "avro": {},
    "csv": {
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
_VERSION_COLUMN = "store_version"


@dataclass(frozen=True)
class KeyedStore:
    """A store of ``schema`` rows, backed by the Spark data source given by ``format`` and ``options``.

    * With file formats, each upsert writes a new version under ``path``, and reads return the latest row per key.
    * With ``jdbc``, each upsert is merged by key into the table ``dbtable`` at ``url``.
    * Any other connector must support upserts natively. The caller confirms this by setting ``upsert_mode`` to the
      save mode that upserts. Otherwise a ``ValueError`` is raised, since the connector might be append-only.
    """

    spark: SparkSession
    schema: str
    key: Sequence[str]
    format: str
    options: Mapping[str, str] = field(repr=False)
    upsert_mode: str | None = None

    def __post_init__(self) -> None:
        if not (self._is_files or self._is_database or self.upsert_mode):
            raise ValueError(
                f"{self.format} is not known to overwrite by key; if it does, name its save mode for that"
            )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys. The operation is idempotent."""
        df = self._typed(df)
        if self._is_files:
            version = self._files.next_version()
            self._files.add(
                df.withColumn(_VERSION_COLUMN, lit(version).cast("bigint")), version
            )
        elif self._is_database:
            self._database.upsert(self.options["dbtable"], df, self.key)
        else:
            df.write.format(self.format).options(**self.options).mode(
                self.upsert_mode
            ).save()

    def read(self) -> DataFrame:
        if self._is_files:
            return self._files.read().drop(_VERSION_COLUMN)
        if self._is_database:
            is_integer_key = isinstance(
                StructType.fromDDL(self.schema)[self.key[0]].dataType, IntegralType
            )
            return self._typed(
                self._database.read(
                    self.options["dbtable"], self.key[0] if is_integer_key else None
                )
            )
        return self._typed(
            self.spark.read.format(self.format).options(**self.options).load()
        )

    def compact(self) -> None:
        """Compact a file-based store to drop superseded rows. Other backends handle this themselves."""
        if self._is_files:
            self._files.compact()

    @property
    def _is_files(self) -> bool:
        return self.format.lower() in _FILE_FORMATS

    @property
    def _is_database(self) -> bool:
        return self.format.lower() == "jdbc"

    @property
    def _files(self) -> VersionedTable:
        options = {**_FILE_FORMATS[self.format.lower()], **self.options}
        path = options.pop("path")
        schema = f"{self.schema}, {_VERSION_COLUMN} BIGINT"
        return VersionedTable(
            self.spark, path, schema, self._newest, self.format, options
        )

    @property
    def _database(self) -> Database:
        properties = {
            name: value
            for name, value in self.options.items()
            if name not in ("url", "dbtable")
        }
        return Database(self.spark, self.options["url"], properties)

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, [_VERSION_COLUMN])

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            [
                col(column.name).cast(column.dataType)
                for column in StructType.fromDDL(self.schema)
            ]
        )


def get_configured_store(
    spark: SparkSession, schema: str, key: Sequence[str]
) -> KeyedStore:
    """Return the store configured under ``spark.matinee.store.``, defaulting to Parquet files in a scratch directory.

    ``format`` selects the connector and ``upsertMode`` its save mode; all other settings are passed as options.
    """
    options = get_settings_by_prefix(spark, SETTINGS_PREFIX) or {
        "path": new_scratch_path(spark, "store")
    }
    connector = options.pop("format", "parquet")
    upsert_mode = options.pop("upsertMode", None)
    return KeyedStore(spark, schema, key, connector, options, upsert_mode)
