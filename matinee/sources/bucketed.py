"""Large keyed tables stored in hash buckets, so that a micro-batch reads or rewrites only a few buckets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from matinee.operators.ranking import latest_per_key
from matinee.sources.versioned import SUCCESS_MARKER, VersionedTable, write_once
from matinee.support.files import SharedPath
from matinee.support.frames import create_local_df
from matinee.support.scratch import new_scratch_path
from matinee.support.sizing import estimate_size_bytes, count_chunks

BUCKET_BYTES = 512 << 10

_SMALL_BUCKET_COUNT = 4
_MAX_LOOKUP_BUCKETS = 1 << 14


class LookupTable:
    """A hash-partitioned scratch copy of ``df``, which should have few rows per ``key`` of the stored table ``origin``.

    There is one bucket per ``BUCKET_BYTES`` of ``origin``, whose size can be estimated without scanning it.
    """

    def __init__(self, df: DataFrame, key: str, origin: DataFrame):
        spark = df.sparkSession
        n_buckets = min(
            count_chunks(estimate_size_bytes(origin), BUCKET_BYTES), _MAX_LOOKUP_BUCKETS
        )
        self._bucket = _bucket([key], n_buckets)
        path = new_scratch_path(spark, "lookup")
        bucketed_df = df.withColumn("bucket", self._bucket)
        bucketed_df.repartition("bucket").write.partitionBy("bucket").parquet(path)
        self._rows = spark.read.schema(bucketed_df.schema).parquet(path)
        self._n_buckets = n_buckets

    def near(self, keys: DataFrame) -> DataFrame:
        """Return the rows of the buckets containing ``keys``, or all rows if there are too few buckets to prune."""
        if self._n_buckets <= _SMALL_BUCKET_COUNT:
            return self._rows.drop("bucket")
        bucket_ids = keys.agg(collect_set(self._bucket)).first()[0]
        return self._rows.filter(col("bucket").isin(bucket_ids)).drop("bucket")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps, for each ``key``, the row with the highest ``precedence`` column values.

    New rows are appended to a log. Each bucket has base files, into which ``compact`` merges the log, one bucket at
    a time. Reads deduplicate only the keys in the recent log and return all other rows as stored.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    precedence: Sequence[str]
    n_buckets: int

    def begin(self, df: DataFrame) -> None:
        """Initialize the table from ``df``, unless it is already initialized."""
        bucketed_df = self._latest(df).withColumn(
            "bucket", _bucket(self.key, self.n_buckets)
        )
        writer = (
            bucketed_df.hint("rebalance", "bucket")
            .write.format("parquet")
            .partitionBy("bucket")
        )
        write_once(self.spark, writer, f"{self._bases_folder}/start")

    def add(self, df: DataFrame, version: int) -> None:
        """Append ``df`` to the log as ``version``. Do nothing if that version already exists."""
        self._log.add(df, version)

    def compact(self) -> None:
        """Merge the log into the bucket with the oldest base version."""
        bases = self._bases()
        end_version = self._log.next_version()
        bucket = min(bases, key=lambda bucket_id: bases[bucket_id][0])
        start_version, base_paths = bases[bucket]
        log_df = self._log.read(end_version, start_version).filter(
            _bucket(self.key, self.n_buckets) == bucket
        )
        merged_df = self._latest(self._scan(base_paths).unionByName(log_df))
        write_once(
            self.spark,
            merged_df.write.format("parquet"),
            f"{self._bases_folder}/{end_version:09d}-{bucket}",
        )

    def read(self) -> DataFrame:
        versions, base_paths = zip(*self._bases().values())
        base_df = self._scan(sum(base_paths, []))
        log_df = self._log.read(since=min(versions))
        matched_df, unmatched_df = (
            base_df.join(log_df, list(self.key), how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched_df.unionByName(self._latest(matched_df.unionByName(log_df)))

    @property
    def _log(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/log", self.schema)

    @property
    def _bases_folder(self) -> str:
        return f"{self.path}/in-{self.n_buckets}-buckets"

    def _bases(self) -> dict[int, tuple[int, list[str]]]:
        """Map each bucket to its first uncompacted log version and the path of its base files, if any."""
        bases_dir = SharedPath(self.spark, self._bases_folder)
        bases = {}
        for marker in bases_dir.glob(f"*-*/{SUCCESS_MARKER}"):
            path = marker.removesuffix(f"/{SUCCESS_MARKER}")
            version, bucket = map(int, path.rsplit("/", 1)[1].split("-"))
            bases.setdefault(bucket, (version, [path]))
            if len(bases) == self.n_buckets:
                return bases
        initial_bases = {
            int(path.rsplit("=", 1)[1]): (0, [path])
            for path in bases_dir.glob("start/bucket=*")
        }
        return dict.fromkeys(range(self.n_buckets), (0, [])) | initial_bases | bases

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, self.precedence)


def _bucket(key: Sequence[str], n_buckets: int) -> Column:
    return pmod(xxhash64(*key), lit(n_buckets)).cast("int")
