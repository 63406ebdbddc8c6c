"""Size estimates for choosing between broadcast and shuffle joins and for setting task counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.support.scratch import materialize

_BYTES_PER_SCAN_TASK = 32 << 20
_UNKNOWN_SIZE_THRESHOLD = 1 << 55


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for stored tables, usually an overestimate for derived data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def has_known_size(df: DataFrame) -> bool:
    """Return whether the size estimate is usable. Spark reports exabytes for sources without statistics, like Kafka."""
    return estimate_size_bytes(df) <= _UNKNOWN_SIZE_THRESHOLD


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` lie within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether each shuffle partition of ``df`` fits within the broadcast threshold, assuming no skew."""
    spark = df.sparkSession
    return estimate_size_bytes(df) <= _get_broadcast_threshold(
        spark
    ) * get_shuffle_partitions(spark)


def materialize_for_size_estimate(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to get an accurate size, unless its estimate is already small enough to broadcast."""
    return df if fits_broadcast(df) else materialize(df, label)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def count_chunks(total: int, chunk_size: int) -> int:
    """Return ``total / chunk_size`` rounded up, with a minimum of one."""
    return max(1, -(-total // chunk_size))


def compute_task_count(spark: SparkSession, n_rows: int, least: int, most: int) -> int:
    """Return a task count: one per core if each gets ``least`` rows, and more if any would exceed ``most`` rows."""
    return max(
        count_chunks(n_rows, most),
        min(spark.sparkContext.defaultParallelism, count_chunks(n_rows, least)),
    )


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by ``key`` so that expensive downstream processing uses every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, key)
        if estimate_size_bytes(df) < cores * _BYTES_PER_SCAN_TASK
        else df
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
