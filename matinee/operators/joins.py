"""Skew-tolerant joins between a fact table and a lookup table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
)

from matinee.support.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    fits_hash_join,
    count_chunks,
    get_shuffle_partitions,
)

_SAMPLE_BYTES = 8 << 20
_MIN_SAMPLE_SHARE = 0.01
_MAX_HOT_KEYS = 1000
_SALTS_PER_PARTITION = 4


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``facts`` to ``lookup``, which has few rows per value of ``key``.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Spark broadcasts a side that fits within the
    session's broadcast threshold. Otherwise both sides are shuffled: each hot key is salted in proportion to its
    share of the rows, and only the ``lookup`` rows for those keys are replicated. When ``facts`` is small, as in
    a micro-batch, ``lookup`` is first filtered by a semi-join on the fact keys to reduce the shuffle.
    """
    if fits_broadcast(lookup):
        return facts.join(lookup, key, how)
    if fits_broadcast(fact_keys := facts.select(key)):
        lookup = lookup.join(fact_keys.distinct(), key, "left_semi")
    n_salts = _salt_counts(fact_keys, key)
    # The partition ID spreads duplicate rows across salts and is stable across task retries.
    salted_facts = facts.withColumn(
        "salt", pmod(F.hash(spark_partition_id(), *facts.columns), n_salts)
    )
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    if fits_hash_join(lookup):
        replicated_lookup = replicated_lookup.hint("shuffle_hash")
    return salted_facts.join(replicated_lookup, [key, "salt"], how).drop("salt")


def add_membership_flag(
    facts: DataFrame, members: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row's key is in ``members``, whose keys must be unique."""
    flagged_keys = members.select(key, lit(True).alias(flag_column))
    return lookup_join(facts, flagged_keys, key).withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def _salt_counts(keys: DataFrame, key: str) -> Column:
    """Return the number of salts for each row's key. Sampling only affects partitioning, never the join result."""
    max_salts = get_shuffle_partitions(keys.sparkSession) * _SALTS_PER_PARTITION
    sample_fraction = min(
        1.0, max(_MIN_SAMPLE_SHARE, _SAMPLE_BYTES / max(1, estimate_size_bytes(keys)))
    )
    key_counts = keys.sample(sample_fraction, seed=0).dropna().rollup(key).count()
    top_key_counts = dict(
        key_counts.orderBy(desc("count"), key).limit(_MAX_HOT_KEYS + 1).collect()
    )
    n_sampled = top_key_counts.pop(None, 0)
    salts_by_key = {
        value: count_chunks(count * max_salts, n_sampled)
        for value, count in top_key_counts.items()
        if count * max_salts > n_sampled
    }
    n_salts = when(col(key).isNull(), max_salts)
    if salts_by_key:
        salt_count_map = map_from_arrays(
            lit(list(salts_by_key)), lit(list(salts_by_key.values()))
        )
        n_salts = n_salts.when(
            col(key).isin(*salts_by_key), try_element_at(salt_count_map, key)
        )
    return n_salts.otherwise(1)
