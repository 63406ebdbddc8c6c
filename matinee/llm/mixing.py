"""Mix sources to target weights using balanced sampling (the cube method).

If a source's target is 1.3 times its size, each document is included once, and a second time with probability 0.3.
Independent sampling would miss the target by the word count of a few long documents. The cube method uses the same
inclusion probabilities, but keeps each source's word and document counts at their expected values. The flight phase
runs in blocks of bounded size. The few documents left undecided in each block are merged into the blocks of the next
level, and the last dozen of each source are rounded together in the landing phase. This distributes a source of any
size across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from matinee.llm.corpus import doc_id, assign_row_refs, word_count
from matinee.llm.kernels.cube import MAX_LANDING_UNITS, draw, fly
from matinee.operators.joins import lookup_join
from matinee.operators.ordering import add_row_numbers
from matinee.support.frames import union_all
from matinee.support.scratch import materialize

DOCS_PER_BLOCK = 2048

_SAMPLING_UNIT_SCHEMA = "ref long, doc_id long, size long, lot long, source_key string, block long, n_blocks long, chance double"


class SourceMixer:
    """Resamples a corpus to ``share`` times its word count, in proportion to ``weights`` (``source``, ``weight``).

    Each source is capped at ``max_epochs`` epochs, and its excess budget is redistributed to the others by weight.
    Null is treated as a regular source, and sources without a weight are not sampled. The sample depends on the rows
    and the ``seed``, but not on row order or partitioning.
    """

    def __init__(
        self,
        weights: DataFrame,
        share: float = 1.5,
        max_epochs: int = 2,
        seed: int = 0,
        block_docs: int = DOCS_PER_BLOCK,
    ):
        self._weights = weights.groupBy(_source_join_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        self._share = share
        self._max_epochs = max_epochs
        self._seed = seed
        self._block_docs = block_docs

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` for each input row.

        Sizes are word counts, and documents are never truncated. Null and empty texts have size 0. Rows with a null
        or duplicate id are sampled like any other. Empty input produces empty output. A source typically misses its
        target by a few words, but can miss by up to half of a document that is larger than the rest of its block
        combined. Other columns are ignored, regardless of their names.
        """
        rows = docs.select(
            monotonically_increasing_id().alias("ref"), "doc_id", "source", "text"
        )
        sampled_words = (col("size") * col("copies")).alias("taken")
        return self._draw(rows).select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies"
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return each row with all its columns, repeated according to its ``copies`` in ``plan``."""
        rows = assign_row_refs(docs)
        copies = self._draw(
            rows.select("ref", "row.doc_id", "row.source", "row.text")
        ).select("ref", "copies")
        return rows.join(copies, "ref").select(
            inline(array_repeat("row", col("copies").cast("int")))
        )

    def _draw(self, rows: DataFrame) -> DataFrame:
        units = rows.select(
            "ref", doc_id(), _source_join_key(), word_count(col("text")).alias("size")
        )
        units = materialize(
            units.withColumn("lot", xxhash64(lit(self._seed), "doc_id", "size")),
            "sizes",
        )
        sources = materialize(self._targets(units), "targets")
        epochs = coalesce(try_divide("target", "source_size"), lit(0.0))
        n_blocks = ceil(col("n_docs") / self._block_docs)
        # Assign rows to blocks round-robin. Bucketing by the `lot` hash would skew rows with equal id and size into one block.
        units = add_row_numbers(units, ["source_key", "lot"], "turn")
        units = lookup_join(units, sources, "source_key").select(
            "ref",
            "doc_id",
            "size",
            "lot",
            "source_key",
            pmod("turn", n_blocks).alias("block"),
            n_blocks.alias("n_blocks"),
            (epochs - floor(epochs)).alias("chance"),
        )
        sampled = lookup_join(self._settle(units), sources, "source_key")
        return sampled.withColumn("copies", floor(epochs) + col("chance").cast("long"))

    def _targets(self, units: DataFrame) -> DataFrame:
        """Compute each source's ``target`` by water-filling: raise the words per unit of weight until the budget is used."""
        sizes = units.groupBy("source_key").agg(
            F.sum("size").alias("source_size"), count("*").alias("n_docs")
        )
        sources = materialize(
            sizes.join(self._weights, "source_key", "left").fillna({"weight": 0.0}),
            "sources",
        )
        size = col("source_size")
        weight = col("weight")
        words_per_weight = 0.0
        max_words = size * float(self._max_epochs)
        while True:
            is_capped = weight * words_per_weight >= max_words
            sums = sources.agg(
                F.sum(size),
                F.sum(when(is_capped, max_words)),
                F.sum(when(~is_capped, weight)),
            ).first()
            total_words, capped_words, uncapped_weight = (value or 0 for value in sums)
            next_words_per_weight = (
                (self._share * total_words - capped_words) / uncapped_weight
                if uncapped_weight
                else words_per_weight
            )
            if next_words_per_weight <= words_per_weight:
                return sources.withColumn(
                    "target", least(weight * words_per_weight, max_words)
                )
            words_per_weight = next_words_per_weight

    def _settle(self, units: DataFrame) -> DataFrame:
        """Run the cube method level by level until every inclusion probability (``chance``) is 0 or 1."""
        fan_in = max(2, self._block_docs // MAX_LANDING_UNITS)
        decided_dfs = []
        next_level_columns = {
            "block": floor(col("block") / fan_in),
            "n_blocks": ceil(col("n_blocks") / fan_in),
        }
        while not decided_dfs or not units.isEmpty():
            updated_units = materialize(
                units.groupBy("source_key", "block").applyInArrow(
                    _run_block_flight_phase, _SAMPLING_UNIT_SCHEMA
                ),
                "flight",
            )
            is_decided = col("chance").isin(0.0, 1.0)
            decided_dfs.append(updated_units.filter(is_decided))
            units = updated_units.filter(~is_decided).withColumns(next_level_columns)
        return union_all(decided_dfs)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``. Sources are sorted by code point, nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    return sources.select(
        "source",
        lit(list(weights))[((col("place") - 1) % len(weights)).cast("int")].alias(
            "weight"
        ),
    )


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("source_key")


def _run_block_flight_phase(units: pa.Table) -> pa.Table:
    units = units.sort_by(
        [("size", "ascending"), ("lot", "ascending"), ("ref", "ascending")]
    )
    rng = np.random.default_rng(units["lot"].to_numpy().view(np.uint64).sum())
    is_last_block = units["n_blocks"][0].as_py() == 1
    probs = (draw if is_last_block else fly)(
        units["chance"].to_numpy(), units["size"].to_numpy() * 1.0, rng
    )
    return units.drop_columns("chance").append_column("chance", pa.array(np.abs(probs)))
