"""Export factor models as ``pyspark.ml`` pipelines, for use with other ``pyspark.ml`` tools.

``pyspark.ml``'s own solver processes all ratings for an id in one task, so the factors come from ``fitting`` instead,
which minimizes the same loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matinee.operators.joins import lookup_join
from matinee.operators.model import FactorModel
from matinee.operators.ordering import add_row_numbers

_MAX_INDEX = 2**31 - 1


@dataclass(frozen=True)
class IndexedPipelineModel:
    """A fitted ML pipeline, with lookup tables that map user and movie ids to its 32-bit indices."""

    fitted: PipelineModel
    user_numbers: DataFrame
    movie_numbers: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, dropping rows whose user or movie was not seen in training."""
        scored = self.fitted.transform(
            _join_id_indices(df, self.user_numbers, self.movie_numbers)
        )
        return scored.select(*df.columns, col("prediction").cast("double"))

    def factors(self) -> FactorModel:
        """Return the factors keyed by the original ids, as the serving jobs expect."""

        def restore_ids(vectors: DataFrame, indices: DataFrame, side: str) -> DataFrame:
            joined = indices.join(vectors.withColumnRenamed("id", side), side)
            return joined.select(f"{side}_id", col("features").cast("array<double>"))

        als = self.fitted.stages[-1]
        return FactorModel(
            restore_ids(als.userFactors, self.user_numbers, "user"),
            restore_ids(als.itemFactors, self.movie_numbers, "movie"),
        )


def to_pipeline_model(model: FactorModel) -> IndexedPipelineModel:
    """Assign contiguous indices to a model's users and movies and wrap their factors in a single-stage ML pipeline."""
    users = add_row_numbers(model.users, ["user_id"], "user")
    movies = add_row_numbers(model.movies, ["movie_id"], "movie")
    if max(users.count(), movies.count()) > _MAX_INDEX:
        raise ValueError("pyspark.ml cannot number this many ids")
    factor_jdfs = (
        vectors.selectExpr(
            f"INT(`{side}`) AS id", "CAST(features AS ARRAY<FLOAT>) AS features"
        )._jdf
        for side, vectors in (("user", users), ("movie", movies))
    )
    # PySpark cannot build an ALSModel from existing factors, so call the JVM constructor directly.
    stage = ALSModel(
        users.sparkSession._jvm.org.apache.spark.ml.recommendation.ALSModel(
            "als", model.rank, *factor_jdfs
        )
    )
    stage.setUserCol("user").setItemCol("movie").setColdStartStrategy("drop")
    return IndexedPipelineModel(
        PipelineModel([stage]), users.drop("features"), movies.drop("features")
    )


def _join_id_indices(
    df: DataFrame, user_indices: DataFrame, movie_indices: DataFrame
) -> DataFrame:
    return lookup_join(
        lookup_join(df, user_indices, "user_id", "inner"),
        movie_indices,
        "movie_id",
        "inner",
    )
