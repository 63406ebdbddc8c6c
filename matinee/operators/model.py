"""Matrix factorization models, which predict a rating as the dot product of a user vector and a movie vector."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, size

from matinee.functions.vectors import dot
from matinee.operators.joins import lookup_join
from matinee.support.scratch import materialize
from matinee.support.threads import run_concurrently


@dataclass(frozen=True)
class FactorModel:
    """Latent factors: ``users`` has ``user_id`` and ``features``; ``movies`` has ``movie_id`` and ``features``."""

    users: DataFrame
    movies: DataFrame

    @cached_property
    def rank(self) -> int:
        """The dimension of the factor vectors, or 1 if the model has no movies."""
        first_row = self.movies.select(size("features")).first()
        return first_row[0] if first_row else 1

    def for_users(self, users: DataFrame) -> FactorModel:
        """Return the model filtered to the users in ``users``, which may contain duplicates."""
        user_ids = users.select("user_id").distinct()
        return FactorModel(
            self.users.join(user_ids, "user_id", "left_semi"), self.movies
        )

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the unclipped prediction for each row's user and movie, or null if either is missing from the model."""
        joined = lookup_join(
            df, self.users.withColumnRenamed("features", "user_vector"), "user_id"
        )
        joined = lookup_join(
            joined,
            self.movies.withColumnRenamed("features", "movie_vector"),
            "movie_id",
        )
        return joined.select(
            *df.columns, dot("user_vector", "movie_vector", self.rank).alias(output_col)
        )

    def vectors(self) -> DataFrame:
        """Return the user and movie factors as one DataFrame of ``side``, ``entity_id`` and ``features``."""
        return union_users_and_movies(self.users, self.movies)

    def materialize(self) -> FactorModel:
        """Write the factors to scratch tables and return a model backed by them, to avoid recomputation."""
        writes = (
            partial(materialize, factors, "vectors")
            for factors in (self.users, self.movies)
        )
        return FactorModel(*run_concurrently(self.users.sparkSession, writes))


def union_users_and_movies(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie DataFrames with otherwise matching columns, keyed by ``side`` and ``entity_id``."""

    def with_entity_key(df: DataFrame, side: str) -> DataFrame:
        return df.withColumnRenamed(f"{side}_id", "entity_id").select(
            lit(side).alias("side"), "*"
        )

    return with_entity_key(users, "user").unionByName(with_entity_key(movies, "movie"))
