"""Factor model persistence and the registry that tracks the live model."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from matinee import schemas
from matinee.operators.model import FactorModel
from matinee.sources.warehouse import Warehouse
from matinee.support.files import SharedPath

_log = logging.getLogger(__name__)

# Relative paths of the user and item factors in a saved MatrixFactorizationModel, ALSModel and PipelineModel.
_SPARK_LAYOUTS = (
    ("data/user", "data/product"),
    ("userFactors", "itemFactors"),
    ("stages/*/userFactors", "stages/*/itemFactors"),
)


@dataclass(frozen=True)
class SavedModel:
    """A model stored as the tables ``<prefix>user_factors`` and ``<prefix>movie_factors`` under ``path``."""

    path: str
    prefix: str = ""

    def load(self, spark: SparkSession) -> FactorModel:
        metadata_path = self._card(spark)
        if metadata_path.exists() and not metadata_path.read_json()["complete"]:
            raise OSError(f"the model at {self.path} was not saved to the end")
        warehouse = Warehouse(spark, self.path)
        return FactorModel(
            warehouse.read(f"{self.prefix}user_factors", schemas.USER_FACTORS),
            warehouse.read(f"{self.prefix}movie_factors", schemas.MOVIE_FACTORS),
        )

    def save(self, model: FactorModel, details: Mapping[str, Any]) -> FactorModel:
        """Overwrite the saved model and its metadata (``details``, e.g. hyperparameters) and return it reloaded.

        The previous model stays available until both new tables are written. Neither model can be loaded during
        the swap.
        """
        spark = model.users.sparkSession
        Warehouse(spark, self.path).publish_all(
            {
                f"{self.prefix}user_factors": model.users,
                f"{self.prefix}movie_factors": model.movies,
            },
            before_swap=lambda: self._card(spark).write_json({"complete": False}),
        )
        self.describe(spark, details)
        return self.load(spark)

    def describe(self, spark: SparkSession, details: Mapping[str, Any]) -> None:
        """Overwrite the metadata of a saved model."""
        self._card(spark).write_json({"complete": True, "details": dict(details)})

    def details(self, spark: SparkSession) -> dict[str, Any] | None:
        """Return the model's metadata, or None if no save has completed."""
        metadata_path = self._card(spark)
        return (
            metadata_path.read_json().get("details") if metadata_path.exists() else None
        )

    def _card(self, spark: SparkSession) -> SharedPath:
        return SharedPath(spark, f"{self.path}/{self.prefix}model.json")


def read_spark_model(spark: SparkSession, path: str) -> FactorModel:
    """Load an ALS model saved by Spark ML or MLlib from any language API, preserving its ids."""
    for layout in _SPARK_LAYOUTS:
        if all(any(SharedPath(spark, path).glob(pattern)) for pattern in layout):
            user_factors, movie_factors = (
                spark.read.parquet(f"{path}/{pattern}") for pattern in layout
            )
            return FactorModel(
                _cast_factors(user_factors, "user_id"),
                _cast_factors(movie_factors, "movie_id"),
            )
    raise FileNotFoundError(f"{path} holds no ALS model in one of Spark's formats")


def _cast_factors(factors: DataFrame, id_col: str) -> DataFrame:
    return factors.selectExpr(
        f"BIGINT(id) AS {id_col}", "CAST(features AS ARRAY<DOUBLE>) AS features"
    )


@dataclass(frozen=True)
class ModelRegistry:
    """An append-only log of model promotions under ``path``. Serving jobs use the model in the latest entry."""

    spark: SparkSession
    path: str

    def promote(self, name: str, model: SavedModel) -> None:
        """Atomically make a model live. Promoting the current live model is a no-op."""
        entry_paths = list(self._newest_first())
        entry = {"name": name, "model": asdict(model)}
        if (
            not entry_paths
            or SharedPath(self.spark, entry_paths[0]).read_json() != entry
        ):
            SharedPath(
                self.spark, f"{self.path}/promotion-{len(entry_paths):09d}.json"
            ).commit_json(entry)
            _log.info("model %s at %s is now live", name, model.path)

    def live(self) -> tuple[str, SavedModel]:
        """Return the name and storage location of the live model."""
        latest_path = next(self._newest_first(), None)
        if latest_path is None:
            raise LookupError(f"no model has been promoted in {self.path}")
        entry = SharedPath(self.spark, latest_path).read_json()
        return entry["name"], SavedModel(**entry["model"])

    def _newest_first(self) -> Iterator[str]:
        return SharedPath(self.spark, self.path).glob("promotion-*.json")
