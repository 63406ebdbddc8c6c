"""Restartable end-to-end batch pipeline, from a delivery to recommendation lists."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from matinee import schemas
from matinee.operators.als.fitting import AlsParams
from matinee.operators.parsing import MOVIES, RATINGS
from matinee.operators.ranking import LIST_LENGTH
from matinee.operators.recommend import recommend, recommend_rank_one, with_titles
from matinee.operators.time_split import TRAIN_SHARE
from matinee.plans.ingest import catalog, load, quarantine
from matinee.plans.lists import publish_popular_movies
from matinee.plans.splitting import split_tables
from matinee.plans.training import DEFAULT_FIT_SETTINGS, fit_and_save
from matinee.sources.deliveries import Delivery
from matinee.sources.models import SavedModel
from matinee.sources.warehouse import Warehouse
from matinee.support.files import SharedPath

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchPipeline:
    """A sequence of stages, each reading the tables that earlier stages published to ``output``.

    ``run_id`` identifies the delivery, for example by its date. Restarting the latest run with the same
    settings skips its completed stages; any other run executes all stages from scratch.
    """

    delivery: Delivery
    output: Warehouse
    run_id: str
    train_share: float = TRAIN_SHARE
    settings: AlsParams = DEFAULT_FIT_SETTINGS
    k: int = LIST_LENGTH

    @property
    def model(self) -> SavedModel:
        return SavedModel(f"{self.output.root}/model")

    def popular_movies(self) -> DataFrame:
        """Load and split the data, then publish the default list of popular movies."""
        self._run({"load": self._load, "split": self._split, "rank": self._rank})
        return self.output.read("popular_movies")

    def recommendations(self) -> DataFrame:
        """Load and split the data, fit a model, and publish recommendations with titles for all training users."""
        self._run(
            {
                "load": self._load,
                "split": self._split,
                "fit": self._fit,
                "recommend": self._recommend,
            }
        )
        return self.output.read("recommendations", f"{schemas.LISTS}, title STRING")

    def _run(self, stages: dict[str, Callable[[], None]]) -> None:
        run_dir = self._run_folder()
        for name, stage in stages.items():
            marker = SharedPath(self.output.spark, f"{run_dir}/{name}.json")
            if marker.exists():
                _log.info("run %s keeps its finished stage %s", self.run_id, name)
                continue
            _log.info("run %s starts stage %s", self.run_id, name)
            stage()
            marker.commit_json({"finished": name})

    def _run_folder(self) -> str:
        """Get or create the directory for this run's stage completion markers.

        Only the latest run's markers are valid, because each run overwrites the tables.
        """
        spark = self.output.spark
        runs_dir = f"{self.output.root}/chain-runs"
        run_metadata = {
            "run_id": self.run_id,
            "settings": repr((self.train_share, self.settings, self.k)),
        }
        metadata_paths = list(SharedPath(spark, runs_dir).glob("*/run.json"))
        if (
            metadata_paths
            and SharedPath(spark, metadata_paths[0]).read_json() == run_metadata
        ):
            return metadata_paths[0].removesuffix("/run.json")
        run_dir = f"{runs_dir}/{len(metadata_paths):06d}"
        SharedPath(spark, f"{run_dir}/run.json").commit_json(run_metadata)
        return run_dir

    def _load(self) -> None:
        self.output.publish_all(
            {
                "ratings": load(self.delivery, RATINGS),
                "movies": load(self.delivery, MOVIES),
                "catalog": catalog(self.delivery),
                "quarantine": quarantine(self.delivery, [RATINGS, MOVIES]),
            }
        )

    def _split(self) -> None:
        self.output.publish_all(
            split_tables(self.output.read("ratings"), self.train_share)
        )

    def _rank(self) -> None:
        publish_popular_movies(
            self.output.read("train"), self.output.catalog(), self.output, self.k
        )

    def _fit(self) -> None:
        fit_and_save(
            self.output.read("train"),
            self.output.read("test"),
            self.model,
            self.settings,
        )

    def _recommend(self) -> None:
        model = self.model.load(self.output.spark)
        recommendations = (
            recommend_rank_one(model, self.k)
            if self.settings.rank == 1
            else recommend(model, self.k)
        )
        entries = recommendations.select("user_id", "place", "movie_id", "score")
        self.output.publish(
            "recommendations", with_titles(entries, self.output.catalog())
        )
