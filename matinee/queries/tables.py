"""Query inputs loaded from a data directory, and helpers that create scratch output locations."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matinee.operators.model import FactorModel
from matinee.operators.time_split import TimeSplit
from matinee.sources.deliveries import ArchivedDelivery
from matinee.sources.models import SavedModel
from matinee.sources.topics import FolderTopic
from matinee.sources.warehouse import Warehouse
from matinee.streaming.consumer import Consumer
from matinee.support.scratch import new_scratch_path


class Tables:
    """Access to the warehouse tables, archived delivery, two saved models and request log in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._warehouse = Warehouse(spark, data_dir)
        self.delivery = ArchivedDelivery(self._warehouse)
        self.request_log = FolderTopic(spark, self._warehouse.path("request_messages"))
        self.saved_models = {
            "old": SavedModel(data_dir, "old_"),
            "current": SavedModel(data_dir),
        }

    @cached_property
    def ratings(self) -> DataFrame:
        return self._warehouse.read("ratings")

    @cached_property
    def movies(self) -> DataFrame:
        return self._warehouse.catalog()

    @cached_property
    def tags(self) -> DataFrame:
        return self._warehouse.read("tags")

    @cached_property
    def messages(self) -> DataFrame:
        return self.request_log.read()

    @cached_property
    def model(self) -> FactorModel:
        return self.saved_models["current"].load(self._warehouse.spark)

    @cached_property
    def old_model(self) -> FactorModel:
        return self.saved_models["old"].load(self._warehouse.spark)

    @cached_property
    def split(self) -> TimeSplit:
        return TimeSplit(self.ratings)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_scratch_database(spark: SparkSession) -> str:
    """Create a catalog database in a scratch directory and return its name."""
    name = f"matinee_{uuid.uuid4().hex[:12]}"
    location = new_scratch_path(spark, "database")
    spark.sql(f"CREATE DATABASE {name} LOCATION {{folder}}", folder=location)
    return name


def create_scratch_consumer(spark: SparkSession, name: str) -> Consumer:
    """Create a consumer that stops after processing all available data."""
    return Consumer(
        spark, new_scratch_path(spark, "consumers"), name, until_caught_up=True
    )
