"""Shared CLI options and the context that resolves them to job inputs and outputs."""

from __future__ import annotations

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from matinee.operators.als.fitting import AlsParams
from matinee.operators.model import FactorModel
from matinee.operators.ranking import LIST_LENGTH
from matinee.operators.time_split import TRAIN_SHARE
from matinee.plans.grid import resolve_saved_model
from matinee.plans.lists import LIST_KEY
from matinee.plans.training import DEFAULT_FIT_SETTINGS
from matinee.sources.deliveries import TextDelivery
from matinee.sources.keyed_store import KeyedStore
from matinee.sources.models import ModelRegistry
from matinee.sources.topics import FolderTopic, KafkaTopic, Topic
from matinee.sources.warehouse import Warehouse
from matinee.streaming.consumer import Consumer

OptionSpecs = dict[str, dict[str, Any]]


def option(name: str, help_text: str, **kwargs: Any) -> OptionSpecs:
    """Define a CLI option, passing ``kwargs`` through to ``argparse``. Combine options with ``|``."""
    return {name: {"help": help_text, **kwargs}}


def pairs(name: str, help_text: str) -> OptionSpecs:
    """Define a repeatable ``KEY=VALUE`` option."""
    return option(
        name,
        help_text,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )


def _parse_key_value(text: str) -> list[str]:
    if "=" not in text:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return text.split("=", 1)


COMMON_OPTIONS = (
    option(
        "--output",
        "new folder to write the result to as Parquet, instead of showing it",
    )
    | option("--show", "number of result rows to show", type=int, default=20)
    | option("--master", "Spark master, unless spark-submit has set one")
    | pairs("--conf", "Spark setting")
)
DELIVERY_OPTION = option(
    "--delivery",
    "folder with text files under ratings/, movies/, tags/ and links/",
    required=True,
)
WAREHOUSE_OPTIONS = option(
    "--warehouse",
    "folder of the service's Parquet tables; by default that of --database",
) | option(
    "--database", "catalog database in which the tables are registered and looked up"
)
MODEL_OPTION = option(
    "--model",
    "folder of a saved model, or of a grid search for its best model",
    required=True,
)
REGISTRY_OPTION = option(
    "--registry", "folder that records which model is live", required=True
)
TRAIN_SHARE_OPTION = option(
    "--train-share",
    "share of the oldest ratings to train on",
    type=float,
    default=TRAIN_SHARE,
)
LIST_LENGTH_OPTION = option(
    "--length", "number of movies in a list", type=int, default=LIST_LENGTH
)
FIT_OPTIONS = (
    option(
        "--rank",
        "length of the factor vectors",
        type=int,
        default=DEFAULT_FIT_SETTINGS.rank,
    )
    | option("--reg", "regularization", type=float, default=DEFAULT_FIT_SETTINGS.reg)
    | option(
        "--iterations",
        "number of iterations",
        type=int,
        default=DEFAULT_FIT_SETTINGS.iterations,
    )
)
STORE_OPTIONS = (
    option("--store-format", "Spark data source of the keyed store", default="parquet")
    | option(
        "--store-mode",
        "save mode under which a connector other than files or JDBC overwrites by key",
    )
    | pairs("--store-option", "option of the data source, such as path=FOLDER")
)
TOPIC_OPTIONS = (
    option(
        "--topic",
        "folder of messages or, with --kafka, the name of a topic",
        required=True,
    )
    | option("--kafka", "Kafka bootstrap servers")
    | option(
        "--kafka-partitions",
        "number of the Kafka topic's partitions to deal messages over",
        type=int,
    )
    | pairs(
        "--topic-option",
        "option of the source or sink, such as maxOffsetsPerTrigger=100000",
    )
)
CONSUMER_OPTIONS = (
    option(
        "--state",
        "folder in which consumers keep their positions and tables",
        required=True,
    )
    | option("--consumer", "name under which to resume, if not that of the command")
    | option("--interval", "time between batches", default=Consumer.interval)
    | option(
        "--until-caught-up", "work off what has arrived, then stop", action="store_true"
    )
)


@dataclass(frozen=True)
class Call:
    """The Spark session and parsed arguments for one command invocation."""

    spark: SparkSession
    args: Namespace

    @property
    def delivery(self) -> TextDelivery:
        return TextDelivery(self.spark, self.args.delivery)

    @property
    def warehouse(self) -> Warehouse:
        if self.args.warehouse is None:
            return Warehouse.of_database(self.spark, self.args.database)
        return Warehouse(self.spark, self.args.warehouse, self.args.database)

    def table(self, name: str) -> DataFrame:
        return self.warehouse.read(name)

    @property
    def catalog(self) -> DataFrame:
        return self.warehouse.catalog()

    @property
    def model(self) -> FactorModel:
        return resolve_saved_model(self.spark, self.args.model).load(self.spark)

    @property
    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.spark, self.args.registry)

    @property
    def settings(self) -> AlsParams:
        return AlsParams(self.args.rank, self.args.reg, self.args.iterations)

    def list_store(self, schema: str) -> KeyedStore:
        args = self.args
        return KeyedStore(
            self.spark,
            schema,
            LIST_KEY,
            args.store_format,
            dict(args.store_option),
            args.store_mode,
        )

    @property
    def topic(self) -> Topic:
        options = dict(self.args.topic_option)
        if self.args.kafka:
            return KafkaTopic(
                self.spark,
                self.args.kafka,
                self.args.topic,
                options,
                self.args.kafka_partitions,
            )
        return FolderTopic(self.spark, self.args.topic, options)

    @property
    def consumer(self) -> Consumer:
        args = self.args
        return Consumer(
            self.spark,
            args.state,
            args.consumer or args.command,
            args.interval,
            args.until_caught_up,
        )


Command = Callable[[Call], DataFrame]


@dataclass
class CommandRegistry:
    """Decorator that registers CLI commands. The function name is the command name and its docstring is the help text."""

    all: list[tuple[Command, OptionSpecs]] = field(default_factory=list)

    def __call__(self, options: OptionSpecs) -> Callable[[Command], Command]:
        def register(handler: Command) -> Command:
            self.all.append((handler, options))
            return handler

        return register
