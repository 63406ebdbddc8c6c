"""Jobs that publish the time-based train/test split and replay its test set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from matinee.operators.ordering import sort_rows
from matinee.operators.requests import encode_ratings
from matinee.operators.time_split import (
    RATING_COLUMNS,
    TIME_ORDER,
    TRAIN_SHARE,
    TimeSplit,
)
from matinee.sources.topics import Topic
from matinee.sources.warehouse import Warehouse
from matinee.support.frames import union_all

TEST_MESSAGE_KEY = "test"
TEST_SHIPMENT_ID = "test-ratings"


def split_tables(
    ratings: DataFrame, train_share: float = TRAIN_SHARE
) -> dict[str, DataFrame]:
    """Split ratings by time into ``train`` and ``test`` tables, dropping the timestamp column."""
    split = TimeSplit(ratings, train_share)
    return {
        "train": split.train.select(*RATING_COLUMNS),
        "test": split.test.select(*RATING_COLUMNS),
    }


def build_sorted_copies(ratings: DataFrame) -> dict[str, DataFrame]:
    return {
        "ratings_oldest_first": sort_rows(ratings, TIME_ORDER),
        "ratings_newest_first": sort_rows(ratings, [desc(name) for name in TIME_ORDER]),
    }


def publish_split(
    ratings: DataFrame, output: Warehouse, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Overwrite ``train``, ``test`` and the two time-sorted copies; return both splits labelled by ``split_name``."""
    splits = split_tables(ratings, train_share)
    tables = output.publish_all({**build_sorted_copies(ratings), **splits})
    return union_all(
        tables[name].select(lit(name).alias("split_name"), "*") for name in splits
    )


def replay_ratings(
    ratings: DataFrame,
    topic: Topic,
    shipment_id: str = TEST_SHIPMENT_ID,
    message_key: str = TEST_MESSAGE_KEY,
) -> None:
    """Send ratings to a topic as messages numbered from newest to oldest."""
    topic.send(encode_ratings(ratings, message_key), shipment_id)


def replay_test_set(
    ratings: DataFrame,
    topic: Topic,
    train_share: float = TRAIN_SHARE,
    shipment_id: str = TEST_SHIPMENT_ID,
) -> None:
    """Replay the test set. It is recomputed from ``ratings`` because the ``test`` table has no timestamp to sort by."""
    replay_ratings(TimeSplit(ratings, train_share).test, topic, shipment_id)
