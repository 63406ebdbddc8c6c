from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from matinee.operators.parsing import FEEDS
from matinee.queries.tables import Tables
from matinee.session import settings, start_session
from matinee.sources.deliveries import TextDelivery
from tests import odd_tables
from tests.helpers import NO_BROADCASTS, write_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session with a non-UTC time zone, to expose any dependence on the session time zone."""
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    with settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def odd(spark: SparkSession, odd_dir: str) -> Tables:
    return Tables(spark, odd_dir)


@pytest.fixture(scope="session")
def odd_files(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> TextDelivery:
    """The edge-case tables as a ``TextDelivery`` with two files per feed."""
    tables, files = odd_tables.build_tables(), {}
    for feed in FEEDS:
        lines = [line for *_, line in sorted(tables[feed.archive_table])]
        files |= {f"{feed.name}/1.csv": lines[:15], f"{feed.name}/2.csv": lines[15:]}
    return TextDelivery(spark, write_files(tmp_path_factory.mktemp("delivery"), files))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables.SCHEMAS, [])
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
