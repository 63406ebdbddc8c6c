"""Load, split and rank as separate jobs that share only a catalog database name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matinee.operators.popularity import popular_movies
from matinee.operators.quality import summarize_table
from matinee.operators.ranking import LIST_LENGTH
from matinee.operators.time_split import TRAIN_SHARE
from matinee.plans.ingest import publish_delivery
from matinee.plans.splitting import build_sorted_copies, split_tables
from matinee.sources.deliveries import Delivery
from matinee.sources.warehouse import Warehouse
from matinee.support.frames import union_all

LOAD_TABLES = ("ratings", "movies", "tags", "links")
SPLIT_TABLES = ("ratings_oldest_first", "ratings_newest_first", "training", "test")
RANK_TABLES = ("default_list",)


def load(spark: SparkSession, database: str, delivery: Delivery) -> None:
    """Overwrite the tables in ``LOAD_TABLES``, along with ``catalog`` and ``quarantine``."""
    publish_delivery(delivery, Warehouse.of_database(spark, database))


def split(spark: SparkSession, database: str, train_share: float = TRAIN_SHARE) -> None:
    """Rebuild the tables in ``SPLIT_TABLES`` from ``ratings``."""
    warehouse = Warehouse.of_database(spark, database)
    ratings = warehouse.read("ratings")
    splits = split_tables(ratings, train_share)
    warehouse.publish_all(
        {
            **build_sorted_copies(ratings),
            "training": splits["train"],
            "test": splits["test"],
        }
    )


def rank(spark: SparkSession, database: str, k: int = LIST_LENGTH) -> None:
    """Rebuild ``default_list`` from ``training`` and ``catalog``."""
    warehouse = Warehouse.of_database(spark, database)
    warehouse.publish(
        "default_list",
        popular_movies(warehouse.read("training"), warehouse.catalog(), k),
    )


def summarize_published_tables(spark: SparkSession, database: str) -> DataFrame:
    """Summarize the output tables of the three jobs, reading them through the Spark catalog as a SQL user would."""
    return union_all(
        summarize_table(spark.table(f"{database}.{name}")).select(
            lit(name).alias("table_name"), "*"
        )
        for name in (*LOAD_TABLES, *SPLIT_TABLES, *RANK_TABLES)
    )
