"""Read/write round-trip tests for each storage backend. The malformed lines and the password are dummy test data."""

import os
from datetime import datetime

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from matinee import schemas
from matinee.operators import parsing
from matinee.operators.model import FactorModel
from matinee.plans import ingest
from matinee.session import settings
from matinee.sources.database import SETTINGS_PREFIX, Database, get_configured_database
from matinee.sources.deliveries import TextDelivery
from matinee.sources.keyed_store import KeyedStore
from matinee.sources.models import ModelRegistry, SavedModel, read_spark_model
from matinee.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from matinee.sources.versioned import VersionedTable
from matinee.sources.warehouse import Warehouse
from matinee.streaming.consumer import Consumer
from matinee.streaming.landing import land_messages
from matinee.support.files import SharedPath
from tests.helpers import (
    assert_rows,
    fail,
    create_df,
    physical_plan,
    collect_rows,
    write_files,
)

AMOUNT_SCHEMA = "id BIGINT, amount BIGINT"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, AMOUNT_SCHEMA, rows)


@pytest.fixture
def failing_pairs(spark):
    """Return a DataFrame that raises an error in one of its four partitions when evaluated."""
    return spark.range(0, 4, 1, 4).selectExpr(
        "id", "IF(id = 3, raise_error('stopped by the test'), id) AS amount"
    )


class TestWarehouse:
    def test_publish_overwrites_table(self, spark, tmp_path, pairs):
        warehouse = Warehouse(spark, str(tmp_path))
        warehouse.publish("sums", pairs((1, 1), (2, 2)))
        assert_rows(warehouse.publish("sums", pairs((3, 3))), [(3, 3)])
        assert (warehouse.has("sums"), warehouse.has("other")) == (True, False)

    def test_published_tables_are_queryable_with_sql(self, spark, tmp_path, pairs):
        warehouse = Warehouse(spark, os.path.relpath(tmp_path), database="service")
        for rows in ([(1, 1)], [(2, 2)]):
            warehouse.publish("sums", pairs(*rows))
            assert_rows(spark.table("service.sums"), rows)
        warehouse.register_views()
        assert_rows(spark.sql("SELECT amount FROM sums"), [(2,)])

    @pytest.mark.parametrize("database", [None, "staged"])
    def test_task_failure_leaves_all_tables_unchanged(
        self, spark, tmp_path, pairs, failing_pairs, database
    ):
        warehouse = Warehouse(spark, str(tmp_path), database)
        warehouse.publish_all({"sums": pairs((1, 1)), "counts": pairs((2, 2))})
        with pytest.raises(Exception, match="stopped by the test"):
            warehouse.publish_all({"sums": failing_pairs, "counts": pairs((3, 3))})
        assert_rows(
            warehouse.read("sums").union(warehouse.read("counts")), [(1, 1), (2, 2)]
        )
        warehouse.publish("sums", warehouse.read("sums").union(pairs((4, 4))))
        assert_rows(spark.read.parquet(warehouse.path("sums")), [(1, 1), (4, 4)])
        assert {path.parent.name for path in tmp_path.rglob("_SUCCESS")} == {
            "sums.parquet",
            "counts.parquet",
        }

    def test_resolves_table_by_catalog_name(self, spark, tmp_path, pairs):
        Warehouse(spark, str(tmp_path), "by_name").publish("sums", pairs((1, 1)))
        warehouse = Warehouse.of_database(spark, "by_name")
        assert (warehouse.has("sums"), warehouse.has("other")) == (True, False)
        assert_rows(warehouse.read("sums"), [(1, 1)])

    @pytest.mark.parametrize("name", ["", "../sums", "a/b", "*"])
    def test_rejects_unsafe_table_names(self, spark, tmp_path, name):
        with pytest.raises(ValueError, match="not a table name"):
            Warehouse(spark, str(tmp_path)).path(name)


class TestTextDelivery:
    def test_lines_are_numbered_in_order_across_file_splits(self, spark, tmp_path):
        files = {
            "a.csv": ["first", "", " "],
            "b.csv": [f"line {i}" for i in range(300)],
            "c.csv": ["last"],
        }
        delivery = TextDelivery(
            spark,
            write_files(
                tmp_path, {f"links/{name}": text for name, text in files.items()}
            ),
        )
        ordered_lines = [
            (name, line) for name, lines in files.items() for line in lines
        ]
        with settings(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": "500",
                "spark.sql.files.openCostInBytes": "1",
            },
        ):
            assert_rows(
                delivery.numbered_lines(parsing.LINKS),
                [(i, *line) for i, line in enumerate(ordered_lines, 1)],
            )

    def test_catalog_keeps_latest_record_per_movie_in_single_scan(
        self, spark, tmp_path
    ):
        files = {
            "movies/a.csv": [f"{i % 3},draft {i},Drama" for i in range(300)],
            "movies/b.csv": ["0,final,Drama"],
        }
        with settings(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": "500",
                "spark.sql.files.openCostInBytes": "1",
            },
        ):
            catalog_df = ingest.catalog(
                TextDelivery(spark, write_files(tmp_path, files))
            )
            assert physical_plan(catalog_df).count("FileScan") == 1
            assert_rows(
                catalog_df.drop("genres"),
                [(0, "final"), (1, "draft 298"), (2, "draft 299")],
            )

    def test_handles_crlf_and_special_characters_in_file_names(self, spark, tmp_path):
        delivery = TextDelivery(
            spark,
            write_files(tmp_path, {"links/day 1+2 100%.csv": ["1,2,3\r", "4,5,\r"]}),
        )
        assert_rows(
            delivery.lines(parsing.LINKS),
            [("day 1+2 100%.csv", "1,2,3"), ("day 1+2 100%.csv", "4,5,")],
        )

    @pytest.mark.parametrize("whole_files", [False, True])
    def test_receive_preserves_line_order_and_file_names(
        self, spark, tmp_path, whole_files
    ):
        file_names = ["../up 100%+é=?.csv", "", "a.csv"]
        lines = [(i + 1, file_names[i // 20], f"line {i}") for i in range(60)]
        delivery = TextDelivery(spark, str(tmp_path))
        delivery.receive(
            parsing.LINKS,
            create_df(spark, schemas.LINES, lines[::-1]).repartition(4),
            whole_files,
        )
        assert_rows(delivery.numbered_lines(parsing.LINKS), lines)
        assert not whole_files or len(list(tmp_path.rglob("*.txt"))) == len(file_names)

    def test_reads_single_file_feed(self, spark, tmp_path):
        delivery = TextDelivery(
            spark,
            write_files(
                tmp_path, {"links.txt": ["1,2,3"], "links-notes.txt": ["hello"]}
            ),
        )
        assert_rows(delivery.numbered_lines(parsing.LINKS), [(1, "links.txt", "1,2,3")])
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            delivery.lines(parsing.TAGS)


class TestVersionedTable:
    @pytest.fixture
    def totals(self, spark, tmp_path):
        def sum_by_id(df):
            return df.groupBy("id").agg(F.sum("amount").alias("amount"))

        return VersionedTable(spark, str(tmp_path), AMOUNT_SCHEMA, sum_by_id)

    def test_add_is_idempotent_per_version(self, totals, pairs):
        assert_rows(totals.read(), [])
        for version in (0, 1, 1):
            totals.add(pairs((1, 10)), version)
        assert_rows(totals.read(), [(1, 20)])
        assert_rows(totals.read(before=1), [(1, 10)])

    def test_compaction_preserves_rows(self, totals, pairs):
        for amount in (1, 2):
            totals.add(pairs((1, amount)))
        totals.compact()
        assert all("snapshot" in path for path in totals.read().inputFiles())
        totals.add(pairs((1, 2)), 1)
        totals.add(pairs((1, 4), (2, 8)))
        assert_rows(totals.read(), [(1, 7), (2, 8)])

    def test_append_only_table_compacts_incrementally(self, spark, tmp_path, pairs):
        table = VersionedTable(spark, str(tmp_path), AMOUNT_SCHEMA)
        for version in range(5):
            table.add(pairs((version, 1)), version)
            if version % 2:
                table.compact()
        assert_rows(table.read(), [(version, 1) for version in range(5)])
        assert_rows(table.read(before=3), [(version, 1) for version in range(3)])
        scanned_dirs = {
            path.split("/")[-2].lstrip("0") for path in table.read().inputFiles()
        }
        assert scanned_dirs == {"1-pack", "3-pack", "4-changes"}

    def test_versions_are_read_in_numeric_order(self, totals, pairs):
        for version in (9, 100, 10):
            totals.replace(pairs((1, version)), version)
        assert totals.next_version() == 101
        assert_rows(totals.read(), [(1, 100)])
        assert_rows(totals.read(before=100), [(1, 10)])

    def test_failed_write_is_not_visible_and_can_be_retried(
        self, totals, pairs, failing_pairs
    ):
        totals.add(pairs((1, 1)))
        with pytest.raises(Exception, match="stopped by the test"):
            totals.replace(failing_pairs)
        assert_rows(totals.read(), [(1, 1)])
        totals.replace(totals.read().withColumn("amount", col("amount") * 5))
        assert_rows(totals.read(), [(1, 5)])


class TestKeyedStore:
    @pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "CSV"])
    def test_upsert_keeps_latest_record_per_key(
        self, spark, tmp_path, pairs, file_format
    ):
        store = KeyedStore(
            spark, AMOUNT_SCHEMA, ["id"], file_format, {"path": str(tmp_path)}
        )
        store.upsert(pairs((1, 9), (2, 9)))
        store.compact()
        for _ in range(2):
            store.upsert(pairs((2, 1), (3, 1)))
        assert_rows(store.read(), [(1, 9), (2, 1), (3, 1)])

    def test_csv_round_trip_preserves_strings(self, spark, tmp_path):
        rows = list(enumerate([None, "", ' "a", \\b\nc ']))
        schema = "id INT, text STRING"
        store = KeyedStore(spark, schema, ["id"], "csv", {"path": str(tmp_path)})
        store.upsert(create_df(spark, schema, rows))
        assert_rows(store.read(), rows)

    def test_unknown_connector_requires_explicit_upsert_mode(self, spark, pairs):
        with pytest.raises(ValueError, match="not known to overwrite by key"):
            KeyedStore(spark, AMOUNT_SCHEMA, ["id"], "noop", {})
        KeyedStore(
            spark, AMOUNT_SCHEMA, ["id"], "noop", {}, upsert_mode="append"
        ).upsert(pairs((1, 2)))


class TestDatabase:
    @pytest.mark.parametrize("in_place", [False, True])
    def test_replace_overwrites_all_existing_rows(
        self, spark, pairs, monkeypatch, in_place
    ):
        database = get_configured_database(spark)
        transact = Database._transact
        statements = []
        monkeypatch.setattr(
            Database,
            "_transact",
            lambda *args: statements.extend(args[1:]) or transact(*args),
        )
        for rows in ([(1, 1), (2, 2)], [(-(2**63), 3), (2, None), (2**63 - 1, 4)], []):
            database.replace("app.replaced", pairs(*rows), in_place)
            assert_rows(database.read("replaced", split_by="id"), rows)
        assert (
            any(statement.startswith("INSERT") for statement in statements) == in_place
        )

    def test_task_retries_do_not_create_duplicates(self, spark, pairs):
        class RetryingDatabase(Database):
            def append(self, table, df):
                super().append(table, df.union(df.limit(1)))

        database = RetryingDatabase(spark, get_configured_database(spark).url)
        database.replace("retried", pairs((1, 1), (2, 2)))
        assert_rows(database.read("retried"), [(1, 1), (2, 2)])

    def test_failed_replace_keeps_existing_rows_and_drops_staging_table(
        self, spark, pairs, failing_pairs
    ):
        database = get_configured_database(spark)
        database.replace("kept", pairs((1, 1)))
        with pytest.raises(Exception, match="stopped by the test"):
            database.replace("kept", failing_pairs)
        assert_rows(database.read("kept"), [(1, 1)])
        assert_rows(
            database.read("sys.systables")
            .select("tablename")
            .filter("tablename LIKE 'KEPT%'"),
            [("KEPT",)],
        )

    def test_reads_connection_config_and_omits_password_from_repr(self, spark):
        config = {
            "url": "jdbc:postgresql://db.invalid/lists",
            "user": "nobody",
            "password": "made-up",
        }
        with settings(
            spark, {SETTINGS_PREFIX + key: value for key, value in config.items()}
        ):
            database = get_configured_database(spark)
        assert {"url": database.url, **database.properties} == config
        assert "made-up" not in repr(database)


class TestModels:
    def test_save_overwrites_previous_model(self, spark, tmp_path, odd):
        saved_model = SavedModel(str(tmp_path))
        saved_model.save(odd.old_model, {"name": "old"})
        saved_model.save(odd.model, {"name": "current"})
        assert saved_model.details(spark) == {"name": "current"}
        assert_rows(
            saved_model.load(spark).vectors(),
            collect_rows(odd.model.vectors()),
            tolerance=0,
        )

    def test_task_failure_during_save_keeps_previous_model(
        self, spark, tmp_path, odd, failing_pairs
    ):
        saved_model = SavedModel(str(tmp_path))
        users_df = failing_pairs.selectExpr(
            "amount AS user_id", "array(1D) AS features"
        )
        saved_model.save(odd.old_model, {"name": "old"})
        with pytest.raises(Exception, match="stopped by the test"):
            saved_model.save(
                FactorModel(users_df, odd.model.movies), {"name": "current"}
            )
        assert saved_model.details(spark) == {"name": "old"}
        assert_rows(
            saved_model.load(spark).vectors(),
            collect_rows(odd.old_model.vectors()),
            tolerance=0,
        )

    def test_load_rejects_partially_committed_model(
        self, spark, tmp_path, odd, monkeypatch
    ):
        saved_model = SavedModel(str(tmp_path))
        saved_model.save(odd.old_model, {})
        monkeypatch.setattr(SharedPath, "move_files", fail)
        with pytest.raises(InterruptedError):
            saved_model.save(odd.model, {})
        with pytest.raises(OSError, match="not saved to the end"):
            saved_model.load(spark)

    def test_loaded_spark_ml_models_match_original_predictions(self, spark, tmp_path):
        ratings_df = create_df(
            spark, schemas.SPLIT_RATINGS, [(1, 7, 4.0), (1, 8, 2.0), (2, 7, 5.0)]
        )
        als_model = (
            ALS(rank=2, maxIter=1, userCol="user_id", itemCol="movie_id")
            .setNumBlocks(1)
            .fit(ratings_df)
        )
        for name, model in {
            "alone": als_model,
            "staged": PipelineModel([als_model]),
        }.items():
            model.save(str(tmp_path / name))
            predictions_df = read_spark_model(spark, str(tmp_path / name)).predict(
                ratings_df
            )
            assert_rows(
                predictions_df,
                collect_rows(als_model.transform(ratings_df)),
                tolerance=1e-5,
            )
        with pytest.raises(FileNotFoundError):
            read_spark_model(spark, str(tmp_path))

    def test_latest_promoted_model_is_live(self, spark, tmp_path):
        registry = ModelRegistry(spark, str(tmp_path))
        with pytest.raises(LookupError):
            registry.live()
        for name in ("a", "b", "b", "a"):
            registry.promote(name, SavedModel(f"models/{name}"))
            assert registry.live() == (name, SavedModel(f"models/{name}"))
        assert len(list(tmp_path.glob("promotion-*"))) == 3


class TestTopics:
    def test_send_is_idempotent_per_batch(self, spark, tmp_path, odd):
        topic = FolderTopic(spark, str(tmp_path))
        for _ in range(2):
            topic.send(odd.messages, "day-1")
        assert_rows(topic.read(), collect_rows(odd.messages))

    def test_failed_send_publishes_no_messages(self, spark, tmp_path, failing_pairs):
        topic = FolderTopic(spark, str(tmp_path))
        with pytest.raises(Exception, match="stopped by the test"):
            topic.send(failing_pairs.select(col("amount").alias("message_id")), "day-1")
        assert_rows(topic.read(), [])

    def test_kafka_record_round_trip_preserves_message_id(self, spark):
        messages = [
            (-7, "test", "1|2|3.0", datetime(2025, 3, 9, 2, 30)),
            (8, None, None, datetime(2025, 3, 9, 2, 30)),
        ]
        broker_columns = (
            "3 AS partition",
            "2L AS offset",
            "timestamp_seconds(1741487400) AS timestamp",
        )
        records_df = to_kafka_records(
            create_df(spark, schemas.MESSAGES, messages), "day-1"
        ).selectExpr("*", *broker_columns)
        assert_rows(
            from_kafka_records(records_df),
            [(*message, "day-1") for message in messages],
        )
        null_headers_df = records_df.withColumn(
            "headers", when(lit(False), col("headers"))
        )
        assert from_kafka_records(null_headers_df).first().message_id == (2 << 16) + 3

    def test_messages_with_same_key_are_balanced_across_kafka_partitions(self, spark):
        messages_df = spark.range(1200).selectExpr(
            "id AS message_id", "'test' AS msg_key", "'77|1|4.0' AS msg_value"
        )
        records_df = to_kafka_records(messages_df, "day-1", n_partitions=12)
        assert_rows(
            records_df.groupBy("key", "partition").count(),
            [("test", partition, 100) for partition in range(12)],
        )

    def test_kafka_consumers_deduplicate_resent_messages(self, spark, tmp_path, odd):
        class FakeKafkaTopic(KafkaTopic):
            """File-backed Kafka topic that writes each record twice to simulate producer retries."""

            def _records(self, reader):
                headers_ddl = "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
                records_df = reader.schema(
                    f"key STRING, value STRING, {headers_ddl}"
                ).parquet(str(tmp_path / "records"))
                return records_df.selectExpr(
                    "*",
                    "0 AS partition",
                    "0L AS offset",
                    "timestamp_seconds(0) AS timestamp",
                )

            def _produce(self, records_df):
                records_df.union(records_df).write.mode("append").parquet(
                    str(tmp_path / "records")
                )

        (tmp_path / "records").mkdir()
        topic = FakeKafkaTopic(spark, "broker.invalid", "requests")
        consumer = Consumer(spark, str(tmp_path), "landing", until_caught_up=True)
        for messages_df in (odd.messages.filter("message_id % 2 = 0"), odd.messages):
            topic.send(messages_df, "day-1")
            landed_df = land_messages(topic, consumer).finish()
        assert topic._records(spark.read).count() == 2 * odd.messages.count()
        for received_df in (landed_df, topic.read()):
            assert_rows(
                received_df.drop("sent_at"), collect_rows(odd.messages.drop("sent_at"))
            )
