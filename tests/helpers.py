"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from pathlib import Path
from typing import NoReturn

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from matinee.queries import sql
from matinee.support.frames import create_local_df
from tests.brute_force import Vectors
from tests.odd_tables import SCHEMAS

# Treat every keyed table as too large to broadcast, as the user tables are on a cluster.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_local_df(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
    )


def write_files(base_dir: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write text files from a mapping of relative paths to lines, and return the base directory."""
    for name, lines in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(base_dir)


def fail(*_: object, **__: object) -> NoReturn:
    """Raise unconditionally. Patch this over a step to inject a failure or to check that it is never called."""
    raise InterruptedError("stopped by the test")


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(
    result: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared within ``tolerance``."""
    actual = sorted(
        collect_rows(result) if isinstance(result, DataFrame) else result, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, name: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql.statement(name))
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(
        zip(expected.columns, types)
    ), f"{result.dtypes} instead of {expected.description}"
    assert_rows(result, expected.fetchall())


def parse_query_docs() -> dict[str, tuple[str, list[str]]]:
    """Parse each query's summary and columns from ``docs/queries.md``."""
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    entries = re.findall(r"^\| `(\w+)` \| (.*) \| `(.*)` \|$", text, re.MULTILINE)
    return {
        name: (summary, columns.split("`, `")) for name, summary, columns in entries
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def fetch_sql_rows(data_dir: str, name: str, select: str = "*") -> list[tuple]:
    """Fetch the rows of a table or of one of the library's SQL statements using DuckDB."""
    source = name if name in SCHEMAS else f"({sql.statement(name)})"
    return connect_duckdb(data_dir).sql(f"SELECT {select} FROM {source}").fetchall()


def vectors_of(rows: DataFrame | Iterable[Sequence]) -> Vectors:
    """Convert (id, vector) rows to a dictionary of arrays keyed by id."""
    return {
        key: np.array(vector)
        for key, vector in (collect_rows(rows) if isinstance(rows, DataFrame) else rows)
    }


def assert_vectors(result: DataFrame, expected: Vectors) -> None:
    assert_rows(
        result,
        [(key, vector.tolist()) for key, vector in expected.items()],
        tolerance=1e-7,
    )


def assert_approx_top_k(
    result: DataFrame, queries: Vectors, candidates: Vectors, min_hits: float
) -> None:
    """Assert that each query has five distinct matches sorted by exact score, and recall@5 is at least ``min_hits``.

    Self-matches are not allowed when ``queries`` and ``candidates`` are the same object.
    """
    entries = sorted(collect_rows(result))
    assert [entry[:2] for entry in entries] == [
        (query_id, rank) for query_id in sorted(queries) for rank in range(1, 6)
    ]
    ids = np.array(list(candidates))
    matrix = np.array(list(candidates.values()))
    hits = 0
    for query_id, query_entries in groupby(entries, key=lambda entry: entry[0]):
        _, _, matches, scores = zip(*query_entries)
        excluded_ids = [query_id] if queries is candidates else []
        assert len(set(matches) - set(excluded_ids)) == 5
        assert list(scores) == sorted(scores, reverse=True)
        assert np.allclose(
            scores, [candidates[match] @ queries[query_id] for match in matches]
        )
        fifth_best = np.sort(matrix[~np.isin(ids, excluded_ids)] @ queries[query_id])[
            -5
        ]
        hits += sum(score >= fifth_best - 1e-6 for score in scores)
    assert hits >= min_hits * len(
        entries
    ), f"only {hits} of {len(entries)} are among the best"


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when executors are lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, (float, list))
    ]
    return [repr(value) for value in exact_values], [
        value for value in row if isinstance(value, float)
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
