"""Registry of the queries exposed by the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matinee.queries import (
    evaluation,
    ingest,
    messages,
    popularity,
    ratings,
    recommending,
    streams,
    training,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        ratings,
        popularity,
        training,
        evaluation,
        recommending,
        messages,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
