"""Column expressions for parsing movie titles, genre lists and tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    collate,
    lit,
    lower,
    nullif,
    regexp_extract,
    split,
    trim,
)


def genre_names(genres: Column) -> Column:
    """Split a pipe-delimited genre list into distinct, non-empty names without normalizing them."""
    return array_distinct(array_remove(split(genres, r"\|"), ""))


def release_year(title: Column) -> Column:
    """Extract the trailing year from a title like ``Lighthouse (1984)``; null for year ranges and other formats."""
    return nullif(regexp_extract(title, r"\(([0-9]{4})\) *+\z", 1), lit("")).cast("int")


def folded_tag(tag: Column) -> Column:
    """Lowercase and trim a tag. The root collation makes the result independent of the JVM locale."""
    return trim(lower(collate(tag, "UNICODE")).cast("string"))
