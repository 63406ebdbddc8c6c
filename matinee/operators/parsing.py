"""Parsing of the four feeds' raw lines into typed rows, with a reason for each rejected line."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    get,
    inline,
    length,
    lit,
    raise_error,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from matinee import schemas
from matinee.functions.fields import decimal, integer, trimmed

HEADER = "header"
TRAILING_COMMA = "trailing_comma"
MALFORMED = "malformed"
STRICT_LOAD_ERROR_PREFIX = "strict loading refuses a malformed line of "

_FIELD_PARSERS = {LongType(): integer, DoubleType(): decimal, StringType(): trimmed}
# Values guaranteed to parse in every feed: no padding, signs or quotes, and too few digits to overflow.
_FAST_PATH_PATTERNS = {
    LongType(): "[0-9]{1,18}+",
    DoubleType(): r"[0-9]\.[0-9]",
    StringType(): '[^,"]++',
}

# A field is either fully quoted, with inner quotes escaped by doubling, or does not start with a quote.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+)'
_THREE_CSV_FIELDS_PATTERN = (
    rf"^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}(?:,|\z)"
)


def _split_plain_fields(line: Column) -> Column:
    return split(line, ",")


def _split_movie_fields(line: Column) -> Column:
    """Split a line into three optionally quoted fields. Invalid quoting yields empty fields, and therefore no id."""
    fields = array(
        *(regexp_extract(line, _THREE_CSV_FIELDS_PATTERN, group) for group in (1, 2, 3))
    )
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _split_tag_fields(line: Column) -> Column:
    """Split a tag line, treating everything between the ids and the timestamp as the tag.

    Tags may contain commas whether or not they are quoted. Commas and quotes are stripped from the tag, so
    ``1,2,"slow,odd",9`` yields ``slowodd``.
    """
    ids = substring_index(line, ",", 2)
    timestamp = substring_index(line, ",", -1)
    raw_tag = line.substr(
        length(ids) + 1, length(line) - length(ids) - length(timestamp)
    )
    tag = replace(replace(raw_tag, lit(",")), lit('"'))
    return when(ids != line, concat(_split_plain_fields(ids), array(tag, timestamp)))


@dataclass(frozen=True)
class Feed:
    """A type of input file. ``fields`` splits a line into the fields described by ``schema``."""

    name: str
    archive_table: str
    header: str
    schema: str
    fields: Callable[[Column], Column]

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


# The four feeds, each with the header line of its input files.
RATINGS = Feed(
    "ratings",
    "rating_lines",
    "userId,movieId,rating,timestamp",
    schemas.RATINGS,
    _split_plain_fields,
)
MOVIES = Feed(
    "movies", "movie_lines", "movieId,title,genres", schemas.MOVIES, _split_movie_fields
)
TAGS = Feed(
    "tags", "tag_lines", "userId,movieId,tag,timestamp", schemas.TAGS, _split_tag_fields
)
LINKS = Feed(
    "links", "link_lines", "movieId,imdbId,tmdbId", schemas.LINKS, _split_plain_fields
)
FEEDS = (RATINGS, MOVIES, TAGS, LINKS)


def with_typed_fields(df: DataFrame, fields: Column, schema: str) -> DataFrame:
    """Parse the leading ``fields`` into the columns of ``schema`` and add ``is_valid``, true if all of them parsed."""
    struct_type = StructType.fromDDL(schema)
    typed_cols = {
        f.name: _FIELD_PARSERS[f.dataType](get("fields", i))
        for i, f in enumerate(struct_type.fields)
    }
    typed = df.withColumn("fields", fields).withColumns(typed_cols)
    # The generator blocks predicate pushdown. Without it, each filter on a parsed column would re-parse the line.
    parsed = typed.select(*df.columns, inline(array(struct(*struct_type.names))))
    return parsed.withColumn(
        "is_valid",
        expr(" AND ".join(f"{name} IS NOT NULL" for name in struct_type.names)),
    )


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``raw_line`` into the feed's typed columns and add a rejection ``reason``, null for valid lines."""
    line = col("raw_line")
    reason = (
        when(line == feed.header, HEADER)
        .when(line.endswith(","), TRAILING_COMMA)
        .when(~col("is_valid"), MALFORMED)
    )
    return with_typed_fields(lines, feed.fields(line), feed.schema).withColumn(
        "reason", reason
    )


def loaded_rows(lines: DataFrame, feed: Feed, *keep: str) -> DataFrame:
    """Return one typed row per valid line, passing through the ``keep`` columns."""
    return (
        parse_lines(lines, feed)
        .filter(col("reason").isNull())
        .select(*feed.columns, *keep)
    )


def strictly_loaded_rows(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return one typed row per valid line, failing the task on a malformed line.

    The error message is ``STRICT_LOAD_ERROR_PREFIX`` followed by the ``file_name``.
    """
    malformed_error = raise_error(concat(lit(STRICT_LOAD_ERROR_PREFIX), "file_name"))
    is_accepted = when(col("reason") == MALFORMED, malformed_error).otherwise(
        col("reason").isNull()
    )
    return parse_lines(lines, feed).filter(is_accepted).select(*feed.columns)


def get_rejected_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the rejected lines unchanged, with their ``feed`` and ``reason``.

    Nearly all lines are well-formed, so a regex prefilter skips them at a fraction of the cost of a full parse.
    """
    fast_path_pattern = ",".join(
        _FAST_PATH_PATTERNS[field.dataType] for field in StructType.fromDDL(feed.schema)
    )
    slow_path_lines = lines.filter(~col("raw_line").rlike(rf"^{fast_path_pattern}\z"))
    rejected = parse_lines(slow_path_lines, feed).filter(col("reason").isNotNull())
    return rejected.select(lit(feed.name).alias("feed"), *lines.columns, "reason")
