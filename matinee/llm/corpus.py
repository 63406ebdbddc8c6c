"""Shared helpers for reading a table of documents.

Every operator selects ``doc_id`` and ``text`` by name and leaves all other columns untouched, so column names cannot
collide. Null text is treated as an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    regexp_count,
    struct,
)

from matinee.operators.joins import add_membership_flag
from matinee.support.scratch import ScratchTable, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary").alias("text")


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD, for operators that work on characters."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text per ``doc_id``, for operators that key documents by id.

    All rows with a null id are kept. Texts are compared only for duplicate ids, and normally there are none.
    """
    ids = docs.select("doc_id").dropna()
    duplicate_ids = (
        ids.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    rows = docs.select("doc_id", struct("*").alias("row"))
    rows = add_membership_flag(
        rows, materialize(duplicate_ids, "repeated-ids"), "doc_id", "is_repeated"
    )
    max_text_row = max_by("row", coalesce("row.text", lit(""))).alias("row")
    deduplicated = rows.filter("is_repeated").groupBy("doc_id").agg(max_text_row)
    return (
        rows.filter(~col("is_repeated"))
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def assign_row_refs(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct with a unique surrogate key, ``ref``, to distinguish identical rows.

    The result is materialized so that the generated keys stay stable.
    """
    rows = docs.select(
        monotonically_increasing_id().alias("ref"), struct("*").alias("row")
    )
    return ScratchTable(rows, "rows").rows
