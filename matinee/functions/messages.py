"""Formatting and parsing of ``user|movie|rating`` messages. Each is both a rating event and a recommendation request."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, split, substring_index

from matinee.functions.fields import integer, plain_decimal

SEPARATOR = "|"


def format_rating_message(user_id: Column, movie_id: Column, rating: Column) -> Column:
    """Serialize a rating as a message, such as ``12|345|4.0``."""
    return concat_ws(
        SEPARATOR,
        user_id.cast("string"),
        movie_id.cast("string"),
        plain_decimal(rating),
    )


def split_message_fields(text: Column) -> Column:
    """Split a message into fields on the literal pipe delimiter."""
    return split(text, f"\\{SEPARATOR}")


def requester(text: Column) -> Column:
    """Parse the sender's user id; null if invalid. A request can be served even if its rating is malformed."""
    return integer(substring_index(text, SEPARATOR, 1))
