"""Column expressions for parsing delimited fields and formatting numbers.

Spark's casts accept values that the feeds do not allow (``NaN``, ``1e3``, ``4d``), so each cast is guarded by a
regex. Invalid fields parse to null regardless of the session's ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    format_string,
    greatest,
    length,
    lit,
    overlay,
    repeat,
    replace,
    rpad,
    substring_index,
    transform,
    when,
)

# Trim every character up to U+0020. This includes tabs and control characters, but not the no-break space.
_TRIM_CHARS = "".join(map(chr, range(0x21)))
_INTEGER_PATTERN = r"^[\x00-\x20]*+[+-]?[0-9]++[\x00-\x20]*+\z"
_DECIMAL_PATTERN = r"^[\x00-\x20]*+[+-]?[0-9]++(?:\.[0-9]++)?[\x00-\x20]*+\z"

_MAX_DOUBLE_DIGITS = 17


def trimmed(field: Column) -> Column:
    """Strip leading and trailing spaces and control characters."""
    return btrim(field, lit(_TRIM_CHARS))


def integer(field: Column) -> Column:
    """Parse ASCII digits with optional sign and padding as a 64-bit integer; null if invalid or out of range."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def decimal(field: Column) -> Column:
    """Parse a number like ``4`` or ``3.5`` with optional sign and padding as a double; null if invalid."""
    return when(field.rlike(_DECIMAL_PATTERN), field.try_cast("double"))


def plain_decimal(number: Column) -> Column:
    """Format a double as the shortest string without an exponent that round-trips through :func:`decimal`."""
    text = number.cast("string")
    without_exponent = transform(
        array(_format_shortest_scientific(F.abs(number))), _expand_exponent
    )[0]
    sign = when(number < 0, "-").otherwise("")
    return when(text.contains("E"), concat(sign, without_exponent)).otherwise(text)


def _format_shortest_scientific(number: Column) -> Column:
    candidates = array(
        *(
            format_string(f"%.{precision}e", number)
            for precision in range(_MAX_DOUBLE_DIGITS)
        )
    )
    return F.filter(candidates, lambda candidate: candidate.cast("double") == number)[0]


def _expand_exponent(scientific: Column) -> Column:
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    point_pos = substring_index(scientific, "e", -1).cast("int") + 1
    padded = rpad(digits, greatest(length(digits), point_pos + 1), "0")
    return when(
        point_pos <= 0, concat(lit("0."), repeat(lit("0"), -point_pos), digits)
    ).otherwise(overlay(padded, lit("."), point_pos + 1, 0))
