"""Unit tests for column expressions. The malformed field values are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from matinee.functions import catalog, fields, messages, times, vectors
from matinee.session import settings
from tests.helpers import create_df, collect_rows


def assert_maps(spark, column_fn, data_type, cases):
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert (
        dict(
            collect_rows(
                input_df.select("value", column_fn(col("value")).alias("result"))
            )
        )
        == cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_accepts_only_signed_ascii_digits_within_64_bits(spark, ansi):
    valid = {
        "7": 7,
        "+7": 7,
        "007": 7,
        "-0": 0,
        "\x00 3\t": 3,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        None,
        "",
        " ",
        "7.0",
        "1e3",
        "--4",
        "1 2",
        "3 ",
        "3\x7f",
        "٣",
        str(2**63),
        "9" * 5000,
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, fields.integer, "STRING", valid | dict.fromkeys(invalid))


def test_decimal_rejects_exponents_and_special_values(spark):
    valid = {"4": 4.0, "3.5": 3.5, " -0.25\t": -0.25, "+07.50": 7.5}
    invalid = [None, "", "NaN", "Infinity", "1e3", "4.", ".5", "4d", "0x10", "3,5"]
    assert_maps(spark, fields.decimal, "STRING", valid | dict.fromkeys(invalid))


def test_trim_strips_control_characters_but_not_unicode_spaces(spark):
    assert_maps(
        spark,
        fields.trimmed,
        "STRING",
        {"\t a  b\x01": "a  b", " a": " a", " ": "", None: None},
    )


def test_ratings_are_formatted_without_scientific_notation(spark):
    cases = {
        4.0: "4.0",
        -0.5: "-0.5",
        1e-5: "0.00001",
        -2.5e-4: "-0.00025",
        1.25e7: "12500000.0",
    }
    assert_maps(
        spark,
        fields.plain_decimal,
        "DOUBLE",
        cases | {2e23: f"2{'0' * 23}.0", 12345678.5: "12345678.5"},
    )


def test_formatted_ratings_round_trip(spark):
    values = [math.pi * 10.0**exponent for exponent in range(-300, 301, 25)]
    assert_maps(
        spark,
        lambda value: fields.decimal(fields.plain_decimal(value)),
        "DOUBLE",
        dict(zip(values, values)),
    )


def test_requester_is_parsed_from_first_field_only(spark):
    cases = {
        "123|45|4.5": 123,
        " +7 |broken": 7,
        "8": 8,
        "|1|2": None,
        "1,2,3": None,
        None: None,
    }
    assert_maps(spark, messages.requester, "STRING", cases)


def test_release_year_is_extracted_only_from_end_of_title(spark):
    undated_titles = [
        None,
        "Open (2007-)",
        "(1984) Again",
        "Far (19840)",
        "Tab (1984)\t",
        "Break (1984)\n",
    ]
    assert_maps(
        spark,
        catalog.release_year,
        "STRING",
        {"A (1999)  ": 1999, "B(0042)": 42} | dict.fromkeys(undated_titles),
    )


def test_genres_are_deduplicated_without_normalization(spark):
    cases = {"Spy|Spy||spy| Spy": ["Spy", "spy", " Spy"], "": [], None: None}
    assert_maps(spark, catalog.genre_names, "STRING", cases)


def test_tag_normalization_only_lowercases_and_trims_spaces(spark):
    cases = {
        " SLOW  Burn ": "slow  burn",
        "\tÉTÉ": "\tété",
        "TITLE ": "title ",
        None: None,
    }
    assert_maps(spark, catalog.folded_tag, "STRING", cases)


def test_epoch_seconds_uses_utc_and_rounds_down(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59, 58, 500_000): -2,
        datetime(2025, 3, 9, 2, 30, 0, 999_999): 1_741_487_400,
    }
    assert_maps(spark, times.epoch_seconds, "TIMESTAMP_NTZ", cases)


def test_months_and_intervals_include_start_and_exclude_end(spark):
    months = {
        -1: "1969-12",
        0: "1970-01",
        1_614_556_799: "2021-02",
        1_614_556_800: "2021-03",
    }
    assert_maps(
        spark,
        lambda seconds: times.format_month(times.month_start(seconds)),
        "BIGINT",
        months,
    )
    assert_maps(
        spark,
        lambda seconds: times.interval_start(seconds, 5),
        "BIGINT",
        {-1: -5, 0: 0, 4: 0, 5: 5},
    )


@pytest.mark.parametrize("rank", [1, 3, 100])
def test_dot_product_of_short_and_long_vectors(spark, rank):
    pairs_df = create_df(
        spark,
        "a ARRAY<DOUBLE>, b ARRAY<DOUBLE>",
        [([2.0] * rank, [-1.5] * rank), ([1.0] * rank, None)],
    )
    assert collect_rows(pairs_df.select(vectors.dot("a", "b", rank))) == [
        (-3.0 * rank,),
        (None,),
    ]


def test_l2_normalize_avoids_overflow_and_underflow(spark):
    vectors_df = create_df(
        spark,
        "v ARRAY<DOUBLE>",
        [([3 * scale, -4 * scale],) for scale in (1.0, 1e200, 1e-200)],
    )
    for (unit_vector,) in collect_rows(
        vectors_df.select(vectors.l2_normalize(col("v")))
    ):
        assert unit_vector == pytest.approx([0.6, -0.8])
