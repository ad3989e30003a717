"""Edge-case and property-based tests for the column functions."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from starsift.functions.expressions import constant_lookup
from starsift.functions.numbers import floor_div, percent, to_number
from starsift.functions.sentiment import sentiment_band
from starsift.functions.text import review_class, sentences, strip, tokens
from starsift.functions.times import (
    review_time,
    review_year,
    format_utc_timestamp,
    window_start,
)
from tests import by_hand
from tests.building import table
from tests.comparing import collect_rows


@pytest.fixture(scope="module")
def check(spark):
    """Return a helper that asserts a column function maps each key of ``expected`` to its value."""

    def assert_maps(column_fn, expected: dict, input_type: str = "string"):
        result_df = table(
            spark, f"x {input_type}", [[value] for value in expected]
        ).select(column_fn(col("x")))
        assert (
            dict(zip(expected, (row[0] for row in collect_rows(result_df)))) == expected
        )

    return assert_maps


def test_tokens(check):
    check(
        tokens,
        {
            "Café don't a_b x² 3.5": ["café", "don", "t", "a_b", "x²", "3", "5"],
            "cafés👍ОК\xa0茶": ["cafe", "s", "ок", "茶"],
            "ΟΔΟΣ İz": ["οδος", "i", "z"],
            "?! ...": [],
            "": [],
            None: [],
        },
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(st.characters(max_codepoint=0x52F)), min_size=30))
def test_tokens_match_reference_on_generated_text(check, values):
    check(tokens, {text: by_hand.tokens(text) for text in values})


def test_strip_removes_ascii_and_unicode_whitespace(check):
    check(strip, {" \t a b\r\n": "a b", "\xa0　": "", "\0a": "\0a", None: None})


def test_sentences(check):
    check(
        sentences, {"A b. C!! d?\ne;f": ["A b", " C", " d", "e;f"], "": [], None: None}
    )


def test_review_class_matches_substrings(check):
    check(
        review_class,
        {
            "GREAT tea": "good",
            "not good": "good",
            "name_badge": "bad",
            "good but slow": "neutral",
            None: "neutral",
        },
    )
    check(
        lambda text: review_class(text, good=["lecker"], bad=[]),
        {"Lecker!": "good", "bad": "neutral"},
    )


def test_review_time(check):
    invalid_dates = [
        "",
        "unknown",
        "07/04/2018",
        "2019-02-30",
        "0000-00-00 00:00:00",
        "0000-01-01",
        "2019",
        "T10:00:00",
    ]
    invalid_dates += [
        "2019-01-01 24:00:00",
        "2019-01-01 10:00:00 CET",
        "2019-01-01Z",
        "2019-01-01 10:00:00+25:00",
        None,
    ]
    check(
        review_time,
        {
            "2020-02-29 10:04:59": datetime(2020, 2, 29, 10, 4, 59),
            "2021-06-01": datetime(2021, 6, 1),
            "\t2021-06-01T08:00:00Z \n": datetime(2021, 6, 1, 8),
            "2021-06-01 08:00:00.1234569": datetime(2021, 6, 1, 8, 0, 0, 123456),
            "2021-01-01T01:30:00.25+02:00": datetime(2020, 12, 31, 23, 30, 0, 250000),
            "2021-06-01 23:00:00-03:30": datetime(2021, 6, 2, 2, 30),
            "1582-10-10": datetime(1582, 10, 10),
            **dict.fromkeys(invalid_dates),
        },
    )


def test_years_windows_and_formatted_timestamps_use_utc(check):
    check(
        review_year,
        {
            "2020-12-31 23:59:59": 2020,
            "2021-01-01T00:30:00+01:00": 2020,
            "1969-12-31": 1969,
            "x": None,
        },
    )
    check(
        lambda date: format_utc_timestamp(window_start(review_time(date))),
        {
            "2020-01-01 10:04:59.999": "2020-01-01 10:00:00",
            "2020-01-01 10:05:00": "2020-01-01 10:05:00",
            "1969-12-31 23:59:59.5": "1969-12-31 23:55:00",
        },
    )


def test_to_number(check):
    invalid_numbers = [
        "",
        "None",
        "NaN",
        "Infinity",
        "1e999",
        "n/a",
        "4,5",
        "4d",
        "0x1p3",
        "1 2",
        ".",
        "٣",
        None,
    ]
    check(
        to_number,
        {
            "5": 5.0,
            " 4.2\t": 4.2,
            "5.0E-4": 0.0005,
            "-.5": -0.5,
            "+3.": 3.0,
            **dict.fromkeys(invalid_numbers),
        },
    )


def test_sentiment_band(check):
    bands = {
        0.0: "Negative",
        0.3999: "Negative",
        0.4: "Neutral",
        0.5999: "Neutral",
        0.6: "Positive",
    }
    check(sentiment_band, {**bands, float("nan"): None, None: None}, "double")


def test_integer_arithmetic(check):
    check(
        lambda numerator: percent(numerator, lit(2000)),
        {1: 0.1, 23: 1.2, 1007: 50.4, 2000: 100.0},
        "bigint",
    )
    check(
        lambda value: floor_div(value, 10),
        {19: 1, -1: -1, -10: -1, 2**62 + 5: (2**62 + 5) // 10},
        "bigint",
    )


def test_constant_lookup(check):
    entries = {f"wörd'{number}\"\\": number for number in range(500)}
    check(
        constant_lookup(entries, "int"),
        {**entries, "other": None, "": None, None: None},
    )
    check(constant_lookup({}, "int"), {"any": None})
