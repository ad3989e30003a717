"""Parse JSON text and binary payloads into typed reviews without failing on malformed records.

A record is well-formed if it is valid UTF-8 and, after any leading whitespace, starts with a complete
standard JSON object; trailing content is ignored. A type mismatch nulls only the affected field,
and a non-string value in a string field is read as its JSON text.

Spark cannot prune fields from a strict parse automatically, so passing only the required ``fields``
makes parsing faster. Spark's JSON file source would prune them, but it reads each element of a
top-level array as a record, so its rows would not map one-to-one to input lines.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, is_valid_utf8, when

from starsift.functions.expressions import evaluate_once
from starsift.functions.text import is_blank, strip_start
from starsift.schemas import REVIEW_FIELDS

_CORRUPT_RECORD_COLUMN = "_suspect"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def with_parsed_review(
    df: DataFrame, text: Column, fields: Collection[str] = REVIEW_FIELDS
) -> DataFrame:
    """Add a ``malformed`` flag and the review ``fields`` parsed from ``text`` (null for malformed records)."""
    json_text = when(text.startswith("{"), text).otherwise(strip_start(text))

    def parse(field_names: Collection[str]) -> Column:
        schema = ", ".join(
            [
                *(f"{name} {REVIEW_FIELDS[name]}" for name in field_names),
                f"{_CORRUPT_RECORD_COLUMN} string",
            ]
        )
        return from_json(json_text, schema, _STRICT_JSON_OPTIONS)

    # The parser flags both syntax errors and type mismatches as corrupt. Re-parsing the few
    # flagged records without any typed fields distinguishes the two.
    review = col("_review")
    is_malformed = col("malformed")
    is_invalid_json = review.isNull() | (
        review[_CORRUPT_RECORD_COLUMN].isNotNull()
        & parse([])[_CORRUPT_RECORD_COLUMN].isNotNull()
    )
    parsed = df.withColumn("_review", evaluate_once(parse(fields)))
    validated = parsed.withColumn(
        "malformed", evaluate_once(is_invalid_json | ~is_valid_utf8(text))
    )
    return validated.select(
        *df.columns,
        is_malformed,
        *(when(~is_malformed, review[name]).alias(name) for name in fields),
    )


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("value").startswith("{") | ~is_blank(col("value")))


def parse_lines(lines: DataFrame, fields: Collection[str] = REVIEW_FIELDS) -> DataFrame:
    """Parse each non-blank line into a review. A malformed line produces an all-null row."""
    return with_parsed_review(drop_blank_lines(lines), col("value"), fields).select(
        *fields
    )


def classify_lines(
    lines: DataFrame, fields: Collection[str] = REVIEW_FIELDS
) -> DataFrame:
    """Add each line's review ``fields`` and its ``status``: ``blank``, ``valid`` or ``malformed``."""
    value = col("value")
    status = (
        when(~col("malformed"), "valid")
        .when(is_blank(value), "blank")
        .otherwise("malformed")
    )
    return (
        with_parsed_review(lines, value, fields)
        .withColumn("status", status)
        .drop("malformed")
    )


def split_malformed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into parsed reviews and unchanged malformed lines. Blank lines are dropped."""
    value = col("value")
    return (
        with_parsed_review(lines, value)
        .filter(~col("malformed"))
        .select(*REVIEW_FIELDS),
        with_parsed_review(drop_blank_lines(lines), value, [])
        .filter("malformed")
        .select(lines.columns),
    )


def decode_records(
    records: DataFrame, fields: Collection[str] = REVIEW_FIELDS
) -> DataFrame:
    """Decode the binary ``data`` payload of stream records, adding ``malformed`` and the review ``fields``."""
    return with_parsed_review(records, col("data").cast("string"), fields)
