"""Trimming, tokenizing and word-list classification of review text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    get,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    rtrim,
    split,
)

from starsift.functions.expressions import let

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java's \w is ASCII-only and would truncate "café".
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"
SENTENCE_END_PATTERN = r"[.!?\n]"

# Keywords used to classify a review as good or bad.
GOOD_WORDS = (
    "good",
    "great",
    "amazing",
    "excellent",
    "delicious",
    "wonderful",
    "awesome",
)
BAD_WORDS = ("bad", "poor", "slow", "terrible", "awful")


def strip(text: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's default ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def strip_start(text: Column) -> Column:
    return ltrim(text, lit(WHITE_SPACE))


def strip_end(text: Column) -> Column:
    return rtrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    return strip_start(text) == ""


def is_present(column_name: str) -> Column:
    """Return whether an id column is neither null nor empty. Whitespace-only ids count as present."""
    return col(column_name).isNotNull() & (col(column_name) != "")


def tokens(text: Column) -> Column:
    """Extract lowercased runs of Unicode letters, numbers and underscores in order. Null text yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)


def sentences(text: Column) -> Column:
    """Split ``text`` on full stops, exclamation marks, question marks and newlines, dropping empty strings."""
    return array_remove(split(text, SENTENCE_END_PATTERN), "")


def review_class(
    text: Column, good: Sequence[str] = GOOD_WORDS, bad: Sequence[str] = BAD_WORDS
) -> Column:
    """Return ``good`` if only good words match, ``bad`` if only bad words match, and ``neutral`` otherwise.

    Words match as substrings of the lowercased text, so "badge" is bad and "not good" is good.
    """

    def classify(lowercase_text: Column) -> Column:
        def contains_any(words: Sequence[str]) -> Column:
            return reduce(or_, map(lowercase_text.contains, words), lit(False)).cast(
                "int"
            )

        return get(
            lit(["bad", "neutral", "good"]), 1 + contains_any(good) - contains_any(bad)
        )

    return let(lower(coalesce(text, lit(""))), classify)
