"""Rule-based sentiment scoring on a scale from -1 to 1.

The five rules and their constants follow Hutto and Gilbert, "VADER: A Parsimonious Rule-based
Model for Sentiment Analysis of Social Media Text" (ICWSM 2014). Sums use fixed-point integers,
so scores and their means are independent of summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    isnan,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    rint,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from starsift.functions.expressions import Lookup, let

DEGREE_INCREMENT = 0.293
ALL_CAPS_INCREMENT = 0.733
EXCLAMATION_INCREMENT = 0.292
MAX_EXCLAMATIONS = 4
NEGATION_FACTOR = -0.74
NEGATION_WINDOW = 3
CONTRAST_WORD = "but"
BEFORE_CONTRAST_FACTOR = 0.5
AFTER_CONTRAST_FACTOR = 1.5
NORMALIZER = 15

# Inclusive lower bounds of the Neutral and Positive bands. Lower scores are Negative.
NEUTRAL_THRESHOLD = 0.4
POSITIVE_THRESHOLD = 0.6

# Fixed-point scales: valences are in millionths, factors in hundredths and scores in ten-thousandths.
VALENCE_SCALE = 1_000_000
_FACTOR_SCALE = 100
_SUM_SCALE = VALENCE_SCALE * _FACTOR_SCALE**2
_SCORE_SCALE = 10_000

# A run of non-whitespace characters that neither starts nor ends with ASCII punctuation.
_WORD_PATTERN = r"[^\p{IsWhite_Space}\p{Punct}]\P{IsWhite_Space}*(?<!\p{Punct})"


def words(text: Column) -> Column:
    """Split ``text`` into words. Unlike tokens, words keep their case and inner punctuation, as in "DON'T"."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def sentiment_score(text: Column, lexicon_lookup: Lookup) -> Column:
    """Score ``text`` to four decimal places. Null text and text without opinion words score 0.

    ``lexicon_lookup`` maps a lowercase word to null or to a struct of ``valence`` (in millionths),
    ``degree`` (1 for a booster, -1 for a dampener), ``negates`` and ``contrasts``. A field that does
    not apply to the word is null.
    """

    def score_words(word_array: Column) -> Column:
        entries = transform(word_array, lambda word: lexicon_lookup(lower(word)))
        return let(entries, lambda bound: _sum_valences(text, word_array, bound))

    def normalize(total: Column) -> Column:
        return (
            score_to_fixed_point(total / sqrt(total * total + NORMALIZER))
            / _SCORE_SCALE
        )

    boosted_total = let(
        let(words(text), score_words),
        lambda total: _apply_exclamation_boost(total, text),
    )
    return coalesce(let(boosted_total / _SUM_SCALE, normalize), lit(0.0))


def _sum_valences(text: Column, word_array: Column, entries: Column) -> Column:
    """Sum the valences of opinion words after applying the degree, all-caps, negation and contrast rules."""

    def get_field(name: str, pos: Column) -> Column:
        return get(entries, pos)[name]

    def build_context(positions: Column) -> Column:
        return struct(
            F.filter(
                positions, lambda pos: get_field("valence", pos).isNotNull()
            ).alias("opinions_at"),
            get(F.filter(positions, lambda pos: get_field("contrasts", pos)), 0).alias(
                "contrast_at"
            ),
            text.rlike(r"\p{Ll}").alias("has_lower_case"),
        )

    def adjust_valence(pos: Column, context: Column) -> Column:
        valence = get_field("valence", pos)
        word = get(word_array, pos)
        has_caps_emphasis = (
            context["has_lower_case"] & ~word.rlike(r"\p{Ll}") & word.rlike(r"\p{Lu}")
        )
        degree = coalesce(
            get_field("degree", pos - 1) * round(DEGREE_INCREMENT * VALENCE_SCALE),
            lit(0),
        )
        emphasis = degree + when(
            has_caps_emphasis, round(ALL_CAPS_INCREMENT * VALENCE_SCALE)
        ).otherwise(0)
        is_negated = coalesce(
            *(
                get_field("negates", pos - offset)
                for offset in range(1, NEGATION_WINDOW + 1)
            )
        )
        negation_factor = when(
            is_negated, round(NEGATION_FACTOR * _FACTOR_SCALE)
        ).otherwise(_FACTOR_SCALE)
        contrast_factor = (
            when(
                pos < context["contrast_at"],
                round(BEFORE_CONTRAST_FACTOR * _FACTOR_SCALE),
            )
            .when(
                pos > context["contrast_at"],
                round(AFTER_CONTRAST_FACTOR * _FACTOR_SCALE),
            )
            .otherwise(_FACTOR_SCALE)
        )
        return (
            _increase_magnitude(valence, emphasis) * negation_factor * contrast_factor
        )

    def sum_adjusted_valences(context: Column) -> Column:
        return aggregate(
            context["opinions_at"],
            lit(0).cast("long"),
            lambda acc, pos: acc + adjust_valence(pos, context),
        )

    matched_positions = F.filter(
        sequence(lit(0), size(entries)), lambda pos: get(entries, pos).isNotNull()
    )
    return let(let(matched_positions, build_context), sum_adjusted_valences)


def _apply_exclamation_boost(total: Column, text: Column) -> Column:
    mark_count = least(
        octet_length(text) - octet_length(replace(text, lit("!"))),
        lit(MAX_EXCLAMATIONS),
    )
    return _increase_magnitude(
        total, mark_count.cast("long") * round(EXCLAMATION_INCREMENT * _SUM_SCALE)
    )


def _increase_magnitude(value: Column, increment: Column) -> Column:
    return (
        when(value > 0, value + increment)
        .when(value < 0, value - increment)
        .otherwise(0)
    )


def score_to_fixed_point(score: Column) -> Column:
    """Convert a score to an integer number of ten-thousandths so that sums are exact."""
    return rint(score * _SCORE_SCALE).cast("long")


def mean_score(fixed_point_sum: Column, count: Column) -> Column:
    """Return the mean of ``count`` scores, given the sum of their `score_to_fixed_point` values."""
    return fixed_point_sum / (count * _SCORE_SCALE)


def sentiment_band(
    score: Column,
    neutral_threshold: float = NEUTRAL_THRESHOLD,
    positive_threshold: float = POSITIVE_THRESHOLD,
) -> Column:
    """Classify ``score`` as ``Negative``, ``Neutral`` or ``Positive``. Return null for a null or NaN score."""
    return (
        when(score < neutral_threshold, "Negative")
        .when(score < positive_threshold, "Neutral")
        .when((score >= positive_threshold) & ~isnan(score), "Positive")
    )
