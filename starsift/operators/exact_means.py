"""Mean ratings that can be compared as exact fractions for arbitrary star values.

Every double is an integer multiple of a power of two. Summing those integers per exponent gives an
exact sum with at most a few hundred terms, and only one or two for typical ratings.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    log2,
    sort_array,
    struct,
    transform,
    udf,
    when,
    zeroifnull,
)

# Conservative bound on the floating-point error of the mean, relative to the mean of the terms' absolute values.
_ROUNDING_MARGIN = 1e-12


def exact_means(reviews: DataFrame, output_column: str) -> DataFrame:
    """Return a struct ``output_column`` per rated business with its rating count (``rated``), ``mean`` and exact sum."""
    stars = col("stars")
    exponent = col("exponent")
    is_finite = F.abs(stars) < math.inf
    # The unit is 53 to 61 bits below the most significant bit, so the unit count is an integer that fits in a long.
    unit_exponent = greatest(8 * floor((log2(F.abs(stars)) - 53) / 8), lit(-1074))
    terms = (
        reviews.filter(stars.isNotNull())
        .withColumn("exponent", when(is_finite, unit_exponent).otherwise(0))
        .groupBy("business_id", exponent)
        .agg(
            count("*").alias("rated"),
            F.sum(
                when(is_finite, (stars / F.pow(2.0, exponent)).cast("long")).cast(
                    "decimal(28)"
                )
            ).alias("units"),
            F.sum(when(~is_finite, stars)).alias("non_finite"),
        )
    )
    rating_count = F.sum("rated")
    exact_sum = sort_array(
        collect_list(struct(exponent, zeroifnull("units").alias("units")))
    )
    mean_terms = transform(
        exact_sum,
        lambda term: term.units.cast("double")
        / rating_count
        * F.pow(2.0, term.exponent),
    )
    fields = {
        "rated": rating_count,
        "mean": aggregate(
            mean_terms, zeroifnull(F.sum("non_finite")), lambda acc, x: acc + x
        ),
        "margin": _ROUNDING_MARGIN
        * aggregate(mean_terms, lit(1.0), lambda acc, x: acc + F.abs(x)),
        "terms": exact_sum,
    }
    return terms.groupBy("business_id").agg(
        struct(*(value.alias(key) for key, value in fields.items())).alias(
            output_column
        )
    )


def filter_by_mean_gap(
    df: DataFrame, lower: Column, upper: Column, min_gap: float
) -> DataFrame:
    """Keep the rows where ``lower`` is at least ``min_gap`` below ``upper``. Both are `exact_means` structs.

    A floating-point prefilter drops clear non-matches, so only matching and borderline rows are compared as fractions.
    """

    def to_fraction(mean: Row) -> Fraction:
        return (
            sum(
                Fraction(term.units) * Fraction(2) ** term.exponent
                for term in mean.terms
            )
            / mean.rated
        )

    @udf("boolean", useArrow=True)
    def has_min_gap(low: Row, high: Row) -> bool:
        if math.isfinite(low.mean) and math.isfinite(high.mean):
            return to_fraction(low) + Fraction(min_gap) <= to_fraction(high)
        return low.mean < high.mean

    return df.filter(
        lower["mean"] + min_gap <= upper["mean"] + lower.margin + upper.margin
    ).filter(has_min_gap(lower, upper))
