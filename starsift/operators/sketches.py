"""Bounded-memory approximations of distinct counts, frequent keywords and quantiles.

Each task builds a partial sketch. Sketches are merged in two stages so that no single task receives all of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    when,
)

from starsift.functions.text import is_present
from starsift.functions.times import review_year
from starsift.operators.keywords import StopWords, explode_keywords
from starsift.operators.ratings import sum_columns, business_ratings
from starsift.operators.sentiment import Lexicon, with_sentiment
from starsift.operators.trends import yearly_ratings
from starsift.workspace import constant_table

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_MERGE_BUCKETS = 512


def _merge_bucket() -> Column:
    return (spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def distinct_sketch(column: str, precision: int) -> Column:
    """Build a HyperLogLog sketch of the column's non-empty values, using ``2 ** precision`` registers."""
    return hll_sketch_agg(when(is_present(column), col(column)), precision)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count from a `distinct_sketch`."""
    # A merged sketch estimates from its registers alone, so the self-union makes the result independent of input order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_distinct_totals(
    reviews: DataFrame, stop_words: StopWords, precision: int = 14
) -> DataFrame:
    """Count reviews exactly and estimate distinct businesses, reviewers and keywords, per year and overall.

    The standard error is 1.04 / sqrt(2 ** precision). The overall row merges the yearly sketches.
    """
    year = review_year(col("date")).alias("year")
    sketch_columns = ("businesses", "reviewers", "keywords")
    id_sketches = reviews.groupBy(year, _merge_bucket()).agg(
        count("*").alias("review_count"),
        distinct_sketch("business_id", precision).alias("businesses"),
        distinct_sketch("user_id", precision).alias("reviewers"),
    )
    keyword_sketches = (
        explode_keywords(reviews, stop_words, year)
        .groupBy("year", _merge_bucket())
        .agg(distinct_sketch("keyword", precision).alias("keywords"))
    )
    scoped_sketches = (
        id_sketches.unionByName(keyword_sketches, allowMissingColumns=True)
        .withColumn("scope", explode(lit(["year", "all"])))
        .withColumn("year", when(col("scope") == "year", col("year")))
    )
    default_overall_row = constant_table(reviews.sparkSession, "scope string", ["all"])
    return (
        scoped_sketches.unionByName(default_overall_row, allowMissingColumns=True)
        .groupBy("scope", "year")
        .agg(
            coalesce(F.sum("review_count"), lit(0)).alias("review_count"),
            *(
                distinct_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
    )


def approx_frequent_keywords(
    reviews: DataFrame, stop_words: StopWords, support: float = 0.001
) -> DataFrame:
    """Find keywords with a relative frequency of at least ``support``, using a frequent-items sketch.

    The estimation error is below ``support / 4``, so a threshold of ``0.75 * support`` includes
    every frequent keyword and excludes any with a frequency below ``support / 2``.
    """
    # The sketch's error is at most 2.625 times the total, divided by the number of tracked items.
    max_items_tracked = lit(math.ceil(2.625 / (support / 4)))
    sketch = call_function("approx_top_k_accumulate", col("keyword"), max_items_tracked)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_items = call_function(
        "approx_top_k_estimate", merged_sketch, lit(math.ceil(2 / support))
    )
    return (
        explode_keywords(reviews, stop_words)
        .groupBy(_merge_bucket())
        .agg(sketch.alias("sketch"), count("*").alias("occurrences"))
        # Without a grouping key Spark would also combine the sketches of empty partitions, and fail.
        .groupBy(lit("all"))
        .agg(
            top_items.alias("heaviest"), F.sum("occurrences").alias("total_occurrences")
        )
        .select(inline("heaviest").alias("keyword", "estimate"), "total_occurrences")
        .filter(col("estimate") >= 0.75 * support * col("total_occurrences"))
    )


def approx_result_quantiles(
    reviews: DataFrame,
    lexicon: Lexicon,
    percentiles: Sequence[int] = PERCENTILES,
    sketch_size: int = 8192,
) -> DataFrame:
    """Estimate percentiles of business ratings, yearly ratings and review sentiment using KLL sketches.

    Each result is an actual value from its series, with a normalized rank error of up to about ``3 / sketch_size``.
    """

    def build_sketches(series_name: str, df: DataFrame, column: str) -> DataFrame:
        return df.groupBy(_merge_bucket()).agg(
            lit(series_name).alias("series"),
            count(column).alias("value_count"),
            kll_sketch_agg_double(column, sketch_size).alias("sketch"),
        )

    values = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    return (
        build_sketches("avg_rating", business_ratings(reviews), "avg_rating")
        .unionByName(
            build_sketches("temporal_trends", yearly_ratings(reviews), "avg_rating")
        )
        .unionByName(
            build_sketches(
                "review_sentiment",
                with_sentiment(reviews.select("text"), lexicon),
                "sentiment",
            )
        )
        .filter(col("value_count") > 0)
        .groupBy("series")
        .agg(
            *sum_columns("value_count"),
            kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
        .select("series", "value_count", posexplode(values).alias("place", "value"))
        .select(
            "series",
            get(lit(list(percentiles)), col("place")).alias("percentile"),
            "value_count",
            "value",
        )
    )
