"""Business scorecard: all metrics combined into one row per business."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from starsift.functions.times import review_year
from starsift.operators.classes import class_totals, with_review_class
from starsift.operators.cleaning import filter_valid_reviews
from starsift.operators.keywords import (
    StopWords,
    keyword_counts_for_small_groups,
    frequency_order,
)
from starsift.operators.ranking import top_k_per_group
from starsift.operators.ratings import (
    sum_columns,
    mean_stars,
    pooled_mean_stars,
    star_aggregates,
)
from starsift.operators.sentiment import (
    Lexicon,
    pooled_mean_sentiment,
    sentiment_aggregates,
    with_sentiment,
)


def business_metrics(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute each business's rating, sentiment, class counts and latest rated year in one scan of valid reviews."""
    rated_year = when(col("rated") > 0, col("year"))
    return (
        with_review_class(
            with_sentiment(
                filter_valid_reviews(reviews).select(
                    "business_id", "stars", "text", "date"
                ),
                lexicon,
            )
        )
        .groupBy("business_id", review_year(col("date")).alias("year"))
        .agg(*sentiment_aggregates(), *star_aggregates(), *class_totals())
        .groupBy("business_id")
        .agg(
            *sum_columns("review_count", "good_reviews", "bad_reviews"),
            pooled_mean_stars().alias("avg_rating"),
            pooled_mean_sentiment().alias("avg_sentiment"),
            F.max(rated_year).alias("latest_year"),
            max_by(mean_stars(), rated_year).alias("latest_rating"),
        )
    )


def business_scorecard(
    reviews: DataFrame, lexicon: Lexicon, stop_words: StopWords
) -> DataFrame:
    """Return `business_metrics` with each business's neutral review count and most frequent keyword."""
    counts = keyword_counts_for_small_groups(
        filter_valid_reviews(reviews), stop_words, "business_id"
    )
    top_keywords = top_k_per_group(counts, ["business_id"], 1, frequency_order())
    return (
        business_metrics(reviews, lexicon)
        .join(top_keywords, "business_id", "left")
        .select(
            "business_id",
            "review_count",
            "avg_rating",
            "avg_sentiment",
            "good_reviews",
            "bad_reviews",
            (col("review_count") - col("good_reviews") - col("bad_reviews")).alias(
                "neutral_reviews"
            ),
            col("keyword").alias("top_keyword"),
            "latest_year",
            "latest_rating",
        )
    )
