"""Classify reviews as good, bad or neutral using two short word lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from starsift.functions.expressions import evaluate_once
from starsift.functions.text import is_present, review_class
from starsift.operators.cleaning import filter_valid_reviews
from starsift.operators.ranking import top_k_per_group
from starsift.operators.ratings import useful_votes


def with_review_class(reviews: DataFrame) -> DataFrame:
    """Add ``review_class``. Null text is classified as neutral."""
    return reviews.withColumn("review_class", evaluate_once(review_class(col("text"))))


def filter_polar_reviews(reviews: DataFrame) -> DataFrame:
    """Return the non-neutral reviews that have a business id, with ``review_class`` added."""
    return with_review_class(filter_valid_reviews(reviews)).filter(
        col("review_class") != "neutral"
    )


def class_totals() -> list[Column]:
    """Return the aggregate expressions for ``good_reviews`` and ``bad_reviews``."""
    return [
        count_if(col("review_class") == label).alias(f"{label}_reviews")
        for label in ("good", "bad")
    ]


def class_counts(reviews: DataFrame) -> DataFrame:
    """Count reviews per business and class. Combinations with no reviews are omitted."""
    return (
        with_review_class(reviews)
        .groupBy("business_id", "review_class")
        .agg(count("*").alias("review_count"))
    )


def most_useful_reviews(reviews: DataFrame, k: int = 3) -> DataFrame:
    """Return each business's top ``k`` good and top ``k`` bad reviews by useful votes, deduplicated by review id."""
    group_keys = ["business_id", "review_class"]
    votes = (
        filter_polar_reviews(reviews.filter(is_present("review_id")))
        .groupBy(*group_keys, "review_id")
        .agg(F.max(useful_votes()).alias("useful_votes"))
    )
    return top_k_per_group(votes, group_keys, k, [desc("useful_votes"), "review_id"])
