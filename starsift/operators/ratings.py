"""Star ratings per business and per reviewer.

Means ignore null stars and do not validate their range. Sums and counts are aggregated map-side,
so a business with a third of all reviews still shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, try_divide, when

from starsift.functions.text import is_present
from starsift.operators.cleaning import text_digest
from starsift.operators.skew import salted_join
from starsift.schemas import REVIEW_FIELDS
from starsift.workspace import materialize


def star_aggregates() -> list[Column]:
    """Return the ``rated`` and ``star_sum`` aggregates. Unlike a mean, they can be re-aggregated."""
    return [count("stars").alias("rated"), F.sum("stars").alias("star_sum")]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(column).alias(column) for column in columns]


def mean_stars() -> Column:
    """Return the mean rating from one row's `star_aggregates`, or null if there are no ratings."""
    return try_divide("star_sum", "rated")


def pooled_mean_stars() -> Column:
    """Return the mean rating from a group's combined `star_aggregates`, or null if there are no ratings."""
    return try_divide(F.sum("star_sum"), F.sum("rated"))


def weighted_mean_stars() -> Column:
    """Return a group's mean ``stars``, weighted by ``review_count``."""
    weight = when(
        col("stars").isNotNull() & (col("review_count") > 0), col("review_count")
    )
    return F.sum(weight * col("stars")) / F.sum(weight)


def useful_votes() -> Column:
    """Return a review's useful votes, treating null and negative values as 0."""
    return greatest(col("useful"), lit(0)).cast("long")


def business_ratings(reviews: DataFrame) -> DataFrame:
    """Return the mean rating per business. Null and empty ids each form their own group."""
    return reviews.groupBy("business_id").agg(avg("stars").alias("avg_rating"))


def compare_deduplicated_ratings(reviews: DataFrame) -> DataFrame:
    """Return each business's review count and mean rating, before and after removing exact duplicates."""
    copies = col("copies")
    rated_copies = when(col("stars").isNotNull(), copies)
    return (
        reviews.withColumn("text", text_digest())
        .groupBy(*REVIEW_FIELDS)
        .agg(count("*").alias("copies"))
        .groupBy("business_id")
        .agg(
            F.sum(copies).alias("review_count"),
            try_divide(F.sum(copies * col("stars")), F.sum(rated_copies)).alias(
                "avg_rating"
            ),
            count("*").alias("distinct_count"),
            avg("stars").alias("distinct_rating"),
        )
    )


def reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Return each user's activity counts, useful votes, mean rating and peer rating.

    The peer rating is the mean that other users gave the same businesses. It is derived by
    subtracting the user's contribution from the business totals, which avoids a pairwise self-join.
    """
    user_business_totals = materialize(
        reviews.filter(
            col("stars").isNotNull() & is_present("user_id") & is_present("business_id")
        )
        .groupBy("user_id", "business_id")
        .agg(*star_aggregates(), F.sum(useful_votes()).alias("useful_votes")),
        "visits",
    )
    business_totals = user_business_totals.groupBy("business_id").agg(
        count("*").alias("users"),
        F.sum("rated").alias("all_rated"),
        F.sum("star_sum").alias("all_stars"),
    )
    rating_count = col("rated")
    peer_mean = try_divide(
        col("all_stars") - col("star_sum"), col("all_rated") - rating_count
    )
    return (
        salted_join(
            user_business_totals,
            business_totals,
            "business_id",
            size="users",
            scatter_by="user_id",
        )
        .groupBy("user_id")
        .agg(
            F.sum(rating_count).alias("review_count"),
            count("*").alias("businesses"),
            pooled_mean_stars().alias("avg_rating"),
            F.sum("useful_votes").alias("useful_votes"),
            try_divide(
                F.sum(peer_mean * rating_count),
                F.sum(when(peer_mean.isNotNull(), rating_count)),
            ).alias("peer_rating"),
        )
    )
