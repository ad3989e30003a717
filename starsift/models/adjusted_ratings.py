"""Business ratings adjusted for reviewer bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starsift.functions.text import is_present
from starsift.models.linear_systems import solve
from starsift.models.matrices import sparse_matrix, sum_by_key
from starsift.operators.cleaning import has_plausible_stars
from starsift.operators.ratings import (
    sum_columns,
    mean_stars,
    pooled_mean_stars,
    star_aggregates,
)
from starsift.operators.skew import salted_join
from starsift.workspace import materialize


def reviewer_adjusted_ratings(
    reviews: DataFrame, l2_penalty: float = 5.0, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each business's ``adjusted_rating`` (global mean plus business bias) to within ``tolerance``.

    Ratings of 1 to 5 stars are modelled as global mean + business bias + user bias. The biases minimise
    the squared error plus ``l2_penalty`` times their sum of squares. User biases have a closed-form
    solution given the business biases, so only the business biases are solved for.
    """
    interactions = materialize(
        reviews.filter(
            has_plausible_stars() & is_present("business_id") & is_present("user_id")
        )
        .groupBy("business_id", "user_id")
        .agg(*star_aggregates()),
        "visits",
    )
    global_mean = interactions.agg(pooled_mean_stars()).first()[0] or 0.0
    rating_count = col("rated")
    residual = col("star_sum") - global_mean * rating_count
    user_stats = interactions.groupBy("user_id").agg(
        count("*").alias("visited"),
        F.sum(rating_count).alias("user_rated"),
        F.sum(residual).alias("user_excess"),
    )
    # Fraction of a user's total residual from the global mean that the user bias explains at one business.
    explained_fraction = rating_count / (col("user_rated") + l2_penalty)
    edges = materialize(
        salted_join(
            interactions,
            user_stats,
            "user_id",
            size="visited",
            scatter_by="business_id",
        ),
        "links",
    )
    business_stats = edges.groupBy("business_id").agg(
        *sum_columns("rated", "star_sum"),
        F.sum(residual - explained_fraction * col("user_excess")).alias("constant"),
    )
    equations = business_stats.select(
        col("business_id").alias("key"),
        (rating_count + l2_penalty).alias("diagonal"),
        (rating_count + l2_penalty).alias("scale"),
        "constant",
        lit(tolerance * l2_penalty).alias("tolerance"),
    )
    with (
        sparse_matrix(edges, "business_id", "user_id", rating_count) as to_users,
        sparse_matrix(
            edges, "user_id", "business_id", -explained_fraction
        ) as to_businesses,
    ):
        biases = solve(
            equations, lambda vector: to_businesses(sum_by_key(to_users(vector)))
        )
    return business_stats.join(
        biases.toDF("business_id", "offset"), "business_id"
    ).select(
        "business_id",
        rating_count.alias("review_count"),
        mean_stars().alias("avg_rating"),
        (global_mean + col("offset")).alias("adjusted_rating"),
    )
