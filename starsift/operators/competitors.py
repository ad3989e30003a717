"""Identify competing businesses by reviewer overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, struct, when, zeroifnull

from starsift.functions.text import is_present
from starsift.operators.ranking import top_k_per_group
from starsift.operators.ratings import sum_columns
from starsift.operators.skew import Salting, salted_join
from starsift.workspace import materialize, materialized


def find_competitors(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Return each business's top ``k`` competitors among those that share at least two reviewers with it.

    Competitors are ranked by ``overlap``, the Jaccard similarity of the reviewer sets, with ties broken by lowest
    id. Both ratings are means over the shared reviewers, with each user's stars averaged first.

    Candidate generation uses prefix filtering: each business's most active reviewer is skipped and joined back later.
    Any qualifying pair has another shared reviewer, and a user who has rated nearly everything generates no pairs.
    """
    ratings = _user_business_ratings(reviews)
    competitor_ratings = ratings.select(
        "user_id",
        col("business_id").alias("competitor_id"),
        col("reviewers").alias("its_reviewers"),
        col("rating").alias("its_rating"),
    )
    probes = ratings.filter(col("user_id") != col("prolific.user_id"))
    pair_counts = probes.groupBy("user_id").agg(F.sum("businesses").alias("pairs"))
    salting = Salting(pair_counts, "user_id", "pairs")
    candidates = (
        salting.scatter(probes, by="business_id")
        .join(salting.replicate(competitor_ratings), salting.join_keys)
        .filter(col("business_id") != col("competitor_id"))
        .groupBy(
            "business_id", "reviewers", "prolific", "competitor_id", "its_reviewers"
        )
        .agg(count("*").alias("found"), *sum_columns("rating", "its_rating"))
    )
    rating_lookup = competitor_ratings.select(
        "user_id", "competitor_id", col("its_rating").alias("last_rating")
    )
    enriched = candidates.select("*", "prolific.user_id").join(
        rating_lookup, ["user_id", "competitor_id"], "left"
    )

    shares_top_reviewer = col("last_rating").isNotNull()
    shared_count = col("found") + shares_top_reviewer.cast("int")
    pairs = enriched.filter(shared_count >= 2).select(
        "business_id",
        "competitor_id",
        shared_count.alias("shared_reviewers"),
        (shared_count / (col("reviewers") + col("its_reviewers") - shared_count)).alias(
            "overlap"
        ),
        (
            (
                col("rating")
                + when(shares_top_reviewer, col("prolific.rating")).otherwise(0)
            )
            / shared_count
        ).alias("own_rating"),
        ((col("its_rating") + zeroifnull("last_rating")) / shared_count).alias(
            "competitor_rating"
        ),
    )
    return top_k_per_group(
        pairs, ["business_id"], k, [desc("overlap"), "competitor_id"]
    )


def _user_business_ratings(reviews: DataFrame) -> DataFrame:
    """Return the mean ``rating`` per user and business, where the ``businesses`` and ``reviewers`` counts exceed 1."""
    rated = reviews.filter(
        col("stars").isNotNull() & is_present("user_id") & is_present("business_id")
    )
    with materialized(
        rated.groupBy("user_id", "business_id").agg(avg("stars").alias("rating")),
        "visits",
    ) as ratings:
        user_stats = ratings.groupBy("user_id").agg(count("*").alias("businesses"))
        with materialized(
            salted_join(ratings, user_stats, "user_id", "businesses", "business_id"),
            "visits",
        ) as with_user_stats:
            top_reviewer = F.max(struct("businesses", "user_id", "rating")).alias(
                "prolific"
            )
            business_stats = with_user_stats.groupBy("business_id").agg(
                count("*").alias("reviewers"), top_reviewer
            )
            enriched = salted_join(
                with_user_stats, business_stats, "business_id", "reviewers", "user_id"
            )
            return materialize(
                enriched.filter("businesses > 1 AND reviewers > 1"), "shared-visits"
            )
