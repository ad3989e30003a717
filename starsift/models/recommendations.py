"""Recommend well-rated businesses to reviewers using item-to-item collaborative filtering."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift.functions.text import is_present
from starsift.operators.cleaning import has_plausible_stars
from starsift.operators.ranking import with_row_number_no_ties, top_k_per_group
from starsift.operators.ratings import sum_columns
from starsift.operators.skew import salted_join
from starsift.session import get_static_shuffle_partitions
from starsift.workspace import materialize, materialized

logger = logging.getLogger(__name__)

MIN_LIKED_STARS = 4

# Target number of item pairs or candidates that a task generates or aggregates, sized to fit in memory.
ROWS_PER_TASK = 750_000

# Users with more interactions than this have their candidates split across several tasks.
VISITS_PER_PART = 1_000

_INTERACTION_KEYS = ["user_id", "business_id"]
_INDEXED_INTERACTION_KEYS = ["user", "business"]


@dataclass(frozen=True)
class Recommendations:
    """The ``suggestions``, with hit counts on liked holdout interactions for the model and a popularity baseline."""

    suggestions: DataFrame
    hits: int
    baseline_hits: int


def recommend_businesses(
    reviews: DataFrame, k: int = 10, n_neighbours: int = 50, basket_size: int = 50
) -> Recommendations:
    """Rank the top ``k`` businesses each user has not reviewed, using item-to-item collaborative filtering.

    An MD5 hash split holds out 3/16 of the user-business pairs. A business's neighbours are the ``n_neighbours``
    businesses that co-occur with it most often, weighted by like rate. Candidates are scored by summing neighbour
    weights over the user's businesses. Remaining positions are backfilled with the most popular businesses.

    A heavy user's businesses are hashed into baskets of about ``basket_size`` and paired only within each
    basket, so every interaction contributes while the cost stays linear in the number of interactions.

    Each interaction fans out to dozens of pairs and candidates, so these use integer indices instead of IDs.
    Businesses are indexed in ID order, which breaks ties.
    """
    valid_reviews = reviews.filter(
        has_plausible_stars() & is_present("user_id") & is_present("business_id")
    )
    is_held_out = md5(concat_ws("|", *_INTERACTION_KEYS)) < "3"
    liked = (F.max("stars") >= MIN_LIKED_STARS).alias("liked")
    with materialized(
        valid_reviews.groupBy(_INTERACTION_KEYS).agg(
            liked, is_held_out.alias("held_out")
        ),
        "visits",
    ) as interactions:
        training = interactions.filter("NOT held_out")
        users = training.groupBy("user_id").agg(count("*").alias("visited"))
        users = materialize(
            users.withColumn("user", monotonically_increasing_id()), "users"
        )
        smoothed_like_rate = (count_if("liked") + 1) / (count("*") + 2)
        businesses = training.groupBy("business_id").agg(
            count("*").alias("visitors"), smoothed_like_rate.alias("appeal")
        )
        businesses = with_row_number_no_ties(businesses, ["business_id"], "business")
        businesses = with_row_number_no_ties(
            businesses, [desc("visitors"), "business"], "rank"
        )
        indexed_df = materialize(
            _index_interactions(interactions, users, businesses, basket_size),
            "numbered-visits",
        )

    indexed_training = indexed_df.filter("NOT held_out")
    holdout_positives = indexed_df.filter("held_out AND liked")
    n_interactions = indexed_training.count()

    def get_partition_count(rows_per_interaction: int) -> int:
        return max(
            get_static_shuffle_partitions(reviews.sparkSession),
            n_interactions * rows_per_interaction // ROWS_PER_TASK,
        )

    neighbours = materialize(
        _item_neighbours(
            indexed_training, n_neighbours, get_partition_count(basket_size)
        ),
        "neighbours",
    )
    neighbour_candidates = salted_join(
        indexed_training, neighbours, "business", "visitors", "user"
    ).select("user", "visited", "candidates")
    popular_candidates = _popularity_candidates(indexed_training, users, businesses, k)
    ranked_df = _top_k_unseen(
        neighbour_candidates.unionByName(popular_candidates, allowMissingColumns=True),
        k,
        get_partition_count(n_neighbours + k),
    )
    with materialized(ranked_df, "chosen") as top_k_df:
        suggestions = materialize(
            _restore_ids(top_k_df, users, businesses), "suggestions"
        )
        baseline_df = _top_k_unseen(popular_candidates, k, get_partition_count(k))
        hits = [
            df.join(holdout_positives, _INDEXED_INTERACTION_KEYS, "left_semi").count()
            for df in (top_k_df, baseline_df)
        ]
    logger.info("held-out hits: %d; suggesting the most visited businesses: %d", *hits)
    return Recommendations(suggestions, *hits)


def _index_interactions(
    interactions: DataFrame, users: DataFrame, businesses: DataFrame, basket_size: int
) -> DataFrame:
    """Inner-join ``interactions`` to users and businesses, replace their IDs with indices and assign baskets."""
    joined_df = salted_join(
        interactions, businesses.drop("rank"), "business_id", "visitors", "user_id"
    )
    joined_df = salted_join(joined_df, users, "user_id", "visited", "business_id")
    basket = pmod(xxhash64(*_INTERACTION_KEYS), ceil(col("visited") / basket_size))
    return joined_df.withColumn("basket", basket).drop(*_INTERACTION_KEYS)


def _restore_ids(
    top_k_df: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    recommended_businesses = businesses.join(
        top_k_df.groupBy("business").count(), "business"
    )
    joined_df = salted_join(
        top_k_df, recommended_businesses, "business", "count", "user"
    ).join(users, "user")
    return joined_df.select("user_id", "position", "business_id")


def _item_neighbours(
    interactions: DataFrame, n_neighbours: int, n_partitions: int
) -> DataFrame:
    """Return each business's nearest neighbours as ``candidates``. Integer weights keep sums order-independent."""
    members = collect_list(struct("business", "visitors", "appeal")).alias("members")
    weight = ceil(1e9 * col("other.appeal") / col("visitors"))
    pair_weights = (
        interactions.repartition(n_partitions, "user", "basket")
        .groupBy("user", "basket")
        .agg(members)
        .select("members", inline("members"))
        .withColumn("other", explode("members"))
        .filter(col("business") != col("other.business"))
        .select(
            "business",
            "visitors",
            col("other.business").alias("neighbour"),
            weight.alias("weight"),
        )
        .groupBy("business", "visitors", "neighbour")
        .agg(*sum_columns("weight"))
    )
    neighbours = top_k_per_group(
        pair_weights, ["business"], n_neighbours, [desc("weight"), "neighbour"]
    )
    candidate = struct(col("neighbour").alias("business"), "weight")
    return neighbours.groupBy("business", "visitors").agg(
        collect_list(candidate).alias("candidates")
    )


def _popularity_candidates(
    interactions: DataFrame, users: DataFrame, businesses: DataFrame, k: int
) -> DataFrame:
    """Return unweighted ``candidates``: each user's ``seen`` businesses, plus enough popular ones to leave ``k`` unseen."""
    ranks = users.select(
        "user", "visited", explode(sequence(lit(1), col("visited") + k)).alias("rank")
    )
    popular_businesses = businesses.select("rank", "business").join(
        ranks.groupBy("rank").count(), "rank"
    )
    seen_df = interactions.select(
        *_INDEXED_INTERACTION_KEYS, "visited", lit(True).alias("seen")
    )
    candidates = salted_join(
        ranks, popular_businesses, "rank", "count", "user"
    ).unionByName(seen_df, allowMissingColumns=True)
    unweighted_candidate = struct("business", lit(None).cast("long").alias("weight"))
    return candidates.select(
        "user",
        "visited",
        "rank",
        "seen",
        array(unweighted_candidate).alias("candidates"),
    )


def _top_k_unseen(candidates: DataFrame, k: int, n_partitions: int) -> DataFrame:
    """Return each user's top ``k`` ``candidates`` not marked ``seen``, ordered by total weight and then ``rank``.

    Candidate arrays are shuffled once, then exploded, aggregated and limited to ``k`` within each partition.
    """
    n_buckets = ceil(col("visited") / VISITS_PER_PART)
    singleton_arrays = transform("candidates", lambda candidate: array(candidate))
    scored_df = (
        candidates.withColumn(
            "candidates",
            explode(
                when(n_buckets > 1, singleton_arrays).otherwise(array("candidates"))
            ),
        )
        .select(
            "user",
            (col("candidates")[0]["business"] % n_buckets).alias("part"),
            "rank",
            "seen",
            "candidates",
        )
        .repartition(n_partitions, "user", "part")
        .select("user", "part", "rank", "seen", inline("candidates"))
        .groupBy("user", "part", "business")
        .agg(
            *sum_columns("weight"),
            F.min("rank").alias("rank"),
            F.max("seen").alias("seen"),
        )
    )
    order_by = [desc_nulls_last("weight"), asc_nulls_last("rank"), "business"]
    return top_k_per_group(
        scored_df.filter("seen IS NULL"), ["user"], k, order_by
    ).select("user", "position", "business")
