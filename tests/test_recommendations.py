"""Tests for the recommender's shuffle volume. All IDs are synthetic."""

import random

from starsift.models.recommendations import recommend_businesses
from tests.building import reviews
from tests.comparing import assert_same_rows, collect_rows, measure_shuffle_bytes


def test_vote_shuffle_excludes_ids_and_chunking_preserves_results(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(5)
    users, businesses = (
        [rng.randbytes(500).hex() for _ in range(count)] for count in (100, 400)
    )
    interactions = [
        (user, business)
        for user in users
        for business in rng.sample(businesses, rng.randrange(1, 40))
    ]
    history = reviews(
        spark,
        [
            {"user_id": user, "business_id": business, "stars": 5.0}
            for user, business in interactions
        ],
    )

    results = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: results.append(recommend_businesses(history))
    )
    assert (
        0
        < shuffle_bytes
        < 6 * sum(len(user + business) for user, business in interactions)
    )

    monkeypatch.setattr("starsift.models.recommendations.VISITS_PER_PART", 4)
    unchunked = results[0]
    chunked = recommend_businesses(history)
    assert_same_rows(chunked.suggestions, collect_rows(unchunked.suggestions))
    assert (chunked.hits, chunked.baseline_hits) == (
        unchunked.hits,
        unchunked.baseline_hits,
    )
