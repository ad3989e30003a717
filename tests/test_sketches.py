"""Tests that compare sketch estimates with exact results."""

import random
from collections import Counter

import pytest

from starsift.operators.ratings import business_ratings
from starsift.operators.sketches import (
    approx_distinct_totals,
    approx_frequent_keywords,
    approx_result_quantiles,
)
from starsift.operators.trends import yearly_ratings
from tests import by_hand
from tests.building import make_edge_case_reviews, reviews, make_text_reviews
from tests.comparing import assert_same_rows, collect_rows


def test_distinct_totals(spark, stop_words):
    rows = [
        {
            "business_id": f"b{n % 900}",
            "user_id": f"u{n}",
            "text": f"the w{n} a_{n} tea",
            "date": f"202{n % 2}-05-05",
        }
        for n in range(20_000)
    ]
    reviews_df = reviews(
        spark, [*rows, {"business_id": "", "user_id": "", "text": "the"}, {}]
    )
    estimates = collect_rows(approx_distinct_totals(reviews_df.coalesce(1), stop_words))
    exact_counts = {
        ("year", 2020): (10_000, 450, 10_000, 10_001),
        ("year", 2021): (10_000, 450, 10_000, 10_001),
        ("year", None): (2, 0, 0, 0),
        ("all", None): (20_002, 900, 20_000, 20_001),
    }
    assert {row[:3] for row in estimates} == {
        (*scope, counts[0]) for scope, counts in exact_counts.items()
    }
    for row in estimates:
        assert row[2:] == pytest.approx(exact_counts[row[:2]], rel=0.03)
    assert_same_rows(
        approx_distinct_totals(
            reviews_df.union(reviews_df).repartition(6), stop_words
        ).drop("review_count"),
        [(*row[:2], *row[3:]) for row in estimates],
    )


def test_finds_frequent_keywords_in_long_tail_distribution(spark, stop_words):
    rng = random.Random(0)
    words = rng.choices(
        [f"w{rank}" for rank in range(5000)],
        [1 / (rank + 1) for rank in range(5000)],
        k=60_000,
    )
    texts = [
        None,
        "the the",
        *(" ".join(words[start : start + 50]) for start in range(0, len(words), 50)),
    ]
    exact_counts, total = Counter(words), len(words)

    estimates = approx_frequent_keywords(
        make_text_reviews(spark, texts), stop_words, support=0.01
    ).collect()
    assert {word for word, count in exact_counts.items() if count >= total / 100} <= {
        row.keyword for row in estimates
    }
    for row in estimates:
        assert row.total_occurrences == total
        assert exact_counts[row.keyword] >= total / 200
        assert abs(row.estimate - exact_counts[row.keyword]) <= total / 400


def test_quantiles_are_input_values_within_rank_tolerance(spark, lexicon):
    reviews_df = reviews(spark, make_edge_case_reviews())
    series = {
        "avg_rating": [
            row.avg_rating
            for row in business_ratings(reviews_df)
            .dropna(subset="avg_rating")
            .collect()
        ],
        "temporal_trends": [
            row.avg_rating
            for row in yearly_ratings(reviews_df).dropna(subset="avg_rating").collect()
        ],
        "review_sentiment": [
            by_hand.sentiment(row.get("text")) for row in make_edge_case_reviews()
        ],
    }
    quantiles = collect_rows(approx_result_quantiles(reviews_df, lexicon))
    assert len(quantiles) == 21
    for name, percentile, count, value in quantiles:
        ranks = [
            rank for rank, other in enumerate(sorted(series[name]), 1) if other == value
        ]
        assert count == len(series[name])
        assert min(abs(rank - percentile * count / 100) for rank in ranks) <= 1
