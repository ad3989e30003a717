"""Tests for the predefined queries, using a small synthetic dataset and hand-computed expected values."""

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from starsift import schemas
from starsift.plans import keywords, publishing, ratings, reports, sentiment, streams
from tests import by_hand
from tests.building import NOON, arrow_table, line
from tests.comparing import assert_same_rows, collect_rows

FIELDS = ("review_id", "user_id", "business_id", "stars", "useful", "text", "date")
REVIEWS = [
    dict(zip(FIELDS, values))
    for values in [
        ("r1", "ann", "a", 5.0, 1, "great tea, tea", "2020-05-01"),
        ("r1", "ann", "a", 5.0, 1, "great tea, tea", "2020-05-01"),
        ("r2", "bob", "a", 2.0, -1, "bad soup", "2021-05-01"),
        ("r3", "cat", "a", None, 7, "good soup", "2022-05-01"),
        ("r4", "ann", "b", 2.0, None, "not good", "nope"),
        ("r5", "bob", "b", 1.0, 3, None, None),
        ("r6", "dan", "b", 3.0, 0, "the", None),
        ("r7", "dan", None, 5.0, 0, "tea", "2020-05-01"),
    ]
]
LINES = [*map(line, REVIEWS), "{broken"]

# Sentiment scores for "great", "good", "bad" and "not good".
GREAT = 0.6249
GOOD = 0.4588
BAD = -0.5423
NOT_GOOD = -0.357
SENTIMENT_OF_A = (2 * GREAT + BAD + GOOD) / 4
SENTIMENT_OF_B = NOT_GOOD / 3

EXPECTED = {
    sentiment.business_scorecard: [
        ("a", 4, 4.0, SENTIMENT_OF_A, 3, 1, 0, "tea", 2021, 2.0),
        ("b", 3, 2.0, SENTIMENT_OF_B, 1, 0, 2, "good", None, None),
    ],
    sentiment.sentiment_agreement: [
        (5.0, "good", "Positive", 2, 2 / 3),
        (5.0, "neutral", "Negative", 1, 1 / 3),
        (2.0, "bad", "Negative", 1, 0.5),
        (2.0, "good", "Negative", 1, 0.5),
        (None, "good", "Neutral", 1, 1.0),
        (1.0, "neutral", "Negative", 1, 1.0),
        (3.0, "neutral", "Negative", 1, 1.0),
    ],
    sentiment.most_useful_reviews: [
        ("a", "good", 1, "r3", 7),
        ("a", "good", 2, "r1", 1),
        ("a", "bad", 1, "r2", 0),
        ("b", "good", 1, "r4", 0),
    ],
    keywords.top_keywords_by_class: [
        ("a", "good", 1, "tea", 4),
        ("a", "good", 2, "great", 2),
        ("a", "good", 3, "good", 1),
        ("a", "good", 4, "soup", 1),
        ("a", "bad", 1, "bad", 1),
        ("a", "bad", 2, "soup", 1),
        ("b", "good", 1, "good", 1),
    ],
    keywords.keyword_ratings: [
        ("great", 2, 5.0, 2, 0, 1),
        ("tea", 3, 5.0, 2, 0, 1),
        ("bad", 1, 2.0, 0, 1, 1),
        ("soup", 2, 2.0, 1, 1, 1),
        ("good", 2, 2.0, 2, 0, 2),
    ],
    ratings.business_competitors: [
        ("a", 1, "b", 2, 2 / 3, 3.5, 1.5),
        ("b", 1, "a", 2, 2 / 3, 1.5, 3.5),
    ],
    streams.stream_running_sentiment: [
        ("a", 4, SENTIMENT_OF_A, "Negative"),
        ("b", 3, SENTIMENT_OF_B, "Negative"),
        (None, 2, 0.0, "Negative"),
    ],
    streams.stream_approx_reviewers: [("a", 4, 3), ("b", 3, 3)],
    publishing.publish_then_consume: [
        ("a", 4, 4.0, 3, 1),
        ("b", 3, 2.0, 1, 0),
        (None, 1, 5.0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("small")
    records = [(i, NOON, "key", value.encode(), i % 2) for i, value in enumerate(LINES)]
    tables = {
        "reviews": (
            schemas.REVIEW_SCHEMA,
            [[row.get(field) for field in schemas.REVIEW_FIELDS] for row in REVIEWS],
        ),
        "review_lines": (schemas.LINE_SCHEMA, enumerate(LINES)),
        "review_stream": (schemas.RECORDING_SCHEMA, records),
        "lexicon": (schemas.LEXICON_SCHEMA, by_hand.VALENCES.items()),
        "modifier_words": (schemas.MODIFIER_SCHEMA, by_hand.MODIFIERS.items()),
        "stop_words": (schemas.STOP_WORD_SCHEMA, zip(by_hand.STOP_WORDS)),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(arrow_table(schema, rows), dataset_dir / f"{name}.parquet")
    return str(dataset_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, small_dir, query):
    assert_same_rows(query(spark, small_dir), EXPECTED[query])


def test_histograms_from_reviews(spark, small_dir):
    expected = []
    for name, means in (("avg_rating", [4, 2, 5]), ("temporal_trends", [5, 2, 2, 5])):
        counts, edges = (values.tolist() for values in np.histogram(means, bins=20))
        expected += [(name, i, edges[i], edges[i + 1], counts[i]) for i in range(20)]
    assert_same_rows(reports.rating_histograms_from_reviews(spark, small_dir), expected)


def test_stream_deduplicates_redelivered_payloads(spark, small_dir):
    expected = {
        (
            hashlib.sha256(value.encode()).hexdigest(),
            row["review_id"],
            row["business_id"],
            row["stars"],
        )
        for value, row in zip(LINES, REVIEWS)
    }
    assert_same_rows(
        streams.stream_drop_redeliveries(spark, small_dir).drop("sequence_no"), expected
    )


def test_resample_targets_scale_with_input_size(spark, small_dir):
    samples = by_hand.group_by(
        sorted(collect_rows(publishing.resample_to_sizes(spark, small_dir))),
        lambda draw: draw[0],
    )
    assert list(samples) == [512, 1024, 2048, 3072, 5120]
    for size, draws in samples.items():
        target_bytes = math.ceil(sum(len(value) + 1 for value in LINES) * size / 5000)
        line_sizes = [len(LINES[draw[3]]) + 1 for draw in draws]
        assert {draw[2] for draw in draws} == {target_bytes}
        assert sum(line_sizes[:-1]) < target_bytes <= sum(line_sizes)
