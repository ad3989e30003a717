"""Tests for keyword counts over many sparse windows of historical data. All reviews are synthetic."""

import re
from collections import Counter
from datetime import timedelta

import pytest

from starsift.operators.keywords import (
    StopWords,
    trending_keywords,
    windowed_keyword_counts,
)
from starsift.plans import keywords
from starsift.sources.data_folder import DataFolder
from tests import by_hand
from tests.building import NOON, make_edge_case_reviews, reviews
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    measure_shuffle_bytes,
)

WINDOW = timedelta(minutes=5)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(
        "starsift.operators.keywords.REVIEWS_PER_TASK", 100, raising=False
    )


def make_one_review_per_window(count: int) -> list[dict]:
    return [
        {"text": f"the tea, the Soup {i}", "date": str(NOON + i * WINDOW)}
        for i in range(count)
    ]


def get_shuffle_partition_counts(df) -> dict[str, int]:
    """Map the partition keys of each hash shuffle to its partition count."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\)",
        re.sub(r"#\d+L?", "", get_executed_plan(df)),
    )
    return {keys: int(partitions) for keys, partitions in matches}


def test_historical_counts_shuffle_texts_by_window_only(spark, data_dir):
    counts_df = keywords.window_token_counts(spark, data_dir)
    assert list(get_shuffle_partition_counts(counts_df)) == ["window_no"]
    assert_matches_sql(counts_df, keywords.WINDOW_TOKEN_COUNTS_SQL, data_dir)


@pytest.mark.parametrize(
    ("count", "expected"),
    [
        (150, {"window_no, keyword": 3}),
        (450, {"window_no": 5}),
        (1950, {"window_no": 20}),
    ],
)
def test_shuffle_partitions_scale_with_review_count(spark, count, expected):
    assert (
        get_shuffle_partition_counts(
            windowed_keyword_counts(
                reviews(spark, make_one_review_per_window(count)).coalesce(2),
                sparse=True,
            )
        )
        == expected
    )


def test_skewed_window_is_split_across_partitions(spark):
    rows = make_one_review_per_window(150) + make_one_review_per_window(1) * 500
    counts_df = windowed_keyword_counts(reviews(spark, rows).coalesce(2), sparse=True)
    assert get_shuffle_partition_counts(counts_df) == {
        "window_no": 2,
        "window_no, keyword": 3,
    }
    expected = Counter(
        (row["date"], token) for row in rows for token in by_hand.tokens(row["text"])
    )
    assert_same_rows(
        [((str(start), token), n) for start, _, token, n in collect_rows(counts_df)],
        expected.items(),
    )


@pytest.mark.parametrize("max_crowded", [0, 10])
@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_reviews(400),
        make_one_review_per_window(1) * 300,
        [{"text": "tea"}] * 300,
        [],
    ],
    ids=["odd", "rush", "undated", "none"],
)
def test_repartitioning_by_window_preserves_counts(
    spark, stop_words, monkeypatch, rows, max_crowded
):
    monkeypatch.setattr("starsift.operators.keywords.MAX_CROWDED_WINDOWS", max_crowded)
    reviews_df = reviews(spark, rows).coalesce(1)
    expected = collect_rows(windowed_keyword_counts(reviews_df, stop_words))
    assert_same_rows(
        windowed_keyword_counts(reviews_df, stop_words, sparse=True), expected
    )


def test_sparse_trending_reduces_shuffle_bytes(spark, data_dir):
    trending_df = keywords.trending_keywords(spark, data_dir)
    assert list(get_shuffle_partition_counts(trending_df)) == ["window_no"]
    assert_matches_sql(trending_df, keywords.TRENDING_KEYWORDS_SQL, data_dir)

    data = DataFolder(spark, data_dir)
    sparse_df, dense_df = (
        trending_keywords(data.reviews(), data.stop_words(), sparse=sparse)
        for sparse in (True, False)
    )
    assert (
        0
        < measure_shuffle_bytes(spark, sparse_df.collect)
        < 0.75 * measure_shuffle_bytes(spark, dense_df.collect)
    )


@pytest.mark.parametrize(
    ("max_inline", "gathered"), [(1000, True), (2, False)], ids=["inlined", "joined"]
)
def test_sparse_trending_matches_dense_on_edge_cases(
    spark, word_tables, max_inline, gathered
):
    reviews_df = reviews(
        spark, make_edge_case_reviews(400) + make_one_review_per_window(300)
    ).coalesce(2)
    stop_words = StopWords(word_tables[2], max_inline)
    trending_df = trending_keywords(reviews_df, stop_words, sparse=True)
    assert ("window_no" in get_shuffle_partition_counts(trending_df)) == gathered
    assert collect_rows(trending_df) == collect_rows(
        trending_keywords(reviews_df, stop_words)
    )
