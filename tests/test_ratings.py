"""Tests for ratings, trends and data quality checks, using small inputs with hand-computed results."""

from datetime import date

import pytest

from starsift.operators.cleaning import (
    clean_reviews,
    profile_fields,
    fill_defaults,
    filter_valid_reviews,
    review_totals,
)
from starsift.operators.ratings import (
    business_ratings,
    compare_deduplicated_ratings,
    reviewer_profiles,
)
from starsift.operators.trends import (
    best_rated_businesses,
    monthly_rating_trends,
    rating_trend_slopes,
    yearly_rating_changes,
    yearly_ratings,
)
from tests.building import reviews
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def dirty(spark):
    duplicate = {
        "review_id": "2",
        "business_id": "-a_1",
        "stars": 2.0,
        "date": "2020-01-01 10:04:59",
    }
    return reviews(
        spark,
        [
            {
                "review_id": "1",
                "business_id": "-a_1",
                "stars": 5.0,
                "text": "",
                "date": "2020-01-01 10:00:00",
            },
            duplicate,
            duplicate,
            {
                "review_id": "3",
                "business_id": "-a_1",
                "useful": -1,
                "date": "2021-06-01",
            },
            {
                "review_id": "4",
                "business_id": " ",
                "stars": 10.0,
                "text": "x",
                "date": "nope",
            },
            {"review_id": "5", "business_id": "", "stars": 1.0, "date": ""},
            {},
        ],
    )


def rated(spark, *rows):
    return reviews(
        spark,
        [
            {"business_id": business_id, "date": day, "stars": float(stars)}
            for business_id, day, stars in rows
        ],
    )


def test_null_and_empty_ids_form_separate_groups(dirty):
    assert_same_rows(
        business_ratings(dirty), [("-a_1", 3.0), (" ", 10.0), ("", 1.0), (None, None)]
    )
    assert_same_rows(
        yearly_ratings(dirty),
        [
            ("-a_1", 2020, 3.0),
            ("-a_1", 2021, None),
            (" ", None, 10.0),
            ("", None, 1.0),
            (None, None, None),
        ],
    )


def test_cleaning_is_opt_in_and_idempotent(dirty):
    assert_same_rows(
        business_ratings(fill_defaults(filter_valid_reviews(dirty))),
        [("-a_1", 2.25), (" ", 10.0)],
    )
    cleaned = clean_reviews(dirty)
    assert_same_rows(
        cleaned.select("review_id", "stars", "text"),
        [("1", 5.0, ""), ("2", 2.0, ""), ("2", 2.0, ""), ("3", 0.0, "")],
    )
    assert_same_rows(clean_reviews(cleaned), collect_rows(cleaned))


def test_review_totals_and_field_profile(dirty):
    assert collect_rows(review_totals(dirty)) == [(7, 5, 2)]
    profile = {field: counts for field, *counts in collect_rows(profile_fields(dirty))}
    assert profile["stars"] == [2, 0, 4, 1]
    assert profile["useful"] == [6, 0, 1, 1]
    assert profile["text"] == [5, 1, 2, 0]
    assert profile["date"] == [1, 1, 5, 2]


def test_deduplication_removes_only_exact_duplicates(dirty):
    assert ("-a_1", 4, 3.0, 3, 3.5) in collect_rows(compare_deduplicated_ratings(dirty))


def test_peer_average_excludes_own_reviews(spark):
    ratings = [
        ("ann", "a", 1),
        ("ann", "a", 2),
        ("ann", "b", 3),
        ("bo", "a", 5),
        ("cy", "c", 4),
        ("", "c", 1),
    ]
    rows = [
        {"user_id": user_id, "business_id": business_id, "stars": stars, "useful": -1}
        for user_id, business_id, stars in ratings
    ]
    assert_same_rows(
        reviewer_profiles(reviews(spark, rows)),
        [
            ("ann", 3, 2, 2.0, 0, 5.0),
            ("bo", 1, 1, 5.0, 0, 1.5),
            ("cy", 1, 1, 4.0, 0, None),
        ],
    )


def test_yearly_changes_skip_years_without_ratings(spark):
    df = rated(
        spark,
        ("a", "2015-01-01", 2),
        ("a", "2015-02-01", 2),
        ("a", "2019-01-01", 5),
        ("a", "nope", 1),
    )
    assert_same_rows(
        yearly_rating_changes(df),
        [("a", 2015, 2, 2.0, None, None, 2.0), ("a", 2019, 1, 5.0, 2015, 3.0, 3.0)],
    )
    assert_same_rows(rating_trend_slopes(df), [("a", 3, 2015, 2019, 0.75, "improving")])


def test_symmetric_history_has_zero_slope(spark):
    df = rated(
        spark,
        ("a", "2015-01-01", 1),
        ("a", "2016-01-01", 5),
        ("a", "2017-01-01", 1),
        ("b", "2015-01-01", 3),
    )
    assert collect_rows(rating_trend_slopes(df)) == [("a", 3, 2015, 2017, 0.0, "flat")]


def test_monthly_trends_fill_missing_months(spark):
    df = rated(
        spark,
        ("a", "2019-11-30", 1),
        ("a", "2019-12-01", 4),
        ("a", "2019-12-31", 4),
        ("a", "2020-03-15", 5),
    )
    assert_same_rows(
        monthly_rating_trends(df, trailing_months=2).drop("business_id"),
        [
            (date(2019, 11, 1), 1, 1.0, 1.0),
            (date(2019, 12, 1), 2, 4.0, 3.0),
            (date(2020, 1, 1), 0, None, 4.0),
            (date(2020, 2, 1), 0, None, None),
            (date(2020, 3, 1), 1, 5.0, 5.0),
        ],
    )


def test_single_five_star_review_does_not_rank_first(spark):
    day = "2020-05-05"
    df = rated(
        spark, ("lucky", day, 5), *[("steady", day, 4.5)] * 20, *[("poor", day, 2)] * 20
    )
    assert_same_rows(
        best_rated_businesses(df, k=2).select("position", "business_id"),
        [(1, "steady"), (2, "lucky")],
    )
