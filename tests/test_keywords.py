"""Tests for keyword counts, windowed rankings and frequent phrases."""

import random
from collections import Counter
from datetime import datetime

import pytest

from starsift.operators.keyword_insights import (
    distinctive_keywords,
    frequent_phrases,
    rising_keywords,
)
from starsift.operators.keywords import (
    StopWords,
    keyword_counts,
    top_keywords,
    trending_keywords,
    with_keywords,
)
from starsift.sources.word_lists import load_stop_words
from tests import by_hand
from tests.building import reviews, make_text_reviews
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize("max_inline", [1000, 2], ids=["inlined", "joined"])
def test_keywords_match_reference_on_random_texts(spark, word_tables, max_inline):
    rng = random.Random(2)
    fragments = [*"aAΣσéİß_1²茶👍 .'\n\xa0́", " the ", "AND", " "]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)),
    ]
    stop_words = StopWords(word_tables[2], max_inline)
    assert_same_rows(
        with_keywords(make_text_reviews(spark, texts).select("text"), stop_words),
        [(text, by_hand.tokens(text), by_hand.keywords(text)) for text in texts],
    )
    expected = Counter(keyword for text in texts for keyword in by_hand.keywords(text))
    assert_same_rows(
        keyword_counts(make_text_reviews(spark, texts), stop_words), expected.items()
    )


def test_top_keywords_break_ties_by_code_point(spark, stop_words):
    top_df = top_keywords(
        make_text_reviews(spark, ["tea the the the éclair zest", "TEA 9 a_b a_b a_b"]),
        stop_words,
        k=3,
    )
    assert collect_rows(top_df) == [(1, "tea", 2), (2, "9", 1), (3, "zest", 1)]


def test_default_stop_words_cover_contractions(spark):
    counts_df = keyword_counts(
        make_text_reviews(spark, ["We've had the soup, didn't we?"]),
        load_stop_words(spark),
    )
    assert collect_rows(counts_df) == [("soup", 1)]


def test_trending_ranks_across_windows(spark):
    rows = [
        {"text": "the tea, the soup", "date": "2020-01-01 10:00:00"},
        {"text": "the tea", "date": "2020-01-01 10:04:59"},
        {"text": "a_b a_b the", "date": "2020-01-01 10:05:00"},
        {"text": "lost " * 9, "date": "nope"},
    ]
    start, boundary, end = (datetime(2020, 1, 1, 10, minute) for minute in (0, 5, 10))
    assert collect_rows(trending_keywords(reviews(spark, rows), k=3)) == [
        (1, start, boundary, "the", 3),
        (2, start, boundary, "tea", 2),
        (3, boundary, end, "a_b", 2),
    ]


def test_phrases_are_overlapping_contiguous_ngrams(spark, stop_words):
    stars_by_text = {
        "ho, ho. Ho ho": 5.0,
        "ho ho the ho a_b ho": 2.0,
        "ho ho": None,
        None: 1.0,
    }
    rows = [{"text": text, "stars": stars} for text, stars in stars_by_text.items()]
    assert_same_rows(
        frequent_phrases(reviews(spark, rows), stop_words, min_occurrences=2),
        [("ho ho", 2, 5, 3, 3.5), ("ho ho ho", 3, 2, 1, 5.0)],
    )


def test_rising_keywords_compare_year_over_year(spark, stop_words):
    text_by_year = {
        2017: "tea tea",
        2018: "soup",
        2019: "tea soup soup",
        2020: "the",
        2021: "tea",
    }
    reviews_df = reviews(
        spark,
        [
            {"text": text, "date": f"{year}-06-01"}
            for year, text in text_by_year.items()
        ],
    )
    assert_same_rows(
        rising_keywords(reviews_df, stop_words),
        [
            (2018, 1, "soup", 1, 0, 1.1),
            (2019, 1, "tea", 1, 0, 1.1),
            (2019, 2, "soup", 2, 1, 12 / 11),
        ],
    )


def test_keyword_shared_by_all_businesses_has_zero_tf_idf(spark, stop_words):
    text_by_business = {"a": "tea tea tea soup", "b": "tea", "c": "the", "": "soup"}
    reviews_df = reviews(
        spark,
        [
            {"business_id": business, "text": text}
            for business, text in text_by_business.items()
        ],
    )
    assert_same_rows(
        distinctive_keywords(reviews_df, stop_words, k=1),
        [("a", 1, "soup", 1, 1, 0.6931471806), ("b", 1, "tea", 1, 2, 0.0)],
    )
