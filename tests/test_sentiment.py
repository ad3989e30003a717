"""Tests for sentiment scoring and the analyses built on it."""

import math
import random

import pytest

from starsift.operators.keyword_insights import count_aspect_sentiment
from starsift.operators.sentiment import (
    Lexicon,
    business_sentiment,
    sentiment_distribution,
    with_sentiment,
)
from starsift.sources.word_lists import load_lexicon
from starsift.streaming.running import running_sentiment
from tests import by_hand
from tests.building import StreamInputFolder, reviews, make_text_reviews
from tests.comparing import assert_same_rows, collect_rows

# Expected valence sum for each text, before normalization.
EXPECTED_VALENCE_SUMS = {
    "good": 2,
    '("Good")...': 2,
    "very good": 2.293,
    "very bad": -2.793,
    "barely good": 1.707,
    "barely fine": -0.093,
    "very much good": 2,
    "very OKAY!": 0,
    "so GOOD": 2.733,
    "SO GOOD": 2,
    "so NAÏVE": -1.533,
    "not good": -1.48,
    "Don't - ever call good": -1.48,
    "not a b c good": 2,
    "not not good": -1.48,
    "no good": -1.2 - 1.48,
    "good but bad but good": 1 - 3.75 + 3,
    "not very GOOD but slow!": 3.026 * -0.74 * 0.5 - 3 - 0.292,
    "good!!!!!!": 2 + 4 * 0.292,
    "good slow!!": 0,
    "good\xa0good\ngood": 6,
    "good/good “good”": 0,
    "": 0,
    None: 0,
}


def random_texts(count: int) -> list[str]:
    rng = random.Random(5)
    words = [
        *by_hand.VALENCES,
        *by_hand.MODIFIERS,
        "but",
        "soup",
        "I",
        "42",
        "...",
        "茶",
    ]

    def random_token() -> str:
        word = rng.choice([str.lower, str.lower, str.upper, str.title])(
            rng.choice(words)
        )
        prefix = rng.choice(["", "", "(", "'"])
        suffix = rng.choice(["", "", "!", ",", "…"])
        return prefix + word + suffix + rng.choice("   \n\xa0-")

    return [
        "".join(random_token() for _ in range(rng.randrange(12))) for _ in range(count)
    ]


def test_applies_each_scoring_rule(spark, lexicon):
    expected = [
        (text, round(total / math.sqrt(total**2 + 15), 4))
        for text, total in EXPECTED_VALENCE_SUMS.items()
    ]
    assert_same_rows(
        with_sentiment(make_text_reviews(spark, EXPECTED_VALENCE_SUMS), lexicon).select(
            "text", "sentiment"
        ),
        expected,
        tolerance=0,
    )


@pytest.mark.parametrize("max_inline", [1000, 2], ids=["inlined", "joined"])
def test_random_text_scores_match_reference(spark, word_tables, max_inline):
    texts = [*random_texts(600), None, "good", "good"]
    scored_df = with_sentiment(
        make_text_reviews(spark, texts).select("text"),
        Lexicon(*word_tables[:2], max_inline),
    )
    assert_same_rows(
        scored_df, [(text, by_hand.sentiment(text)) for text in texts], tolerance=0
    )


def test_long_text_is_not_truncated(spark, lexicon):
    text = "GOOD SLOW " * 100_000 + "GREAT"
    assert collect_rows(
        with_sentiment(make_text_reviews(spark, [text]), lexicon).select("sentiment")
    ) == [(by_hand.sentiment("great"),)]


def test_streaming_matches_batch_with_large_lexicon(spark, word_tables, tmp_path):
    filler_df = spark.range(100_001).selectExpr("concat('filler', id)", "1.0D")
    lexicon = Lexicon(word_tables[0].union(filler_df), word_tables[1])
    inbox = StreamInputFolder(spark, tmp_path / "in")
    rows = [
        {"business_id": business_id, "text": text}
        for business_id, text in zip(["a", "", None] * 20, random_texts(60))
    ]
    rows.append({"business_id": "last word", "text": "filler100000"})
    for batch in (rows[:30], rows[30:]):
        inbox.add(*batch)
        running_df = running_sentiment(inbox.records, lexicon, str(tmp_path)).catch_up()
    assert ("last word", 1, 0.25, "Negative") in collect_rows(running_df)
    assert_same_rows(
        running_df,
        collect_rows(business_sentiment(reviews(spark, rows), lexicon)),
        tolerance=0,
    )


def test_default_lexicon(spark, caplog):
    scored_df = with_sentiment(
        make_text_reviews(spark, ["really friendly", "wasn't friendly", "a table"]),
        load_lexicon(spark),
    )
    positive, negative, neutral = (row.sentiment for row in scored_df.collect())
    assert positive > neutral == 0 > negative
    assert "small default lexicon" in caplog.text


def test_mean_sentiment_includes_null_text(spark, lexicon):
    reviews_df = reviews(
        spark,
        [{"business_id": "a", "text": "great"}, {"business_id": "a"}, {"text": "good"}],
    )
    assert_same_rows(
        business_sentiment(reviews_df, lexicon),
        [("a", 2, 0.31245, "Negative"), (None, 1, 0.4588, "Neutral")],
    )
    assert_same_rows(
        sentiment_distribution(reviews_df, lexicon),
        [
            *(
                ("review", band, 1, 33.3)
                for band in ("Negative", "Neutral", "Positive")
            ),
            *(("business", band, 1, 50.0) for band in ("Negative", "Neutral")),
        ],
    )


def test_aspect_sentiment_is_counted_per_sentence(spark, lexicon, stop_words):
    text = "Good soup, barely good soup! The tea was not good. Staff?\nbad soup"
    reviews_df = reviews(
        spark,
        [
            {"business_id": "a", "text": text},
            {"business_id": "", "text": text},
            {"business_id": "a"},
        ],
    )
    assert_same_rows(
        count_aspect_sentiment(reviews_df, lexicon, stop_words),
        [("a", "soup", 1, 1), ("a", "tea", 0, 1), ("a", "was", 0, 1)],
    )
