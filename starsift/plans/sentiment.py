"""Queries for sentiment scoring and word-list classification of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import classes, keyword_insights, scorecard, sentiment
from starsift.plans import sql_fragments as sql
from starsift.sources.data_folder import DataFolder


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review's sentiment from -1 to 1."""
    data = DataFolder(spark, data_dir)
    return sentiment.with_sentiment(data.review_texts(), data.lexicon()).select(
        "review_id", "business_id", "sentiment"
    )


REVIEW_SENTIMENT_SQL = f"SELECT review_id, business_id, points / 10000 AS sentiment FROM {sql.with_sentiment_points('reviews')}"


def business_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sentiment score and sentiment band per business."""
    data = DataFolder(spark, data_dir)
    return sentiment.business_sentiment(data.review_texts(), data.lexicon()).drop(
        "review_count"
    )


BUSINESS_SENTIMENT_SQL = f"""
SELECT business_id, {sql.MEAN_SENTIMENT} AS avg_sentiment, {sql.sentiment_band("avg_sentiment")} AS band
FROM {sql.with_sentiment_points("reviews")}
GROUP BY business_id
"""


def sentiment_split_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of negative, neutral and positive sentiment at review and business level."""
    data = DataFolder(spark, data_dir)
    return sentiment.sentiment_distribution(data.review_texts(), data.lexicon())


SENTIMENT_SPLIT_FROM_REVIEWS_SQL = f"""
SELECT *, {sql.percent("sum(frequency) OVER (PARTITION BY level)")} AS pct
FROM (
    SELECT 'review' AS level, {sql.sentiment_band("sentiment")} AS band, count(*) AS frequency
    FROM ({REVIEW_SENTIMENT_SQL}) GROUP BY ALL
    UNION ALL
    SELECT 'business', band, count(*) FROM ({BUSINESS_SENTIMENT_SQL}) GROUP BY ALL)
"""


def sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate stars, word-list class and sentiment band to measure their agreement."""
    data = DataFolder(spark, data_dir)
    return sentiment.sentiment_agreement(data.review_texts(), data.lexicon())


SENTIMENT_AGREEMENT_SQL = f"""
SELECT stars, review_class, {sql.sentiment_band("points / 10000")} AS band, count(*) AS review_count,
    count(*) / sum(count(*)) OVER (PARTITION BY stars) AS share
FROM {sql.classed(sql.with_sentiment_points("reviews"))}
GROUP BY stars, review_class, band
"""


def complaints_and_praises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the positive and negative sentences that mention each aspect keyword, per business."""
    data = DataFolder(spark, data_dir)
    return keyword_insights.count_aspect_sentiment(
        data.review_texts(), data.lexicon(), data.stop_words()
    )


_SENTENCES = rf"(SELECT business_id, unnest(regexp_split_to_array(text, '[.!?\n]')) AS text FROM {sql.REVIEWS_WITH_BUSINESS_ID})"

COMPLAINTS_AND_PRAISES_SQL = f"""
SELECT business_id, keyword AS subject,
    count(*) FILTER (points > 0) AS praises, count(*) FILTER (points < 0) AS complaints
FROM {sql.explode_keywords(sql.with_sentiment_points(_SENTENCES), distinct=True)}
WHERE points <> 0 AND keyword NOT IN (SELECT token FROM lexicon UNION ALL SELECT word FROM modifier_words)
GROUP BY ALL
"""


def review_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each review as good, bad or neutral."""
    return classes.with_review_class(DataFolder(spark, data_dir).reviews()).select(
        "review_id", "business_id", "review_class"
    )


REVIEW_CLASSES_SQL = (
    f"SELECT review_id, business_id, review_class FROM {sql.classed('reviews')}"
)


def business_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count good, bad and neutral reviews per business."""
    return classes.class_counts(DataFolder(spark, data_dir).reviews())


BUSINESS_CLASS_COUNTS_SQL = f"""
SELECT business_id, review_class, count(*) AS review_count FROM {sql.classed("reviews")} GROUP BY ALL
"""


def most_useful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's top three good and top three bad reviews by useful votes."""
    return classes.most_useful_reviews(DataFolder(spark, data_dir).reviews())


MOST_USEFUL_REVIEWS_SQL = f"""
SELECT business_id, review_class,
    row_number() OVER (PARTITION BY business_id, review_class ORDER BY useful_votes DESC, review_id)::INT AS position,
    review_id, useful_votes
FROM (
    SELECT business_id, review_class, review_id, max(greatest(useful, 0))::BIGINT AS useful_votes
    FROM {sql.classed(sql.REVIEWS_WITH_BUSINESS_ID)}
    WHERE review_id <> '' AND review_class <> 'neutral'
    GROUP BY ALL)
QUALIFY position <= 3
"""


def business_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per business with its rating, sentiment, class counts, top keyword and latest yearly rating."""
    data = DataFolder(spark, data_dir)
    return scorecard.business_scorecard(
        data.review_texts(), data.lexicon(), data.stop_words()
    )


BUSINESS_SCORECARD_SQL = f"""
WITH measures AS (
    SELECT business_id, count(*) AS review_count, avg(stars) AS avg_rating, {sql.MEAN_SENTIMENT} AS avg_sentiment,
        count(*) FILTER (review_class = 'good') AS good_reviews, count(*) FILTER (review_class = 'bad') AS bad_reviews,
        count(*) FILTER (review_class = 'neutral') AS neutral_reviews
    FROM {sql.classed(sql.with_sentiment_points(sql.REVIEWS_WITH_BUSINESS_ID))} GROUP BY business_id),
favourites AS (
    SELECT business_id, keyword AS top_keyword FROM {sql.explode_keywords("reviews")} GROUP BY business_id, keyword
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY count(*) DESC, keyword) = 1),
last_years AS (
    SELECT business_id, year AS latest_year, avg(stars) AS latest_rating FROM {sql.with_time_columns("reviews")}
    WHERE year IS NOT NULL AND stars IS NOT NULL GROUP BY business_id, year
    QUALIFY year = max(year) OVER (PARTITION BY business_id))
SELECT * FROM measures LEFT JOIN favourites USING (business_id) LEFT JOIN last_years USING (business_id)
"""
