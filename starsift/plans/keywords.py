"""Keyword analysis queries over review text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from starsift.operators import keyword_insights, keywords
from starsift.plans import sql_fragments as sql
from starsift.sources.data_folder import DataFolder


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's tokens and keywords as comma-separated strings."""
    data = DataFolder(spark, data_dir)
    return keywords.with_keywords(data.review_texts(), data.stop_words()).select(
        "review_id",
        "business_id",
        *(array_join(name, ",").alias(name) for name in ("tokens", "keywords")),
    )


REVIEW_KEYWORDS_SQL = f"""
SELECT review_id, business_id, array_to_string(words, ',') AS tokens,
    array_to_string(list_filter(words, lambda w: NOT contains(w, '_') AND NOT list_contains(stop, w)), ',') AS keywords
FROM (SELECT *, {sql.TOKENS} AS words, (SELECT coalesce(list(word), []) FROM stop_words) AS stop FROM reviews)
"""


def keyword_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per keyword occurrence, with the review's business ID and date, for custom aggregations."""
    data = DataFolder(spark, data_dir)
    return keywords.explode_keywords(
        data.review_texts(), data.stop_words(), "business_id", "date"
    )


KEYWORD_OCCURRENCES_SQL = (
    f"SELECT business_id, date, keyword FROM {sql.explode_keywords('reviews')}"
)


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each keyword."""
    data = DataFolder(spark, data_dir)
    return keywords.keyword_counts(data.review_texts(), data.stop_words())


KEYWORD_COUNTS_SQL = f"SELECT keyword, count(*) AS occurrences FROM {sql.explode_keywords('reviews')} GROUP BY ALL"


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent keywords."""
    data = DataFolder(spark, data_dir)
    return keywords.top_keywords(data.review_texts(), data.stop_words())


TOP_KEYWORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY occurrences DESC, keyword)::INT AS position, *
FROM ({KEYWORD_COUNTS_SQL})
QUALIFY position <= 10
"""


def window_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token, including stop words, per five-minute window."""
    return keywords.windowed_keyword_counts(
        DataFolder(spark, data_dir).review_texts(), sparse=True
    )


WINDOW_TOKEN_COUNTS_SQL = f"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, keyword, count(*) AS occurrences
FROM {sql.explode_tokens(sql.with_time_columns("reviews"))}
WHERE review_time IS NOT NULL
GROUP BY ALL
"""


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest per-window keyword counts across all five-minute windows."""
    data = DataFolder(spark, data_dir)
    return keywords.trending_keywords(
        data.review_texts(), data.stop_words(), sparse=True
    )


TRENDING_KEYWORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY occurrences DESC, window_start, keyword)::INT AS position, *
FROM ({WINDOW_TOKEN_COUNTS_SQL})
WHERE {sql.is_keyword("keyword")}
QUALIFY position <= 5
"""


def top_keywords_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent keywords per business and review class (good or bad)."""
    data = DataFolder(spark, data_dir)
    return keyword_insights.top_keywords_by_class(
        data.review_texts(), data.stop_words()
    )


TOP_KEYWORDS_BY_CLASS_SQL = f"""
SELECT business_id, review_class,
    row_number() OVER (PARTITION BY business_id, review_class ORDER BY count(*) DESC, keyword)::INT AS position,
    keyword, count(*) AS occurrences
FROM {sql.explode_keywords(sql.classed(sql.REVIEWS_WITH_BUSINESS_ID))}
WHERE review_class <> 'neutral'
GROUP BY business_id, review_class, keyword
QUALIFY position <= 5
"""


def keyword_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating and class counts of the reviews containing each keyword."""
    data = DataFolder(spark, data_dir)
    return keyword_insights.keyword_ratings(data.review_texts(), data.stop_words())


KEYWORD_RATINGS_SQL = f"""
SELECT keyword, count(*) AS review_count, avg(stars) AS avg_rating,
    count(*) FILTER (review_class = 'good') AS good_reviews, count(*) FILTER (review_class = 'bad') AS bad_reviews,
    count(DISTINCT nullif(business_id, '')) AS businesses
FROM {sql.explode_keywords(sql.classed("reviews"), distinct=True)}
GROUP BY keyword
"""


def rising_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten keywords by year-over-year growth."""
    data = DataFolder(spark, data_dir)
    return keyword_insights.rising_keywords(data.review_texts(), data.stop_words())


RISING_KEYWORDS_SQL = f"""
WITH counts AS (
    SELECT year, keyword, count(*) AS occurrences FROM {sql.explode_keywords(sql.with_time_columns("reviews"))} GROUP BY ALL),
grown AS (
    SELECT this.*, coalesce(before.occurrences, 0) AS previous_occurrences,
        (this.occurrences + 10) / (previous_occurrences + 10) AS growth
    FROM counts this LEFT JOIN counts before ON before.keyword = this.keyword AND before.year = this.year - 1
    WHERE this.year - 1 IN (SELECT year FROM counts))
SELECT year, row_number() OVER (PARTITION BY year ORDER BY growth DESC, keyword)::INT AS position, * EXCLUDE (year)
FROM grown
QUALIFY position <= 10
"""


def distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's top five keywords by TF-IDF score."""
    data = DataFolder(spark, data_dir)
    return keyword_insights.distinctive_keywords(data.review_texts(), data.stop_words())


DISTINCTIVE_KEYWORDS_SQL = f"""
WITH counts AS (
    SELECT business_id, keyword, count(*) AS occurrences, count(*) OVER (PARTITION BY keyword) AS businesses
    FROM {sql.explode_keywords(sql.REVIEWS_WITH_BUSINESS_ID)} GROUP BY business_id, keyword)
SELECT business_id,
    row_number() OVER (PARTITION BY business_id ORDER BY round(score, 9) DESC, keyword)::INT AS position,
    keyword, occurrences, businesses, score
FROM (SELECT *, occurrences * ln((SELECT count(DISTINCT business_id) FROM counts) / businesses) AS score FROM counts)
QUALIFY position <= 5
"""


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent keyword bigrams and trigrams, such as "slow service", with their average ratings."""
    data = DataFolder(spark, data_dir)
    return keyword_insights.frequent_phrases(data.review_texts(), data.stop_words())


FREQUENT_PHRASES_SQL = f"""
WITH placed AS MATERIALIZED (
    SELECT * FROM (
        SELECT review_no, stars, unnest(words) AS token, generate_subscripts(words, 1) AS place
        FROM (SELECT row_number() OVER () AS review_no, stars, {sql.TOKENS} AS words FROM reviews))
    WHERE {sql.is_keyword("token")}),
pairs AS (
    SELECT a.review_no, a.stars, a.token || ' ' || b.token AS phrase, 2 AS words, b.place
    FROM placed a JOIN placed b ON b.review_no = a.review_no AND b.place = a.place + 1),
triples AS (
    SELECT a.review_no, a.stars, a.phrase || ' ' || b.token AS phrase, 3 AS words, b.place
    FROM pairs a JOIN placed b ON b.review_no = a.review_no AND b.place = a.place + 1)
SELECT phrase, words, sum(times)::BIGINT AS occurrences, count(*) AS review_count, avg(stars) AS avg_rating
FROM (SELECT review_no, stars, phrase, words, count(*) AS times FROM (FROM pairs UNION ALL FROM triples) GROUP BY ALL)
GROUP BY phrase, words
HAVING occurrences >= 5
"""
