"""Star rating queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.refresh import YearlyRatingTable
from starsift.operators import competitors, ratings, trends
from starsift.operators.parsing import parse_lines
from starsift.plans import sql_fragments as sql
from starsift.sources.data_folder import DataFolder
from starsift.workspace import create_scratch_folder

_RATED_AND_DATED = f"(SELECT * FROM {sql.with_time_columns(sql.REVIEWS_WITH_BUSINESS_ID)} WHERE stars IS NOT NULL AND year IS NOT NULL)"


def business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating per business."""
    return ratings.business_ratings(DataFolder(spark, data_dir).reviews())


BUSINESS_RATINGS_SQL = (
    "SELECT business_id, avg(stars) AS avg_rating FROM reviews GROUP BY ALL"
)


def yearly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating per business and calendar year."""
    return trends.yearly_ratings(DataFolder(spark, data_dir).reviews())


YEARLY_RATINGS_SQL = f"SELECT business_id, year, avg(stars) AS avg_rating FROM {sql.with_time_columns('reviews')} GROUP BY ALL"


def yearly_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's rating change between successive rated years, and its cumulative average."""
    return trends.yearly_rating_changes(DataFolder(spark, data_dir).reviews())


YEARLY_RATING_CHANGES_SQL = f"""
SELECT business_id, year, count(*) AS review_count, avg(stars) AS avg_rating, lag(year) OVER so_far AS previous_year,
    avg(stars) - lag(avg(stars)) OVER so_far AS rating_change,
    sum(sum(stars)) OVER so_far / sum(count(*)) OVER so_far AS rating_to_date
FROM {_RATED_AND_DATED}
GROUP BY business_id, year
WINDOW so_far AS (PARTITION BY business_id ORDER BY year)
"""


def rating_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify businesses as improving, declining or flat by the linear trend of their ratings."""
    return trends.rating_trend_slopes(DataFolder(spark, data_dir).reviews())


RATING_TREND_SLOPES_SQL = f"""
SELECT business_id, count(*) AS review_count, min(year) AS first_year, max(year) AS last_year,
    CASE WHEN abs(regr_slope(stars, year)) < 1e-9 THEN 0 ELSE regr_slope(stars, year) END AS slope,
    CASE sign(slope) WHEN 1 THEN 'improving' WHEN -1 THEN 'declining' ELSE 'flat' END AS trend
FROM {_RATED_AND_DATED}
GROUP BY business_id
HAVING first_year < last_year
"""


def monthly_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly rating series per business, with a twelve-month rolling average."""
    return trends.monthly_rating_trends(DataFolder(spark, data_dir).reviews())


MONTHLY_RATING_TRENDS_SQL = f"""
WITH rated AS (SELECT business_id, stars, date_trunc('month', review_time)::DATE AS written FROM {_RATED_AND_DATED}),
months AS (
    SELECT business_id, unnest(generate_series(min(written), max(written), INTERVAL 1 MONTH))::DATE AS month_start
    FROM rated GROUP BY business_id)
SELECT months.business_id, month_start, count(*) FILTER (written = month_start) AS review_count,
    avg(stars) FILTER (written = month_start) AS avg_rating, avg(stars) AS trailing_rating
FROM months LEFT JOIN rated
    ON rated.business_id = months.business_id AND written BETWEEN month_start - INTERVAL 11 MONTH AND month_start
GROUP BY ALL
"""


def best_rated_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten businesses by Bayesian average rating, using the year's mean as the prior."""
    return trends.best_rated_businesses(DataFolder(spark, data_dir).reviews())


BEST_RATED_BUSINESSES_SQL = f"""
SELECT year, row_number() OVER (PARTITION BY year ORDER BY score DESC, review_count DESC, business_id)::INT AS position,
    business_id, review_count, avg_rating, score
FROM (
    SELECT year, business_id, count(*) AS review_count, avg(stars) AS avg_rating,
        (sum(stars) + 10 * any_value(year_mean)) / (count(*) + 10) AS score
    FROM (SELECT *, avg(stars) OVER (PARTITION BY year) AS year_mean FROM {_RATED_AND_DATED})
    GROUP BY year, business_id)
QUALIFY position <= 10
"""


def ratings_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each business's rating before and after deduplication."""
    return ratings.compare_deduplicated_ratings(DataFolder(spark, data_dir).reviews())


RATINGS_WITHOUT_REPEATS_SQL = f"""
SELECT business_id, count(*) AS review_count, avg(stars) AS avg_rating,
    count(*) FILTER (copy_no = 1) AS distinct_count, avg(stars) FILTER (copy_no = 1) AS distinct_rating
FROM (SELECT *, row_number() OVER (PARTITION BY {sql.REVIEW_COLUMNS}) AS copy_no FROM reviews)
GROUP BY business_id
"""


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity and average rating, alongside other users' ratings of the same businesses."""
    return ratings.reviewer_profiles(DataFolder(spark, data_dir).reviews())


REVIEWER_PROFILES_SQL = f"""
WITH rated AS (SELECT * FROM {sql.REVIEWS_WITH_BUSINESS_ID} WHERE stars IS NOT NULL AND user_id <> '')
SELECT user_id, count(*) AS review_count, count(DISTINCT business_id) AS businesses, avg(stars) AS avg_rating,
    sum(greatest(useful, 0))::BIGINT AS useful_votes,
    avg((SELECT avg(stars) FROM rated peer WHERE peer.business_id = own.business_id AND peer.user_id <> own.user_id))
        AS peer_rating
FROM rated own
GROUP BY user_id
"""


def incremental_rating_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store yearly ratings for the historical reviews, then update them incrementally from the dump."""
    data = DataFolder(spark, data_dir)
    table = YearlyRatingTable(
        spark, create_scratch_folder(spark, "yearly-ratings").path
    )
    table.add(data.reviews(), load="history")
    table.add(
        parse_lines(data.review_lines(), ["business_id", "stars", "date"]), load="dump"
    )
    return table.read()


INCREMENTAL_RATING_REFRESH_SQL = f"""
SELECT business_id, year, count(*) AS review_count, count(line_no) AS new_reviews, avg(stars) AS avg_rating
FROM {sql.with_time_columns(f"(SELECT * FROM reviews UNION ALL BY NAME SELECT * FROM {sql.PARSED_DUMP})")}
GROUP BY ALL
"""


def business_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each business's top five competitors by reviewer overlap, with the shared reviewers' ratings of both."""
    return competitors.find_competitors(DataFolder(spark, data_dir).reviews())


BUSINESS_COMPETITORS_SQL = f"""
WITH visits AS (
    SELECT user_id, business_id, avg(stars) AS rating, count(*) OVER (PARTITION BY business_id) AS reviewers
    FROM {sql.REVIEWS_WITH_BUSINESS_ID} WHERE stars IS NOT NULL AND user_id <> '' GROUP BY user_id, business_id)
SELECT business_id, (row_number() OVER closest)::INT AS position, * EXCLUDE (business_id)
FROM (
    SELECT own.business_id, other.business_id AS competitor_id, count(*) AS shared_reviewers,
        count(*) / (max(own.reviewers + other.reviewers) - count(*)) AS overlap,
        avg(own.rating) AS own_rating, avg(other.rating) AS competitor_rating
    FROM visits own JOIN visits other ON own.user_id = other.user_id AND own.business_id <> other.business_id
    GROUP BY ALL HAVING count(*) >= 2)
WINDOW closest AS (PARTITION BY business_id ORDER BY overlap DESC, competitor_id)
QUALIFY position <= 5
"""
