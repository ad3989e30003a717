"""Queries that ingest, validate and clean the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from starsift.functions.times import review_time
from starsift.jobs.ingest import ingest_dump
from starsift.jobs.merge import ReviewTable
from starsift.operators import cleaning
from starsift.plans import sql_fragments as sql
from starsift.sources.data_folder import DataFolder
from starsift.sources.json_lines import read_reviews
from starsift.workspace import create_scratch_folder


def read_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump's JSON Lines files into typed reviews. Malformed lines yield null in all nine columns."""
    return read_reviews(spark, DataFolder(spark, data_dir).restore_dump())


READ_REVIEW_LINES_SQL = f"SELECT {sql.REVIEW_COLUMNS} FROM {sql.PARSED_DUMP}"


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump into review and quarantine tables, and count its valid, malformed and blank lines."""
    output_dir = create_scratch_folder(spark, "ingest").path
    return ingest_dump(
        DataFolder(spark, data_dir).review_lines(),
        f"{output_dir}/reviews",
        f"{output_dir}/quarantine",
    )


INGEST_AUDIT_SQL = f"""
SELECT status, count(line_no) AS line_count, coalesce(sum(strlen(value)), 0)::BIGINT AS byte_count,
    min(line_no) AS first_line_no
FROM (VALUES ('valid'), ('malformed'), ('blank')) statuses(status)
LEFT JOIN {sql.with_parsed_review("review_lines", "value")}
    ON status = CASE WHEN {sql.strip_whitespace("value")} = '' THEN 'blank' WHEN malformed THEN 'malformed' ELSE 'valid' END
GROUP BY status
"""


def merge_review_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dump into the historical reviews, and return each review's latest version and merge outcome."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "merge").path
    table = ReviewTable(spark, f"{output_dir}/reviews")
    table.load_history(data.reviews(), f"{output_dir}/quarantined_rows")
    changes = table.merge_dump(data.review_lines(), f"{output_dir}/quarantined_lines")
    return (
        table.read()
        .join(changes, "review_id", "left")
        .select(
            "review_id",
            "business_id",
            "stars",
            "text",
            review_time(col("date")).alias("review_time"),
            coalesce("outcome", lit("kept")).alias("outcome"),
        )
    )


MERGE_REVIEW_DUMP_SQL = f"""
SELECT review_id, business_id, stars, text, review_time,
    CASE WHEN line_no IS NULL THEN 'kept'
        WHEN bool_or(line_no IS NULL) OVER (PARTITION BY review_id) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM {sql.with_time_columns(f"(SELECT * FROM reviews UNION ALL BY NAME SELECT line_no, {sql.REVIEW_COLUMNS} FROM {sql.PARSED_DUMP})")}
WHERE review_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_time DESC NULLS LAST, line_no DESC NULLS LAST, stars DESC NULLS LAST, text DESC NULLS LAST,
        business_id DESC NULLS LAST) = 1
"""


def review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and distinct businesses."""
    return cleaning.review_totals(DataFolder(spark, data_dir).reviews())


REVIEW_TOTALS_SQL = """
SELECT count(*) AS records, count(nullif(business_id, '')) AS records_with_business,
    count(DISTINCT nullif(business_id, '')) AS businesses
FROM reviews
"""


def review_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed timestamp for each distinct date string, to help identify unparseable dates."""
    return cleaning.review_times(DataFolder(spark, data_dir).reviews())


REVIEW_TIMES_SQL = f"""
SELECT date, review_time, year, window_start, count(*) AS review_count FROM {sql.with_time_columns("reviews")} GROUP BY ALL
"""


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep reviews with a business ID and a parseable date, filling null stars and text with defaults."""
    return cleaning.clean_reviews(DataFolder(spark, data_dir).reviews())


CLEAN_REVIEWS_SQL = f"""
SELECT review_id, user_id, business_id, coalesce(stars, 0) AS stars, useful, funny, cool,
    coalesce(text, '') AS text, date
FROM {sql.with_time_columns(sql.REVIEWS_WITH_BUSINESS_ID)} WHERE review_time IS NOT NULL
"""


def review_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty, distinct and invalid values of each review field."""
    return cleaning.profile_fields(DataFolder(spark, data_dir).review_texts())


_INVALID_WHEN = {
    "review_id": "false",
    "user_id": "false",
    "business_id": "false",
    "stars": "stars NOT BETWEEN 1 AND 5",
    "useful": "useful < 0",
    "funny": "funny < 0",
    "cool": "cool < 0",
    "text": "false",
    "date": "review_time IS NULL",
}

REVIEW_FIELD_PROFILE_SQL = f"WITH timed AS {sql.with_time_columns('reviews')}" + " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field, count(*) - count({field}) AS null_rows,
        count(*) FILTER ({field}::VARCHAR = '') AS empty_rows, count(DISTINCT {field}) AS distinct_values,
        count({field}) FILTER ({invalid_condition}) AS invalid_rows
    FROM timed""" for field, invalid_condition in _INVALID_WHEN.items()
)
