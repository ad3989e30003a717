"""Review validation, profiling and opt-in cleaning before analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from starsift.functions.expressions import evaluate_once
from starsift.functions.text import is_present
from starsift.functions.times import review_time, utc_year, window_start
from starsift.schemas import REVIEW_FIELDS
from starsift.workspace import constant_table

MIN_STARS = 1
MAX_STARS = 5


def has_plausible_stars() -> Column:
    return col("stars").between(MIN_STARS, MAX_STARS)


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, so equality checks avoid shuffling the full text."""
    return unhex(sha2("text", 256))


def with_review_time(reviews: DataFrame) -> DataFrame:
    """Add ``review_time``, the timestamp parsed from ``date``, or null if parsing fails."""
    return reviews.withColumn("review_time", evaluate_once(review_time(col("date"))))


def filter_dated_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews that have a parseable date, with ``review_time`` added."""
    return with_review_time(reviews).filter(col("review_time").isNotNull())


def fill_defaults(reviews: DataFrame) -> DataFrame:
    """Fill null stars with 0 and null text with an empty string."""
    return reviews.withColumns(
        {"stars": coalesce("stars", lit(0.0)), "text": coalesce("text", lit(""))}
    )


def filter_valid_reviews(
    reviews: DataFrame, business: bool = True, date: bool = False
) -> DataFrame:
    """Filter reviews, requiring a business id if ``business`` is set and a parseable date if ``date`` is set."""
    if business:
        reviews = reviews.filter(is_present("business_id"))
    if date:
        reviews = reviews.filter(review_time(col("date")).isNotNull())
    return reviews


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the reviews with a business id and a parseable date, and fill null stars and text with defaults."""
    return fill_defaults(filter_valid_reviews(reviews, business=True, date=True))


def review_totals(reviews: DataFrame) -> DataFrame:
    """Return one row with exact counts of records, records with a business id, and distinct businesses."""
    has_business_id = is_present("business_id")
    return (
        reviews.groupBy("business_id")
        .agg(count("*").alias("records"))
        .agg(
            coalesce(F.sum("records"), lit(0)).alias("records"),
            coalesce(F.sum(when(has_business_id, col("records"))), lit(0)).alias(
                "records_with_business"
            ),
            count_if(has_business_id).alias("businesses"),
        )
    )


def review_times(reviews: DataFrame) -> DataFrame:
    """Return each distinct date string with its parsed timestamp, year, five-minute window and review count."""
    timestamp = col("review_time")
    return (
        reviews.groupBy("date")
        .agg(count("*").alias("review_count"))
        .withColumn("review_time", review_time(col("date")))
        .select(
            "date",
            "review_time",
            utc_year(timestamp).alias("year"),
            window_start(timestamp).alias("window_start"),
            "review_count",
        )
    )


def profile_fields(reviews: DataFrame) -> DataFrame:
    """Count the null, empty and invalid rows and the distinct values of each review field in a single scan."""
    value_counts = (
        reviews.select(inline(array(*map(_field_profile_struct, REVIEW_FIELDS))))
        .groupBy("field", "value", "invalid")
        .agg(count("*").alias("rows"))
    )
    all_fields = constant_table(
        reviews.sparkSession, "field string", *([field] for field in REVIEW_FIELDS)
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("rows"))), lit(0))

    return (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            count_rows_where(col("value").isNull()).alias("null_rows"),
            count_rows_where(length("value") == 0).alias("empty_rows"),
            count("value").alias("distinct_values"),
            count_rows_where(col("invalid")).alias("invalid_rows"),
        )
    )


def _field_profile_struct(field: str) -> Column:
    column = col(field)
    value = column.cast("string").cast("binary")
    is_invalid = lit(False)
    if field == "text":
        value = when(column == "", value).otherwise(text_digest())
    elif field == "date":
        is_invalid = column.isNotNull() & review_time(column).isNull()
    elif field == "stars":
        # Adding zero normalizes -0.0 to 0.0; otherwise they would count as two distinct values.
        value = (column + 0.0).cast("string").cast("binary")
        is_invalid = ~has_plausible_stars()
    elif REVIEW_FIELDS[field] == "int":
        is_invalid = column < 0
    return struct(
        lit(field).alias("field"), value.alias("value"), is_invalid.alias("invalid")
    )
