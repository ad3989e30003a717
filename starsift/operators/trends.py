"""Yearly and monthly rating trends.

Window functions run on yearly or monthly aggregates, so the size of a business's partition is
bounded by the number of periods rather than the number of reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    covar_pop,
    desc,
    lag,
    lead,
    lit,
    make_date,
    posexplode,
    sequence,
    try_divide,
    var_pop,
    when,
)

from starsift.functions.times import review_year, utc_day, utc_year
from starsift.operators.cleaning import filter_dated_reviews, filter_valid_reviews
from starsift.operators.ranking import top_k_per_group
from starsift.operators.ratings import mean_stars, star_aggregates

# Slopes below this magnitude are treated as floating-point error.
FLAT_SLOPE_TOLERANCE = 1e-9


def yearly_ratings(reviews: DataFrame) -> DataFrame:
    """Compute the average rating per business and calendar year. Unparseable dates are grouped under a null year."""
    year = review_year(col("date")).alias("year")
    return reviews.groupBy("business_id", year).agg(avg("stars").alias("avg_rating"))


def yearly_rating_changes(reviews: DataFrame) -> DataFrame:
    """Compute each business's yearly rating, change since the previous rated year, and cumulative average."""
    year_window = Window.partitionBy("business_id").orderBy("year")
    return _yearly_totals(reviews).select(
        "business_id",
        "year",
        col("rated").alias("review_count"),
        mean_stars().alias("avg_rating"),
        lag("year").over(year_window).alias("previous_year"),
        (mean_stars() - lag(mean_stars()).over(year_window)).alias("rating_change"),
        (F.sum("star_sum").over(year_window) / F.sum("rated").over(year_window)).alias(
            "rating_to_date"
        ),
    )


def rating_trend_slopes(reviews: DataFrame) -> DataFrame:
    """Compute the least-squares slope of stars against year for businesses rated in at least two years."""
    slope = col("slope")
    return (
        _filter_rated_reviews(reviews)
        .withColumn("year", utc_year(col("review_time")))
        .groupBy("business_id")
        .agg(
            F.count("*").alias("review_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            try_divide(covar_pop("stars", "year"), var_pop("year")).alias("slope"),
        )
        .filter(col("first_year") < col("last_year"))
        .withColumn(
            "slope", when(F.abs(slope) < FLAT_SLOPE_TOLERANCE, 0.0).otherwise(slope)
        )
        .withColumn(
            "trend",
            when(slope > 0, "improving").when(slope < 0, "declining").otherwise("flat"),
        )
    )


def monthly_rating_trends(reviews: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Build a gap-filled monthly rating series per business, with a rolling average over ``trailing_months``."""
    day = utc_day(col("review_time"))
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month_no")
    monthly_totals = (
        _filter_rated_reviews(reviews)
        .groupBy("business_id", month)
        .agg(*star_aggregates())
    )
    month_window = Window.partitionBy("business_id").orderBy("month_no")
    month_no = col("month_no")
    month_range = sequence(
        month_no, coalesce(lead(month_no).over(month_window) - 1, month_no)
    )
    is_rated = col("months_later") == 0
    gap_filled = (
        monthly_totals.withColumn("months", month_range)
        .select(
            "business_id",
            "rated",
            "star_sum",
            posexplode("months").alias("months_later", "month_no"),
        )
        .withColumn("rated", when(is_rated, col("rated")).otherwise(0))
        .withColumn("star_sum", when(is_rated, col("star_sum")))
    )
    rolling_window = month_window.rowsBetween(1 - trailing_months, Window.currentRow)
    return gap_filled.select(
        "business_id",
        make_date((month_no / 12).cast("int"), month_no % 12 + 1, lit(1)).alias(
            "month_start"
        ),
        col("rated").alias("review_count"),
        mean_stars().alias("avg_rating"),
        try_divide(
            F.sum("star_sum").over(rolling_window), F.sum("rated").over(rolling_window)
        ).alias("trailing_rating"),
    )


def best_rated_businesses(
    reviews: DataFrame, k: int = 10, prior_weight: int = 10
) -> DataFrame:
    """Return the top ``k`` businesses per year by Bayesian average rating.

    Each rating is smoothed with ``prior_weight`` pseudo-reviews at the year's overall mean, so
    that a single five-star review is not enough to rank first.
    """
    totals = _yearly_totals(reviews)
    year_totals = totals.groupBy("year").agg(
        F.sum("rated").alias("all_rated"), F.sum("star_sum").alias("all_stars")
    )
    count = col("rated")
    year_count = col("all_rated").cast("double")
    # Divide only once so that mathematically equal scores also compare equal as doubles.
    score = (col("star_sum") * year_count + prior_weight * col("all_stars")) / (
        (count + prior_weight) * year_count
    )
    # Safe to broadcast: there is at most one row per four-digit year.
    scored = totals.join(broadcast(year_totals), "year").select(
        "year",
        "business_id",
        count.alias("review_count"),
        mean_stars().alias("avg_rating"),
        score.alias("score"),
    )
    return top_k_per_group(
        scored, ["year"], k, [desc("score"), desc("review_count"), "business_id"]
    )


def _filter_rated_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews that have a business ID, a star rating and a ``review_time``."""
    return filter_dated_reviews(
        filter_valid_reviews(reviews).filter(col("stars").isNotNull())
    )


def _yearly_totals(reviews: DataFrame) -> DataFrame:
    return (
        _filter_rated_reviews(reviews)
        .groupBy("business_id", utc_year(col("review_time")).alias("year"))
        .agg(*star_aggregates())
    )
