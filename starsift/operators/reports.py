"""Aggregations for charts: histograms, the sentiment distribution and the keyword ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    get,
    lit,
    size,
)

from starsift.functions.numbers import percent
from starsift.functions.sentiment import sentiment_band
from starsift.functions.times import review_year
from starsift.operators.ranking import with_row_number
from starsift.operators.ratings import mean_stars, pooled_mean_stars, star_aggregates
from starsift.workspace import materialize

HISTOGRAM_BINS = 20


def histogram(df: DataFrame, column: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute an equal-width histogram over the range of finite values in ``column``, matching NumPy's binning.

    Each bin includes its lower edge, and the last also includes its upper edge. A single distinct
    value gets a range of +/- 0.5. Empty bins are included; input with no finite values returns no rows.
    """
    value = col("value")
    finite_values = df.select(col(column).cast("double").alias("value")).filter(
        F.abs(value) < float("inf")
    )
    low, high = finite_values.agg(F.min(value), F.max(value)).first()
    edges = [] if low is None else _bin_edges(low, high, bins)
    edge_array = lit(edges).cast("array<double>")
    # Dividing by the bin width would put values that fall exactly on an edge in the wrong bin.
    bin_index = size(
        F.filter(
            F.slice(edge_array, 2, bins - 1), lambda inner_edge: inner_edge <= value
        )
    )
    all_bins = df.sparkSession.range(len(edges[1:]), numPartitions=1).select(
        col("id").cast("int").alias("bin")
    )
    return (
        finite_values.withColumn("bin", bin_index)
        .unionByName(all_bins, allowMissingColumns=True)
        .groupBy("bin")
        .agg(
            get(edge_array, col("bin")).alias("lower_edge"),
            get(edge_array, col("bin") + 1).alias("upper_edge"),
            count(value).alias("frequency"),
        )
    )


def _bin_edges(low: float, high: float, bins: int) -> list[float]:
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins
    return [i * width + low for i in range(bins)] + [high]


def rating_histograms(reviews: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute histograms of the mean rating per business and per business-year in a single scan of the reviews."""
    year = review_year(col("date")).alias("year")
    yearly = materialize(
        reviews.groupBy("business_id", year).agg(*star_aggregates()), "yearly-totals"
    )

    def build_series(analysis_type: str, means: DataFrame) -> DataFrame:
        return histogram(means, "mean", bins).select(
            lit(analysis_type).alias("analysis_type"), "*"
        )

    overall = yearly.groupBy("business_id").agg(pooled_mean_stars().alias("mean"))
    return build_series("avg_rating", overall).unionByName(
        build_series("temporal_trends", yearly.withColumn("mean", mean_stars()))
    )


def with_percentages(band_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Add ``pct``, each band's percentage of its group's total ``frequency``. A group has at most three rows."""
    frequency = col("frequency")
    return band_counts.withColumn(
        "pct",
        percent(frequency, F.sum(frequency).over(Window.partitionBy(*group_cols))),
    )


def band_distribution(df: DataFrame, score_col: str) -> DataFrame:
    """Return the count and percentage of scores per band, most frequent first. Missing scores are excluded."""
    counts = (
        df.groupBy(sentiment_band(col(score_col)).alias("band"))
        .agg(count("*").alias("frequency"))
        .filter(col("band").isNotNull())
    )
    return with_percentages(counts).orderBy(desc("frequency"), "band")


def rank_keywords(results: DataFrame) -> DataFrame:
    """Rank results by numeric ``value`` descending, then by ``key`` ascending, with nulls last."""
    keywords = results.select(
        col("key").alias("keyword"), col("value").alias("frequency")
    )
    return with_row_number(
        keywords, [desc_nulls_last("frequency"), asc_nulls_last("keyword")]
    )
