"""Bootstrap confidence intervals for each business's mean rating.

Sampling n reviews with replacement is a single multinomial draw over the business's distinct star values. The
resampling cost is therefore independent of the review count, and identical histograms share one interval.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from starsift.operators.cleaning import filter_valid_reviews
from starsift.operators.ratings import sum_columns
from starsift.operators.skew import salted_join
from starsift.workspace import materialize

MAX_ROW_VALUES = 2048

_HISTOGRAMS_PER_BLOCK = 1000


def rating_confidence_intervals(
    reviews: DataFrame,
    confidence: float = 0.9,
    num_resamples: int = 1000,
    seed: int = 0,
    max_row_values: int = MAX_ROW_VALUES,
) -> DataFrame:
    """Return the mean rating and bootstrap interval (``low``, ``high``) for each non-missing business id.

    Businesses with over ``max_row_values`` distinct star values use an equivalent draw split across several tasks.
    """
    stars = col("stars")
    tail_index = int(num_resamples * (1 - confidence) / 2)
    rated = filter_valid_reviews(reviews).filter(stars.isNotNull())
    star_counts = materialize(
        rated.groupBy("business_id", "stars").agg(count("*").alias("rated")),
        "star-counts",
    )
    aggregates = [
        F.sum("rated").alias("review_count"),
        (F.sum(stars * col("rated")) / F.sum("rated")).alias("avg_rating"),
        F.min(stars).alias("least"),
        F.max(stars).alias("most"),
        count("*").alias("values"),
    ]
    high_cardinality = materialize(
        star_counts.groupBy("business_id")
        .agg(*aggregates)
        .filter(col("values") > max_row_values),
        "wide",
    )
    low_cardinality = (
        star_counts.join(high_cardinality, "business_id", "left_anti")
        .groupBy("business_id")
        .agg(*aggregates, _histogram())
    )
    low_cardinality = materialize(
        low_cardinality.withColumn("shape", md5(to_json("histogram"))), "histograms"
    )

    non_constant = low_cardinality.filter("least < most")
    histogram_intervals = materialize(
        _resample_histograms(non_constant, num_resamples, tail_index, seed), "intervals"
    )
    intervals = salted_join(
        non_constant,
        histogram_intervals,
        "shape",
        size="businesses",
        scatter_by="business_id",
    )
    intervals = intervals.unionByName(
        low_cardinality.filter("least = most"), allowMissingColumns=True
    )
    if not high_cardinality.isEmpty():
        partitioned_intervals = _resample_in_parts(
            star_counts,
            high_cardinality,
            max_row_values,
            num_resamples,
            tail_index,
            seed,
        )
        intervals = intervals.unionByName(
            high_cardinality.join(partitioned_intervals, "business_id"),
            allowMissingColumns=True,
        )
    clamped_bounds = (
        least(greatest(name, "least"), "most").alias(name) for name in ("low", "high")
    )
    return intervals.select(
        "business_id", "review_count", "avg_rating", *clamped_bounds
    )


def _histogram() -> Column:
    return sort_array(collect_list(struct("stars", "rated"))).alias("histogram")


def _resample_histograms(
    businesses: DataFrame, num_resamples: int, tail_index: int, seed: int
) -> DataFrame:
    """Compute one interval per distinct histogram. Blocks, and hence draws, depend only on the data and seed."""

    def resample(block: pa.Table) -> pa.Table:
        block = block.sort_by("shape")
        rng = np.random.default_rng([seed, block["block"][0].as_py()])
        histograms = block["histogram"].combine_chunks()
        stars, bin_counts = (
            field.to_numpy() for field in histograms.flatten().flatten()
        )
        lengths = histograms.value_lengths().to_numpy()
        review_counts = block["review_count"].to_numpy()
        offsets = np.cumsum(lengths) - lengths
        remaining_reviews = review_counts.copy()
        remaining_draws = np.repeat(review_counts[:, None], num_resamples, axis=1)
        means = np.zeros((len(review_counts), num_resamples))
        # Sample each multinomial as a sequence of conditional binomials, one bin at a time across all histograms.
        for bin_index in range(lengths.max()):
            rows = np.flatnonzero(lengths > bin_index)
            flat_indices = offsets[rows] + bin_index
            draws = rng.binomial(
                remaining_draws[rows],
                (bin_counts[flat_indices] / remaining_reviews[rows])[:, None],
            )
            means[rows] += draws / review_counts[rows, None] * stars[flat_indices, None]
            remaining_draws[rows] -= draws
            remaining_reviews[rows] -= bin_counts[flat_indices]
        low, high = np.sort(means)[:, [tail_index, -1 - tail_index]].T
        return pa.table(
            {
                "shape": block["shape"],
                "businesses": block["businesses"],
                "low": low,
                "high": high,
            }
        )

    distinct_histograms = businesses.groupBy("shape", "histogram", "review_count").agg(
        count("*").alias("businesses")
    )
    num_blocks = max(math.ceil(distinct_histograms.count() / _HISTOGRAMS_PER_BLOCK), 1)
    partitioned = distinct_histograms.withColumn(
        "block", pmod(xxhash64("shape"), lit(num_blocks))
    ).repartition(num_blocks, "block")
    return partitioned.groupBy("block").applyInArrow(
        resample, "shape string, businesses long, low double, high double"
    )


def _resample_in_parts(
    star_counts: DataFrame,
    businesses: DataFrame,
    values_per_part: int,
    num_resamples: int,
    tail_index: int,
    seed: int,
) -> DataFrame:
    """Bootstrap large histograms in parts. Each part draws the same per-part sample sizes, then samples its own bins."""

    def resample(table: pa.Table) -> pa.Table:
        [part] = table.drop_columns("histogram").to_pylist()
        stars, bin_counts = (
            field.to_numpy() for field in table["histogram"][0].values.flatten()
        )
        part_ids, sizes = np.array(
            [(size["part"], size["rated"]) for size in part["sizes"]]
        ).T
        sample_sizes = np.random.default_rng(part["seed"]).multinomial(
            sizes.sum(), sizes / sizes.sum(), num_resamples
        )
        rng = np.random.default_rng([part["seed"], 1 + part["part"]])
        draws = rng.multinomial(
            sample_sizes[:, part_ids == part["part"]].ravel(),
            bin_counts / bin_counts.sum(),
        )
        business_ids = pa.repeat(part["business_id"], num_resamples)
        return pa.table(
            {
                "business_id": business_ids,
                "resample": np.arange(num_resamples),
                "mean": draws / sizes.sum() @ stars,
            }
        )

    joined = salted_join(
        star_counts, businesses, "business_id", size="values", scatter_by="stars"
    )
    part = pmod(xxhash64("stars"), ceil(col("values") / values_per_part)).alias("part")
    parts = joined.groupBy("business_id", part).agg(*sum_columns("rated"), _histogram())
    sizes = parts.groupBy("business_id").agg(
        sort_array(collect_list(struct("part", "rated"))).alias("sizes"),
        shiftrightunsigned(xxhash64(lit(seed), "business_id"), 1).alias("seed"),
    )
    grouped_parts = (
        parts.join(sizes, "business_id")
        .repartition("business_id", "part")
        .groupBy("business_id", "part")
    )
    partial_means = grouped_parts.applyInArrow(
        resample, "business_id string, resample long, mean double"
    )
    sorted_means = sort_array(collect_list("mean"))
    return (
        partial_means.groupBy("business_id", "resample")
        .agg(*sum_columns("mean"))
        .groupBy("business_id")
        .agg(
            sorted_means[tail_index].alias("low"),
            sorted_means[num_resamples - 1 - tail_index].alias("high"),
        )
    )
