"""Seeded random sampling. Randomness is hash-based, so samples do not depend on input partitioning."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    ln,
    octet_length,
    pmod,
    sequence,
    stddev_pop,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift.functions.expressions import let
from starsift.functions.numbers import floor_div, hashed_uniform
from starsift.functions.sentiment import mean_score
from starsift.functions.text import strip_end
from starsift.operators.ranking import with_row_number_no_ties, top_k_per_group
from starsift.operators.sentiment import Lexicon, sentiment_aggregates, with_sentiment
from starsift.workspace import materialize, materialized

# Caps the broadcast of sampled text digests at 16 MB.
MAX_LISTED_DIGESTS = 2_000_000


def format_dump_line() -> Column:
    """Format a line for a resampled dump by stripping trailing whitespace."""
    return strip_end(col("value"))


class LineSampler:
    """Samples numbered lines uniformly with replacement. A line's size includes its newline."""

    def __init__(self, lines: DataFrame):
        size = (octet_length(format_dump_line()).cast("long") + 1).alias("line_bytes")
        self._candidates = with_row_number_no_ties(
            lines.select("line_no", size), ["line_no"], "slot"
        )
        self.count, self.total_bytes, self._deviation = self._candidates.agg(
            count("*"), F.sum("line_bytes"), stddev_pop("line_bytes")
        ).first()
        if not self.count:
            raise ValueError("cannot resample an empty input")

    def draw(self, budgets: Mapping[str, int], seed: int) -> DataFrame:
        """For each named byte budget, sample lines until their cumulative size reaches or exceeds it.

        Returns ``sample``, a 1-based ``draw_no``, ``budget_bytes``, ``line_no``, ``line_bytes`` and
        ``bytes_before``. Each draw selects a line by hashing its draw number, so all draws run in
        parallel and the excess is filtered out.
        """
        if not budgets or min(budgets.values()) < 1:
            raise ValueError("give at least one budget, and only positive ones")
        draw_counts = {
            name: self._enough_draws(budget) for name, budget in budgets.items()
        }
        while True:
            with materialized(self._pick(draw_counts, budgets, seed), "draws") as draws:
                drawn_bytes = dict(
                    draws.groupBy("sample").agg(F.sum("line_bytes")).collect()
                )
                under_budget = [
                    name
                    for name, budget in budgets.items()
                    if drawn_bytes[name] < budget
                ]
                if not under_budget:
                    with_offsets = _with_byte_offsets(
                        draws, block_size=math.isqrt(max(draw_counts.values())) + 1
                    )
                    return materialize(
                        with_offsets.filter(col("bytes_before") < col("budget_bytes")),
                        "kept-draws",
                    )
            draw_counts.update({name: 2 * draw_counts[name] for name in under_budget})

    def _enough_draws(self, budget: int) -> int:
        """Estimate the draws needed to reach ``budget``: the expected count plus four standard deviations."""
        mean_bytes = self.total_bytes / self.count
        expected_draws = budget / mean_bytes
        return (
            math.ceil(
                expected_draws
                + 4 * math.sqrt(expected_draws) * self._deviation / mean_bytes
            )
            + 1
        )

    def _pick(
        self, draw_counts: Mapping[str, int], budgets: Mapping[str, int], seed: int
    ) -> DataFrame:
        spark = self._candidates.sparkSession
        draw_ranges = (
            spark.range(1, num_draws + 1).select(
                lit(name).alias("sample"),
                col("id").alias("draw_no"),
                lit(budgets[name]).cast("long").alias("budget_bytes"),
            )
            for name, num_draws in draw_counts.items()
        )
        slot = pmod(xxhash64(lit(seed), "sample", "draw_no"), lit(self.count)) + 1
        draws = reduce(DataFrame.unionByName, draw_ranges).withColumn("slot", slot)
        return draws.join(self._candidates, "slot").drop("slot")


def _with_byte_offsets(draws: DataFrame, block_size: int) -> DataFrame:
    """Add ``bytes_before``, the exclusive running total of ``line_bytes`` within each sample.

    A two-level prefix sum limits each window partition to about the square root of the number of draws.
    """

    def sum_preceding_bytes(partition_cols: list[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("line_bytes").over(window), lit(0))

    block_cols = ["sample", "block"]
    with_block = draws.withColumn("block", floor_div(col("draw_no"), block_size))
    block_offsets = (
        with_block.groupBy(*block_cols)
        .agg(F.sum("line_bytes").alias("line_bytes"))
        .select(
            *block_cols, sum_preceding_bytes(["sample"], "block").alias("block_start")
        )
    )
    bytes_before = col("block_start") + sum_preceding_bytes(block_cols, "draw_no")
    return with_block.join(block_offsets, block_cols).select(
        *draws.columns, bytes_before.alias("bytes_before")
    )


def sample_texts(reviews: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` rows of ``business_id`` and ``text`` per business, uniformly without replacement.

    Each row gets a random sort key, and the rows with the smallest keys per business are selected.
    Duplicate texts have the same hash, so they are counted and their smallest keys are generated directly
    as order statistics: among n exponential keys, the gap before the i-th smallest has rate n - i + 1.
    """
    copies = col("copies")
    ranks = sequence(lit(1), least(copies, lit(size)).cast("int"))

    def generate_sort_keys(row_hash: Column) -> Column:
        gaps = transform(
            ranks,
            lambda rank: -ln(hashed_uniform(row_hash, rank)) / (copies - rank + 1),
        )
        return let(
            gaps,
            lambda gap_array: transform(
                ranks, lambda rank: _array_sum(F.slice(gap_array, 1, rank))
            ),
        )

    sort_keys = explode(
        let(xxhash64(lit(seed), "business_id", "text"), generate_sort_keys)
    )
    candidates = (
        reviews.groupBy("business_id", "text")
        .agg(count("*").alias("copies"))
        .withColumn("ticket", sort_keys)
    )
    return top_k_per_group(
        candidates, ["business_id"], size, ["ticket", "text"]
    ).select("business_id", "text")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def sampled_business_sentiment(
    reviews: DataFrame, lexicon: Lexicon, size: int = 200, seed: int = 0
) -> DataFrame:
    """Estimate each business's mean sentiment from a random sample of ``size`` reviews; exact for smaller businesses.

    Sampling runs on digests, so no text is shuffled. The scoring scan skips unsampled texts for as many
    of the largest businesses as `MAX_LISTED_DIGESTS` allows. That limit does not affect the result.
    """
    # Wrap the id in a struct to make the join key null-safe.
    texts = reviews.select(
        struct("business_id").alias("business"),
        xxhash64("text").alias("digest"),
        "text",
    )
    large_businesses = materialize(
        texts.groupBy("business").count().filter(col("count") > size),
        "large-businesses",
    )
    candidates = (
        texts.join(large_businesses, "business", "left_semi")
        .select("business", "digest")
        .toDF("business_id", "text")
    )
    sampled = sample_texts(candidates, size, seed).toDF("business", "digest")
    sampled = materialize(
        sampled.groupBy("business", "digest").agg(count("*").alias("times")), "sample"
    )

    max_broadcast_businesses = MAX_LISTED_DIGESTS // (size + 8)
    largest = large_businesses.orderBy(desc("count"), "business").limit(
        max_broadcast_businesses
    )
    digest_lookup = (
        sampled.join(largest, "business")
        .groupBy("business")
        .agg(collect_list("digest").alias("digests"))
    )
    to_score = texts.join(broadcast(digest_lookup), "business", "left").filter(
        "array_contains(digests, digest) IS NOT FALSE"
    )
    # Businesses known to be small need no digest, so their reviews are aggregated before the shuffle.
    may_be_large = col("digests").isNotNull() | lit(
        large_businesses.count() > max_broadcast_businesses
    )
    to_score = to_score.select(
        "business",
        when(may_be_large, col("digest")).otherwise(0).alias("digest"),
        "text",
    )
    totals = (
        with_sentiment(to_score, lexicon)
        .groupBy("business", "digest")
        .agg(*sentiment_aggregates())
    )

    times_sampled = col("times")
    review_count = col("review_count")
    points = col("points")
    sample_size = coalesce(F.sum(times_sampled), F.sum(review_count))
    mean = mean_score(
        coalesce(F.sum(times_sampled * floor_div(points, review_count)), F.sum(points)),
        sample_size,
    )
    return (
        totals.join(sampled, ["business", "digest"], "left")
        .groupBy("business")
        .agg(sample_size.alias("sample_size"), mean.alias("avg_sentiment"))
        .join(large_businesses, "business", "left")
        .select(
            "business.*",
            coalesce("count", "sample_size").alias("review_count"),
            "sample_size",
            "avg_sentiment",
        )
    )
