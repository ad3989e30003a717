"""Streaming ratings in which an edited review replaces its previous version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    collect_list,
    current_timestamp,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from starsift.functions.text import is_present
from starsift.functions.times import review_time
from starsift.operators.parsing import decode_records
from starsift.operators.ratings import sum_columns, weighted_mean_stars
from starsift.operators.versions import drop_nearby_duplicates
from starsift.streaming.job import StreamJob, accumulate_to_table


def current_ratings(records: DataFrame, path: str) -> StreamJob:
    """Maintain the review count and average rating per business, using the latest version of each review.

    Versions are ordered by review time (nulls first), then by sequence number. Spark's state store holds
    each review's versions, without the text, tagged with the batch they arrived in. A batch therefore
    reads state only for the reviews it updates, and can determine the latest version both before and
    after the update.

    The delta is added to ``<path>/table``, which stores review counts per business and star value: integer
    counts allow a version to be retracted exactly, whereas a floating-point sum would accumulate error.
    """
    version_order = ["written_at", "sequence_no"]
    incoming_reviews = (
        decode_records(records, ["review_id", "business_id", "stars", "date"])
        .filter(is_present("review_id"))
        .withColumn("written_at", unix_micros(review_time(col("date"))))
        .select("review_id", *version_order, "business_id", "stars")
    )
    # In a streaming query this is the micro-batch timestamp, which is stable across replays.
    batch_timestamp = unix_micros(current_timestamp())
    histories = (
        drop_nearby_duplicates(incoming_reviews, "review_id", version_order)
        .withColumn("batch", batch_timestamp)
        .groupBy("review_id")
        .agg(
            collect_list(struct(*version_order, "business_id", "stars", "batch")).alias(
                "versions"
            )
        )
    )

    def build_delta(versions: Column, sign: int) -> Column:
        latest = array_max(versions)
        fields = (latest[name].alias(name) for name in ("business_id", "stars"))
        return when(
            latest.isNotNull(), struct(*fields, lit(sign).alias("review_count"))
        )

    prior_versions = F.filter(
        "versions", lambda version: version.batch != batch_timestamp
    )
    deltas = histories.select(
        inline(
            array_compact(
                array(build_delta(col("versions"), 1), build_delta(prior_versions, -1))
            )
        )
    )

    def sum_deltas(batch: DataFrame) -> DataFrame:
        return (
            batch.groupBy("business_id", "stars")
            .agg(*sum_columns("review_count"))
            .filter("review_count != 0")
        )

    def compute_ratings(counts: DataFrame) -> DataFrame:
        by_business = counts.filter("review_count > 0").groupBy("business_id")
        return by_business.agg(
            *sum_columns("review_count"), weighted_mean_stars().alias("avg_rating")
        )

    schema = "business_id string, stars double, review_count bigint"
    return accumulate_to_table(
        deltas, sum_deltas, schema, ["business_id", "stars"], path
    ).presented(compute_ratings)
