"""Running aggregates over the whole stream, updated after each micro-batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from starsift.files import HadoopPath
from starsift.operators.classes import class_totals, with_review_class
from starsift.operators.cleaning import filter_valid_reviews
from starsift.operators.keywords import StopWords, explode_keywords, frequency_order
from starsift.operators.parsing import decode_records
from starsift.operators.ranking import top_k
from starsift.operators.ratings import sum_columns, pooled_mean_stars, star_aggregates
from starsift.operators.sentiment import Lexicon, banded_means, business_points
from starsift.operators.sketches import distinct_estimate, distinct_sketch
from starsift.streaming.job import (
    BatchLog,
    StreamJob,
    for_each_numbered_batch,
    upsert_to_table,
    recorded_batch_columns,
    accumulate_to_table,
)


def running_totals(records: DataFrame, path: str) -> StreamJob:
    """Maintain each business's review count, mean rating, and counts of good and bad reviews."""
    totals = (
        with_review_class(decode_records(records, ["business_id", "stars", "text"]))
        .groupBy("business_id")
        .agg(
            count("*").alias("review_count"),
            avg("stars").alias("avg_rating"),
            *class_totals(),
        )
    )
    return upsert_to_table(totals, ["business_id"], path)


def running_sentiment(records: DataFrame, lexicon: Lexicon, path: str) -> StreamJob:
    """Maintain each business's mean sentiment and sentiment band, using the same rules as batch mode.

    Each micro-batch is scored as a static DataFrame, so there is no limit on the size of the lexicon.
    """
    reviews = decode_records(records, ["business_id", "text"])
    aggregate_fn = partial(business_points, lexicon=lexicon)
    schema = "business_id string, review_count bigint, points bigint"
    return accumulate_to_table(
        reviews, aggregate_fn, schema, ["business_id"], path
    ).presented(banded_means)


def approx_reviewers(records: DataFrame, path: str, precision: int = 12) -> StreamJob:
    """Maintain the review count and approximate distinct reviewer count for each valid business ID.

    Each business uses at most ``2 ** precision`` bytes of sketch state.
    """
    reviewer_count = distinct_estimate(distinct_sketch("user_id", precision))
    totals = (
        filter_valid_reviews(decode_records(records, ["business_id", "user_id"]))
        .groupBy("business_id")
        .agg(count("*").alias("review_count"), reviewer_count.alias("reviewers"))
    )
    return upsert_to_table(totals, ["business_id"], path)


def running_ratings(records: DataFrame, history: DataFrame, path: str) -> StreamJob:
    """Maintain each business's mean rating over ``history`` and the stream combined, and over the stream alone.

    The history is aggregated on the first run only. Its totals are unioned in as a second,
    one-off stream, which avoids a join in every later batch.
    """
    stars = col("stars")
    live_reviews = decode_records(records, ["business_id", "stars"]).select(
        "business_id",
        lit(1).alias("review_count"),
        stars.isNotNull().cast("long").alias("rated"),
        stars.alias("star_sum"),
        lit(True).alias("is_live"),
    )
    totals = (
        live_reviews.unionByName(
            _history_stream(history, f"{path}/history"), allowMissingColumns=True
        )
        .groupBy("business_id")
        .agg(
            *sum_columns("review_count"),
            count("is_live").alias("live_reviews"),
            pooled_mean_stars().alias("avg_rating"),
            avg(when(col("is_live"), col("star_sum"))).alias("live_rating"),
        )
    )
    return upsert_to_table(totals, ["business_id"], path)


def _history_stream(history: DataFrame, path: str) -> DataFrame:
    spark = history.sparkSession
    totals = history.groupBy("business_id").agg(
        count("*").alias("review_count"), *star_aggregates()
    )
    completion_marker = HadoopPath(spark, f"{path}/_complete")
    if not completion_marker.exists():
        totals.write.mode("overwrite").parquet(path)
        completion_marker.write_text()
    return spark.readStream.schema(totals.schema).parquet(path)


def keyword_leaderboard(
    records: DataFrame, stop_words: StopWords, path: str, k: int = 10
) -> StreamJob:
    """After each batch, log the ``k`` most frequent keywords in the stream so far.

    Counts never decrease, so the only candidates are the previous top ``k`` and the keywords updated in this batch.
    """
    leaderboard = BatchLog(
        records.sparkSession,
        f"{path}/table",
        "batch_no int, position int, keyword string, occurrences bigint",
    )
    batch_columns = recorded_batch_columns(records)
    # Also count every record under a null keyword, so that a batch without keywords still logs a leaderboard.
    counts = (
        explode_keywords(decode_records(records, ["text"]), stop_words, *batch_columns)
        .unionByName(records.select(batch_columns), allowMissingColumns=True)
        .groupBy("keyword")
        .agg(
            count("*").alias("occurrences"),
            *(F.max(column).alias(column) for column in batch_columns),
        )
    )

    def update_leaderboard(updated_counts: DataFrame, batch_no: int) -> None:
        candidates = (
            top_k(
                updated_counts.filter(col("keyword").isNotNull()), k, frequency_order()
            )
            .unionByName(leaderboard.read_previous(batch_no), allowMissingColumns=True)
            .groupBy("keyword")
            .agg(F.max("occurrences").alias("occurrences"))
        )
        leaderboard.write(top_k(candidates, k, frequency_order()), batch_no)

    return StreamJob(
        [for_each_numbered_batch(counts, f"{path}/checkpoint", update_leaderboard)],
        leaderboard.read,
    )
