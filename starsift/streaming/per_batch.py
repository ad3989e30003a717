"""Stateless per-micro-batch analyses. A late review is counted in the batch in which it arrives."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.files import HadoopPath
from starsift.operators.classes import class_counts
from starsift.operators.cleaning import filter_valid_reviews
from starsift.operators.exact_means import exact_means, filter_by_mean_gap
from starsift.operators.keyed_results import (
    union_keyed_items,
    fill_null_business_id,
    with_numeric_values,
)
from starsift.operators.keywords import trending_keywords
from starsift.operators.parsing import decode_records
from starsift.operators.ratings import business_ratings
from starsift.schemas import REVIEW_SCHEMA
from starsift.session import get_static_shuffle_partitions
from starsift.sources.csv_files import read_batch_csv, write_batch_csv
from starsift.sources.result_store import ResultStore
from starsift.streaming.job import (
    BatchLog,
    StreamJob,
    for_each_numbered_batch,
    recorded_batch_columns,
)
from starsift.workspace import (
    cached,
    checkpoint_partitioned,
    constant_table,
    run_concurrently,
)

ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "trending_keywords": lambda reviews: trending_keywords(reviews).drop("position"),
    "realtime_ratings": business_ratings,
    "sentiment_counts": class_counts,
}

# The review fields that each analysis reads.
_ANALYSIS_FIELDS = {
    "trending_keywords": ("text", "date"),
    "realtime_ratings": ("business_id", "stars"),
    "sentiment_counts": ("business_id", "text"),
}

ALERT_SCHEMA = "batch_no int, business_id string, batch_reviews bigint, batch_rating double, history_rating double"


def review_analysis(
    records: DataFrame,
    output_path: str,
    store_path: str,
    checkpoint_path: str,
    on_batch: Callable[[int], None] | None = None,
) -> StreamJob:
    """Write each batch's three `ANALYSES` as CSV and upsert them into the store, which holds the job's result.

    Writes are idempotent: a batch replayed after a restart overwrites its own folders and upserts the same items.
    ``on_batch`` is called with the batch number after the outputs are written and before the batch is committed.
    """
    store = ResultStore(records.sparkSession, store_path)

    def process_batch(reviews: DataFrame, batch_no: int) -> None:
        results = {name: analysis(reviews) for name, analysis in ANALYSES.items()}
        with cached(*results.values()):
            run_concurrently(
                reviews.sparkSession,
                partial(store.put, union_keyed_items(results), batch_no),
                *(
                    partial(write_batch_csv, df, output_path, name, batch_no)
                    for name, df in results.items()
                ),
            )
        if on_batch:
            on_batch(batch_no)

    reviews = fill_null_business_id(
        _decode_reviews(records, "business_id", "stars", "text", "date")
    )
    return StreamJob(
        [for_each_numbered_batch(reviews, checkpoint_path, process_batch)], store.read
    )


def single_analysis(records: DataFrame, analysis_type: str, path: str) -> StreamJob:
    """Write one of the `ANALYSES` as CSV per batch under ``<path>/<analysis_type>``, which holds the job's result."""

    def process_batch(reviews: DataFrame, batch_no: int) -> None:
        write_batch_csv(ANALYSES[analysis_type](reviews), path, analysis_type, batch_no)

    reviews = _decode_reviews(records, *_ANALYSIS_FIELDS[analysis_type])
    return StreamJob(
        [for_each_numbered_batch(reviews, f"{path}/checkpoint", process_batch)],
        partial(read_analysis, records.sparkSession, path, analysis_type),
    )


def read_analysis(
    spark: SparkSession, output_path: str, analysis_type: str
) -> DataFrame:
    """Read an analysis's CSV output with its schema and a ``batch_no`` column."""
    HadoopPath(spark, f"{output_path}/{analysis_type}").make_folder()
    schema = ANALYSES[analysis_type](constant_table(spark, REVIEW_SCHEMA)).schema
    return read_batch_csv(spark, output_path, analysis_type, schema)


def read_batch_items(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all CSV output of `review_analysis` as keyed items per ``batch_no``, with numeric values."""
    results = {name: read_analysis(spark, output_path, name) for name in ANALYSES}
    return with_numeric_values(union_keyed_items(results, "batch_no"))


def rating_alerts(
    records: DataFrame,
    history: DataFrame,
    path: str,
    min_drop: float = 1.0,
    min_batch_reviews: int = 2,
    min_history_reviews: int = 5,
) -> StreamJob:
    """Log each business whose mean rating in a batch is at least ``min_drop`` below its mean in ``history``.

    The means are compared as exact fractions, because 13/3 - 10/3 is less than 1 in floating point. The history
    is aggregated once and stays partitioned by business, so each batch shuffles only its own aggregates.
    """
    spark = records.sparkSession
    alerts = BatchLog(spark, f"{path}/table", ALERT_SCHEMA)
    current, past = col("now"), col("past")
    baseline = exact_means(filter_valid_reviews(history), "past").filter(
        past.rated >= min_history_reviews
    )
    baseline = checkpoint_partitioned(
        baseline.repartition(get_static_shuffle_partitions(spark), "business_id")
    )

    def write_alerts(reviews: DataFrame, batch_no: int) -> None:
        means = exact_means(filter_valid_reviews(reviews), "now").filter(
            current.rated >= min_batch_reviews
        )
        flagged = filter_by_mean_gap(
            means.hint("shuffle_hash").join(baseline, "business_id"),
            current,
            past,
            min_drop,
        )
        alerts.write(
            flagged.select(
                "business_id",
                current.rated.alias("batch_reviews"),
                current["mean"].alias("batch_rating"),
                past["mean"].alias("history_rating"),
            ),
            batch_no,
        )

    reviews = _decode_reviews(records, "business_id", "stars")
    return StreamJob(
        [for_each_numbered_batch(reviews, f"{path}/checkpoint", write_alerts)],
        alerts.read,
    )


def _decode_reviews(records: DataFrame, *fields: str) -> DataFrame:
    return decode_records(records, fields).select(
        *fields, *recorded_batch_columns(records)
    )
