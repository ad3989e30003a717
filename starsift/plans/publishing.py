"""Queries that prepare data for downstream consumers by publishing the dump as a stream or resampling it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.jobs.publish import Publisher
from starsift.jobs.resample import SIZES_MB, resample_dump
from starsift.operators import records
from starsift.plans import sql_fragments as sql
from starsift.sources.data_folder import DataFolder
from starsift.sources.receivers import create_folder_receiver
from starsift.streaming.end_to_end import publish_and_consume
from starsift.workspace import create_scratch_folder

# Reference dump size used to scale the standard sample sizes to the actual input.
NOMINAL_DUMP_MB = 5000


def publish_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dump to a folder as records keyed by business, and return each line's status."""
    output_dir = create_scratch_folder(spark, "publish").path
    publisher = Publisher(
        spark,
        create_folder_receiver(spark, f"{output_dir}/stream"),
        f"{output_dir}/publisher",
    )
    publisher.publish(DataFolder(spark, data_dir).review_lines())
    return publisher.outcomes().select(
        "line_no", "status", "partition_key", "payload_bytes"
    )


_PUBLISHED_LINES = f"""(
    SELECT *, strlen({sql.strip_whitespace("value")}) AS payload_bytes,
        CASE WHEN payload_bytes = 0 THEN 'blank' WHEN payload_bytes > 1048576 THEN 'oversize'
            WHEN malformed THEN 'malformed' ELSE 'sent' END AS status,
        CASE WHEN status = 'sent' THEN coalesce(business_id, 'default_partition') END AS partition_key
    FROM {sql.with_parsed_review("review_lines", "value")})"""

PUBLISH_REVIEW_LINES_SQL = (
    f"SELECT line_no, status, partition_key, payload_bytes FROM {_PUBLISHED_LINES}"
)


def keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition key and payload of every record that would be published (dry run)."""
    valid_df = records.to_records(DataFolder(spark, data_dir).review_lines()).filter(
        col("defect").isNull()
    )
    return valid_df.select(
        "line_no", "partition_key", col("data").cast("string").alias("payload")
    )


KEYED_RECORDS_SQL = f"""
SELECT line_no, partition_key, {sql.strip_whitespace("value")} AS payload FROM {_PUBLISHED_LINES} WHERE status = 'sent'
"""


def publish_then_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dump, consume the delivered records as a stream, and aggregate them per business."""
    return publish_and_consume(
        DataFolder(spark, data_dir).review_lines(),
        create_scratch_folder(spark, "end-to-end").path,
    )


PUBLISH_THEN_CONSUME_SQL = f"""
SELECT business_id, count(*) AS review_count, avg(stars) AS avg_rating,
    count(*) FILTER (review_class = 'good') AS good_reviews, count(*) FILTER (review_class = 'bad') AS bad_reviews
FROM {sql.classed(_PUBLISHED_LINES)}
WHERE status = 'sent'
GROUP BY business_id
"""


def partition_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure stream volume per partition key to identify hot keys that cause throttling."""
    return records.partition_key_load(DataFolder(spark, data_dir).recorded_stream())


PARTITION_KEY_LOAD_SQL = """
SELECT partition_key, sum(n)::BIGINT AS records, sum(size)::BIGINT AS payload_bytes,
    sum(n) / (SELECT count(*) FROM review_stream) AS record_share,
    first(arrival ORDER BY n DESC, arrival) AS peak_minute, max(n) AS peak_records
FROM (
    SELECT partition_key, date_trunc('minute', arrived_at) AS arrival, count(*) AS n, sum(octet_length(data)) AS size
    FROM review_stream GROUP BY ALL)
GROUP BY partition_key
"""


def resample_to_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the dump to the five standard sizes, scaled to the input, and return one row per draw."""

    def compute_byte_budgets(input_bytes: int) -> dict[str, int]:
        return {
            str(size_mb): -(-input_bytes * size_mb // NOMINAL_DUMP_MB)
            for size_mb in SIZES_MB
        }

    lines = DataFolder(spark, data_dir).review_lines()
    result = resample_dump(
        lines,
        f"{create_scratch_folder(spark, 'resample').path}/dumps",
        compute_byte_budgets,
    )
    return result.draws.select(
        col("sample").cast("int").alias("size_mb"),
        "draw_no",
        "budget_bytes",
        "line_no",
        "line_bytes",
        "bytes_before",
    )
