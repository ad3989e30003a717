"""Build stream records from dump lines and measure the load per partition key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    octet_length,
    struct,
    when,
)

from starsift.functions.text import strip
from starsift.functions.times import period_index, period_start
from starsift.operators.parsing import with_parsed_review

MAX_PAYLOAD_BYTES = 1024 * 1024
DEFAULT_PARTITION_KEY = "default_partition"


def to_records(
    lines: DataFrame,
    max_bytes: int = MAX_PAYLOAD_BYTES,
    default_key: str = DEFAULT_PARTITION_KEY,
) -> DataFrame:
    """Convert each line to a record keyed by business, with the trimmed text as ``data``.

    ``defect`` is null for a valid line, otherwise ``blank``, ``oversize`` or ``malformed``.
    An invalid line has a null partition key and keeps its untrimmed text.
    """
    payload = col("payload")
    size = col("payload_bytes")
    defect = col("defect")
    with_size = lines.select(
        "line_no", "value", strip(col("value")).alias("payload")
    ).withColumn("payload_bytes", octet_length(payload).cast("long"))
    validated = with_parsed_review(
        with_size, when(size <= max_bytes, payload), ["business_id"]
    ).withColumn(
        "defect",
        when(size == 0, "blank")
        .when(size > max_bytes, "oversize")
        .when(col("malformed"), "malformed"),
    )
    return validated.select(
        "line_no",
        defect,
        when(defect.isNull(), coalesce("business_id", lit(default_key))).alias(
            "partition_key"
        ),
        size,
        when(defect.isNull(), payload)
        .otherwise(col("value"))
        .cast("binary")
        .alias("data"),
    )


def delivery_totals(received: DataFrame) -> DataFrame:
    """Summarize the records in a `FolderReceiver` per partition key.

    ``records`` counts distinct records, while ``deliveries`` also includes redeliveries.
    """
    return (
        received.groupBy("partition_key", "sequence_no")
        .agg(
            F.max(octet_length("data")).alias("payload_bytes"),
            count("*").alias("deliveries"),
        )
        .groupBy("partition_key")
        .agg(
            count("*").alias("records"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.min("sequence_no").alias("first_line_no"),
            F.max("sequence_no").alias("last_line_no"),
            F.sum("deliveries").alias("deliveries"),
        )
    )


def partition_key_load(records: DataFrame) -> DataFrame:
    """Return each partition key's record count, payload bytes, share of all records and peak arrival minute."""
    minute = col("minute")
    busiest_then_earliest = struct("records", -minute)
    return (
        records.groupBy(
            "partition_key", period_index(col("arrived_at"), 1).alias("minute")
        )
        .agg(
            count("*").alias("records"),
            F.sum(octet_length("data")).alias("payload_bytes"),
        )
        .groupBy("partition_key")
        .agg(
            F.sum("records").alias("records"),
            F.sum("payload_bytes").alias("payload_bytes"),
            period_start(max_by(minute, busiest_then_earliest), 1).alias("peak_minute"),
            F.max("records").alias("peak_records"),
        )
        .withColumn("record_share", col("records") / records.agg(count("*")).scalar())
        .select(
            "partition_key",
            "records",
            "payload_bytes",
            "record_share",
            "peak_minute",
            "peak_records",
        )
    )
