"""Stream ingestion: decode records, deduplicate redeliveries and audit malformed or late records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lower,
    octet_length,
    sha2,
    unhex,
    unix_micros,
    when,
)

from starsift.functions.numbers import floor_div
from starsift.functions.times import MICROS_PER_MINUTE, MICROS_PER_SECOND
from starsift.operators.cleaning import with_review_time
from starsift.operators.parsing import decode_records
from starsift.operators.versions import drop_nearby_duplicates
from starsift.schemas import RECORDING_SCHEMA, REVIEW_FIELDS
from starsift.streaming.job import (
    BatchLog,
    StreamJob,
    append_to_table,
    for_each_numbered_batch,
)
from starsift.workspace import run_concurrently

LATE_AFTER_MINUTES = 10

AUDIT_SCHEMA = "batch_no int, status string, records bigint, payload_bytes bigint, max_delay_seconds bigint"


def decoded_reviews(records: DataFrame, path: str) -> StreamJob:
    """Append decoded reviews to a table. Malformed records are flagged, with all nine review fields null."""
    return append_to_table(
        decode_records(records).select("sequence_no", "malformed", *REVIEW_FIELDS), path
    )


def drop_redeliveries(records: DataFrame, path: str) -> StreamJob:
    """Append well-formed reviews to a table, deduplicated by payload over the entire stream (no watermark).

    The state store holds one 32-byte digest per distinct well-formed payload.
    """
    reviews = decode_records(records).filter(~col("malformed"))
    hashed = reviews.select(
        unhex(sha2("data", 256)).alias("digest"), "sequence_no", *REVIEW_FIELDS
    )
    deduplicated = drop_nearby_duplicates(hashed, "digest").dropDuplicates(["digest"])
    return append_to_table(
        deduplicated.select(
            lower(F.hex("digest")).alias("payload_digest"),
            "sequence_no",
            *REVIEW_FIELDS,
        ),
        path,
    )


def with_intake_status(records: DataFrame, *fields: str) -> DataFrame:
    """Decode the date and any additional ``fields`` from ``records``, and add ``review_time`` and ``status``.

    The status is ``malformed``, ``undated``, ``early`` (event time after arrival time), ``late`` or ``on_time``.
    """
    status = (
        when(col("malformed"), "malformed")
        .when(col("review_time").isNull(), "undated")
        .when(_delay_micros() < 0, "early")
        .when(_delay_micros() > LATE_AFTER_MINUTES * MICROS_PER_MINUTE, "late")
        .otherwise("on_time")
    )
    return with_review_time(decode_records(records, ["date", *fields])).withColumn(
        "status", status
    )


def intake_audit(records: DataFrame, path: str) -> StreamJob:
    """Count each batch's records by `with_intake_status` and write malformed records to ``<path>/quarantine``."""
    audit = BatchLog(records.sparkSession, f"{path}/table", AUDIT_SCHEMA)
    quarantine = BatchLog(records.sparkSession, f"{path}/quarantine", RECORDING_SCHEMA)
    is_malformed = col("status") == "malformed"

    def audit_batch(batch: DataFrame, batch_no: int) -> None:
        counts = batch.groupBy("status").agg(
            count("*").alias("records"),
            F.sum("payload_bytes").alias("payload_bytes"),
            floor_div(F.max(_delay_micros()), MICROS_PER_SECOND).alias(
                "max_delay_seconds"
            ),
        )
        malformed = batch.filter(is_malformed).select(records.columns).drop("batch_no")
        run_concurrently(
            batch.sparkSession,
            partial(audit.write, counts, batch_no),
            partial(quarantine.write, malformed, batch_no),
        )

    # Keep payloads only for quarantined records, so the rest are not cached with the batch.
    classified = (
        with_intake_status(records)
        .select(
            *records.columns,
            "review_time",
            "status",
            octet_length("data").alias("payload_bytes"),
        )
        .withColumn("data", when(is_malformed, col("data")))
    )
    return StreamJob(
        [for_each_numbered_batch(classified, f"{path}/checkpoint", audit_batch)],
        audit.read,
    )


def _delay_micros() -> Column:
    return unix_micros("arrived_at") - unix_micros("review_time")
