"""Streaming sources of records with ``sequence_no``, ``arrived_at``, ``partition_key`` and JSON bytes in ``data``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starsift.schemas import RECORD_SCHEMA

BYTES_PER_CORE_AND_BATCH = 128 * 1024 * 1024


def read_records(
    spark: SparkSession, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream records from a directory of Parquet files, oldest file first.

    A backlog is processed in micro-batches of ``max_batch_bytes``, which defaults to one input split per core.
    """
    limit = (
        max_batch_bytes
        or BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    )
    return (
        spark.readStream.schema(RECORD_SCHEMA)
        .option("maxBytesPerTrigger", limit)
        .parquet(path)
    )


def read_connector(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream records from any installed streaming connector.

    ``options`` should start the source at the earliest retained record. ``column_mapping`` maps source columns
    to the record schema, e.g. ``{"value": "data", "timestamp": "arrived_at"}``. Most jobs need only ``data``.
    """
    return (
        spark.readStream.format(source_format)
        .options(**options)
        .load()
        .withColumnsRenamed(dict(column_mapping or {}))
    )
