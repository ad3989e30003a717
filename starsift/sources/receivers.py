"""Deliver keyed records to a streaming service from Spark tasks, with retries."""

from __future__ import annotations

import hashlib
import logging
import sys
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from starsift.files import HadoopPath

# This module runs on the executors. Pickle it by value so that they do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTCOME_SCHEMA = (
    "line_no bigint, status string, partition_key string, payload_bytes bigint, "
    "attempts int, delivered boolean, wait_seconds int, value string"
)

ARRIVAL_SCHEMA = "line_no bigint, partition_key string, data binary, position bigint"

_SENT_COLUMNS = ("line_no", "partition_key", "data", "position")

SendFunction = Callable[[pa.RecordBatch], Iterable[bool]]


class Receiver(Protocol):
    """A streaming service client. It is pickled to the executors, and each task connects once."""

    def connect(self) -> AbstractContextManager[SendFunction]:
        """Yield a function that sends a group of records and returns whether each one was accepted.

        A group has the columns ``line_no``, ``partition_key`` and ``data``, plus ``position`` for
        ordered publishing. If the function raises, the whole group is treated as rejected.
        """


@dataclass(frozen=True)
class DeliveryPolicy:
    """Batching, retry and exponential backoff settings for record delivery."""

    group_records: int = 500
    group_bytes: int = 5 * 1024 * 1024
    max_attempts: int = 5
    max_wait_seconds: int = 30
    sleep: Callable[[float], None] = time.sleep

    def wait_after(self, attempt: int) -> int:
        return min(2**attempt, self.max_wait_seconds)

    def groups(self, records: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield consecutive slices of ``records`` within the count and byte limits, with at least one record each."""
        end_offsets = np.cumsum(records.column("payload_bytes").to_numpy())
        start = 0
        while start < len(end_offsets):
            max_rows = (
                np.searchsorted(
                    end_offsets,
                    (end_offsets[start - 1] if start else 0) + self.group_bytes,
                    side="right",
                )
                - start
            )
            size = int(np.clip(max_rows, 1, self.group_records))
            yield records.slice(start, size)
            start += size


def deliver(
    records: DataFrame, receiver: Receiver, policy: DeliveryPolicy
) -> DataFrame:
    """Send the valid rows from `operators.records.to_records` and return the outcome of every line.

    ``status`` is ``sent``, ``undelivered`` or the line's ``defect``; ``value`` holds the text of unsent
    lines. Each task sends its own partition, so records are not shuffled by key and per-key ordering
    is not guaranteed. Sending is a side effect of evaluating the result, so write it exactly once.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with receiver.connect() as send:
            for batch in batches:
                invalid = batch.filter(batch.column("defect").is_valid())
                zeros = np.zeros(invalid.num_rows, np.int32)
                yield _build_outcome_batch(
                    invalid,
                    attempts=zeros,
                    delivered=zeros.astype(bool),
                    wait_seconds=zeros,
                )
                for group in policy.groups(
                    batch.filter(batch.column("defect").is_null())
                ):
                    yield _build_outcome_batch(
                        group, **deliver_with_retries(group, send, policy)
                    )

    schema = (
        f"{records.schema.toDDL()}, attempts int, delivered boolean, wait_seconds int"
    )
    return records.mapInArrow(send_partition, schema).select(
        "line_no",
        coalesce(
            "defect", when(col("delivered"), "sent").otherwise("undelivered")
        ).alias("status"),
        "partition_key",
        "payload_bytes",
        "attempts",
        "delivered",
        "wait_seconds",
        col("data").cast("string").alias("value"),
    )


def _build_outcome_batch(
    records: pa.RecordBatch, **results: np.ndarray
) -> pa.RecordBatch:
    """Append the ``results`` columns to ``records`` and set delivered payloads to null."""
    unsent_payloads = records.column("data").take(
        pa.array(np.arange(records.num_rows), mask=results["delivered"])
    )
    return pa.record_batch(
        {
            **dict(zip(records.column_names, records.columns)),
            "data": unsent_payloads,
            **results,
        }
    )


def deliver_with_retries(
    group: pa.RecordBatch, send: SendFunction, policy: DeliveryPolicy
) -> dict[str, np.ndarray]:
    """Send ``group``, retrying only rejected records until all are accepted or ``max_attempts`` is reached.

    Returns each record's ``attempts``, ``delivered`` and ``wait_seconds``.
    """
    attempts, wait_seconds = np.zeros((2, group.num_rows), np.int32)
    pending = np.ones(group.num_rows, bool)
    records = group.select(
        [name for name in _SENT_COLUMNS if name in group.column_names]
    )
    for attempt in range(1, policy.max_attempts + 1):
        attempts[pending] = attempt
        pending[pending.copy()] = ~_send_and_get_acks(records.filter(pending), send)
        if not pending.any():
            break
        wait_seconds[pending] += policy.wait_after(attempt)
        policy.sleep(policy.wait_after(attempt))
    return {"attempts": attempts, "delivered": ~pending, "wait_seconds": wait_seconds}


def _send_and_get_acks(records: pa.RecordBatch, send: SendFunction) -> np.ndarray:
    try:
        acks = np.fromiter(send(records), bool)
    except Exception:
        logging.getLogger(__name__).warning(
            "a group of %d records failed", records.num_rows, exc_info=True
        )
        return np.zeros(records.num_rows, bool)
    if len(acks) != records.num_rows:
        raise ValueError(
            f"the receiver gave {len(acks)} answers for {records.num_rows} records"
        )
    return acks


@dataclass(frozen=True)
class FolderReceiver:
    """Writes every record to a shared directory that the streaming jobs can use as their source.

    Each task's records become visible atomically, in a Parquet file named by its content hash, so a
    retried task overwrites its own file. A record's ``sequence_no`` is its line number.
    """

    uri: str

    @contextmanager
    def connect(self) -> Iterator[SendFunction]:
        fs, folder = FileSystem.from_uri(self.uri)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        content_hash = hashlib.sha256()
        schema = pa.schema(
            {
                "sequence_no": pa.int64(),
                "arrived_at": pa.timestamp("us", "UTC"),
                "partition_key": pa.string(),
                "data": pa.binary(),
            }
        )
        with pq.ParquetWriter(
            temp_path, schema, filesystem=fs, write_statistics=["sequence_no"]
        ) as writer:

            def send(group: pa.RecordBatch) -> list[bool]:
                line_nos, keys, payloads = group.columns
                arrived_at = pa.repeat(datetime.now(timezone.utc), group.num_rows)
                writer.write_batch(
                    pa.record_batch(
                        [line_nos, arrived_at, keys, payloads], schema=schema
                    )
                )
                content_hash.update(line_nos.to_numpy().tobytes())
                content_hash.update(b"".join(payloads.to_pylist()))
                return [True] * group.num_rows

            yield send
        fs.move(temp_path, f"{folder}/records-{content_hash.hexdigest()}.parquet")


def create_folder_receiver(spark: SparkSession, path: str) -> FolderReceiver:
    """Return a receiver for ``path``, as resolved by Spark, creating the directory if needed."""
    folder = HadoopPath(spark, path)
    folder.make_folder()
    return FolderReceiver(folder.uri())


@dataclass(frozen=True)
class ArrivalLog:
    """Writes each group to its own Parquet file, which is visible before the group is acknowledged."""

    uri: str

    @contextmanager
    def connect(self) -> Iterator[SendFunction]:
        fs, folder = FileSystem.from_uri(self.uri)

        def send(group: pa.RecordBatch) -> list[bool]:
            name = f"group-{uuid.uuid4().hex}.parquet"
            pq.write_table(
                pa.table(group),
                f"{folder}/.{name}",
                filesystem=fs,
                write_statistics=False,
            )
            fs.move(f"{folder}/.{name}", f"{folder}/{name}")
            return [True] * group.num_rows

        yield send


def create_arrival_log(spark: SparkSession, path: str) -> ArrivalLog:
    """Return a receiver whose output at ``path`` can be read as a table with `ARRIVAL_SCHEMA`."""
    return ArrivalLog(create_folder_receiver(spark, path).uri)
