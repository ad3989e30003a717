"""Shared utilities for streaming jobs: query lifecycle management and idempotent sinks."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starsift.files import HadoopPath
from starsift.session import (
    SHUFFLE_PARTITIONS,
    STREAM_SETTINGS,
    get_static_shuffle_partitions,
    overridden,
)
from starsift.sources.keyed_table import KeyedTable, AdditiveTable
from starsift.workspace import cached, constant_table

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Sink:
    """A configured streaming query that is ready to start."""

    spark: SparkSession
    writer: DataStreamWriter

    def start(self, **trigger: str | bool) -> StreamingQuery:
        defaults = {
            name: value
            for name, value in STREAM_SETTINGS.items()
            if self.spark.conf.get(name, None) is None
        }
        # A query copies the session config at startup, so a temporary override is enough.
        with overridden(
            self.spark,
            {**defaults, SHUFFLE_PARTITIONS: get_static_shuffle_partitions(self.spark)},
        ):
            return self.writer.trigger(
                **(trigger or {"processingTime": "0 seconds"})
            ).start()


@dataclass(frozen=True)
class StreamJob:
    """A job's streaming queries and a function that reads their current result.

    A restarted job resumes from its checkpoint.
    """

    sinks: Sequence[Sink]
    read: Callable[[], DataFrame]

    @contextmanager
    def running(self, **trigger: str | bool) -> Iterator[list[StreamingQuery]]:
        """Run the queries for the duration of the block. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        with ExitStack() as stack:
            queries = []
            for sink in self.sinks:
                queries.append(sink.start(**trigger))
                stack.callback(queries[-1].stop)
            yield queries

    def run(self, **trigger: str | bool) -> None:
        """Run the queries until all of them terminate or one fails."""
        with self.running(**trigger) as queries:
            while queries:
                queries = [
                    query for query in queries if not query.awaitTermination(timeout=1)
                ]

    def catch_up(self) -> DataFrame:
        """Process all currently available records, stop, and return the result."""
        self.run(availableNow=True)
        return self.read()

    def presented(self, transform: Callable[[DataFrame], DataFrame]) -> StreamJob:
        """Return a copy of this job that applies ``transform`` to its result on read."""
        return replace(self, read=lambda: transform(self.read()))


def append_to_table(df: DataFrame, path: str) -> StreamJob:
    """Append ``df`` to the Parquet table ``<path>/table`` with exactly-once semantics."""
    spark = df.sparkSession
    table_path = f"{path}/table"
    writer = df.writeStream.format("parquet").options(
        path=table_path, checkpointLocation=f"{path}/checkpoint"
    )
    return StreamJob(
        [Sink(spark, writer)], lambda: spark.read.schema(df.schema).parquet(table_path)
    )


def upsert_to_table(
    totals: DataFrame,
    keys: Sequence[str],
    path: str,
    select: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamJob:
    """After each micro-batch, upsert the changed rows of a streaming aggregation into ``<path>/table``.

    Totals are kept in Spark's state store, so the cost of a batch scales with its updates rather than
    the full history. A replayed batch rewrites the same rows. ``select`` optionally filters the updates.
    """
    table = KeyedTable(totals.sparkSession, f"{path}/table", totals.schema, keys)

    def upsert_batch(updates: DataFrame, _: int) -> None:
        table.upsert(select(updates) if select else updates)

    return StreamJob(
        [for_each_batch(totals, f"{path}/checkpoint", upsert_batch)], table.read
    )


def accumulate_to_table(
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    schema: str,
    keys: Sequence[str],
    path: str,
) -> StreamJob:
    """Aggregate each micro-batch and add the result to ``<path>/table`` exactly once, without reading the table.

    Unlike a streaming aggregation, ``aggregate`` may use any batch operator.
    """
    table = AdditiveTable(df.sparkSession, f"{path}/table", schema, keys)

    def accumulate_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_load(load_id := f"batch {batch_id}"):
            # A replayed batch must still be evaluated so that upstream stateful operators commit their state.
            batch.write.format("noop").mode("append").save()
        else:
            table.upsert(aggregate(batch), load_id)

    return StreamJob(
        [for_each_batch(df, f"{path}/checkpoint", accumulate_batch)], table.read
    )


def for_each_batch(df: DataFrame, checkpoint_path: str, handler: BatchHandler) -> Sink:
    """Call ``handler`` with each micro-batch's new or updated rows and its ID. A restart may replay a batch."""
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    return Sink(df.sparkSession, writer.foreachBatch(handler))


def for_each_numbered_batch(
    df: DataFrame, checkpoint_path: str, handler: BatchHandler
) -> Sink:
    """Call ``handler`` with each non-empty micro-batch (cached) and its batch number.

    The number is the recorded ``batch_no`` when replaying a recording, otherwise the micro-batch ID. Outputs
    are keyed by this number, so an error is raised unless recorded batches map one-to-one to micro-batches.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with cached(batch):
            batch_no_col = (
                col("batch_no") if "batch_no" in batch.columns else lit(batch_id)
            )
            row_count, min_batch_no, batch_no = batch.agg(
                count("*"), F.min(batch_no_col), F.max(batch_no_col)
            ).first()
            if min_batch_no != batch_no:
                raise ValueError(
                    f"micro-batch {batch_id} mixes the recorded batches {min_batch_no} to {batch_no}"
                )
            if row_count:
                if recorded_batch_columns(batch):
                    _claim_batch_number(
                        HadoopPath(
                            df.sparkSession, f"{checkpoint_path}/recorded/{batch_no}"
                        ),
                        batch_no,
                        batch_id,
                    )
                handler(batch, batch_no)
                logger.info(
                    "batch %d: %d rows in %.2f s",
                    batch_no,
                    row_count,
                    time.monotonic() - start_time,
                )

    return for_each_batch(df, checkpoint_path, process_batch)


def _claim_batch_number(marker: HadoopPath, batch_no: int, batch_id: int) -> None:
    if not (existing_id := marker.read_text()):
        marker.write_text(str(batch_id))
    elif int(existing_id) != batch_id:
        raise ValueError(
            f"the recorded batch {batch_no} is split over the micro-batches {existing_id} and {batch_id}"
        )


def recorded_batch_columns(df: DataFrame) -> list[str]:
    """Return ``["batch_no"]`` if present, else ``[]``. Include it in projections feeding `for_each_numbered_batch`."""
    return [column for column in df.columns if column == "batch_no"]


class BatchLog:
    """A Parquet table with one directory per micro-batch, which is overwritten if the batch is replayed."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._folder = HadoopPath(spark, path)
        self._folder.make_folder()

    def write(self, df: DataFrame, batch_no: int) -> None:
        with_batch_no = df.select(lit(batch_no).alias("batch_no"), "*")
        with_batch_no.write.mode("overwrite").parquet(f"{self._path}/batch_{batch_no}")

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            self._path, recursiveFileLookup=True
        )

    def read_previous(self, batch_no: int) -> DataFrame:
        """Return the latest batch before ``batch_no``, or an empty DataFrame if there is none."""
        names = self._folder.names(f"batch_{batch_no - 1}") or self._folder.names(
            "batch_*"
        )
        batch_numbers = (int(name.removeprefix("batch_")) for name in names)
        previous_batch_no = max(
            (number for number in batch_numbers if number < batch_no), default=None
        )
        if previous_batch_no is None:
            return constant_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            f"{self._path}/batch_{previous_batch_no}"
        )
