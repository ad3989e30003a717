"""Write pages to deduplicated WARC archives and read them back.

Each archive directory contains a Parquet ``manifest`` table listing its archives. Every task attempt writes
uniquely named files, and Spark commits the manifest rows of only one attempt, so orphaned files from a lost
executor are never read. Executors access the directory through PyArrow: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    timestamp_add,
    translate,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.files import HadoopPath
from starsift.llm.arrays import slices_by_bytes
from starsift.llm.balanced import join_lookup
from starsift.llm.warc_records import (
    PageFetch,
    compressed_record,
    iter_gzip_members,
    parse_record,
)
from starsift.llm.workers import BATCH_BYTES
from starsift.workspace import materialized, ship_library

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 2**28

CAPTURE_SCHEMA = """
    page_id long, url string, date string, record_type string, payload_bytes long, payload_digest string,
    refers_to long, archive string, offset long, length long"""

_MANIFEST_SCHEMA = "archive string, n_records long, n_bytes long"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a directory with no existing manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID gets a response
    record and its duplicates get revisit records. Archives roll over once they reach ``archive_bytes``.
    ``fetched_at`` optionally names a timestamp column; missing timestamps default to the Unix epoch.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Null IDs sort last.
    Rows tied for the smallest ID are all responses. Other columns are ignored; empty input produces no archives.
    """
    spark = pages.sparkSession
    ship_library(spark)
    output_path = HadoopPath(spark, output_dir)
    output_path.make_folder()
    uri = output_path.uri()

    payload = coalesce("html", lit("")).cast("binary")
    fetches = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        _warc_date(fetched_at).alias("date"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    original_fetch = F.min(struct(isnull("page_id"), *PageFetch._fields))
    original_cols = [
        original_fetch[name].alias(f"first_{name}") for name in PageFetch._fields
    ]
    payload_stats = fetches.groupBy("digest").agg(
        count("*").alias("copies"), *original_cols
    )

    with materialized(
        payload_stats.where("copies > 1"), "repeated-payloads"
    ) as duplicate_payloads:
        is_duplicate = col("copies").isNotNull() & ~col("page_id").eqNullSafe(
            col("first_page_id")
        )
        is_revisit = (is_duplicate & (F.length("payload") >= min_revisit_bytes)).alias(
            "revisits"
        )
        records = join_lookup(
            fetches,
            duplicate_payloads,
            "digest",
            "copies",
            "page_id",
            "left",
            sparse=True,
        ).select(
            "payload",
            "digest",
            is_revisit,
            *PageFetch._fields,
            *(f"first_{name}" for name in PageFetch._fields),
        )
        manifest = records.mapInArrow(
            lambda batches: _write(_iter_records(batches), uri, archive_bytes),
            _MANIFEST_SCHEMA,
        )
        manifest.write.parquet(f"{output_dir}/manifest")


def read_archives(
    spark: SparkSession, input_dir: str, payloads: bool = False
) -> DataFrame:
    """Read the archives into one `CAPTURE_SCHEMA` row per record.

    If ``payloads`` is true, include a ``payload`` column, which is null for revisit records.
    ``offset`` and ``length`` locate the record's gzip member in its ``archive``. A corrupt archive raises an error.
    """
    ship_library(spark)
    uri = HadoopPath(spark, input_dir).uri()
    spark_schema = StructType.fromDDL(
        CAPTURE_SCHEMA + (", payload binary" if payloads else "")
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _file_system(uri)
        rows, buffered_bytes = [], 0
        for name in (
            name for batch in batches for name in batch["archive"].to_pylist()
        ):
            with fs.open_input_stream(
                f"{root}/{name}", compression=None, buffer_size=BATCH_BYTES
            ) as stream:
                for offset, length, record in iter_gzip_members(stream):
                    rows.append(
                        parse_record(record)
                        | {"archive": name, "offset": offset, "length": length}
                    )
                    buffered_bytes += len(record)
                    if buffered_bytes >= 4 * BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    return (
        manifest.select("archive")
        .repartitionByRange(max(manifest.count(), 1), "archive")
        .mapInArrow(read_partition, spark_schema)
    )


def _warc_date(timestamp_col: str | None) -> Column:
    """Format a timestamp column as a UTC ``WARC-Date``, regardless of the session time zone."""
    epoch_seconds = (
        zeroifnull(unix_seconds(col(timestamp_col).cast("timestamp")))
        if timestamp_col
        else lit(0)
    )
    utc_timestamp = timestamp_add(
        "SECOND", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z"))


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for row_slice in slices_by_bytes(batch["payload"], BATCH_BYTES):
            for payload, digest, is_revisit, *fetch_fields in zip(
                *(column.to_pylist() for column in batch[row_slice].columns)
            ):
                yield compressed_record(
                    PageFetch(*fetch_fields[:3]),
                    payload,
                    digest,
                    PageFetch(*fetch_fields[3:]) if is_revisit else None,
                )


def _write(
    records: Iterator[bytes], uri: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, root = _file_system(uri)
    for first_record in records:
        name = f"{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        n_bytes = 0
        with fs.open_output_stream(
            f"{root}/{name}", compression=None, buffer_size=BATCH_BYTES
        ) as stream:
            for record in chain([first_record], records):
                n_records += 1
                n_bytes += stream.write(record)
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )
