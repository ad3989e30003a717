"""Distribute code, tokenizer files and text batches to the executors' Python workers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.types import StructType

from starsift.files import HadoopPath
from starsift.llm.arrays import slices_by_bytes
from starsift.llm.tables import columns_of
from starsift.workspace import ship_library

Columns = Mapping[str, np.ndarray | pa.Array]

BATCH_BYTES = 2**20

# Spark's 64 MB default is too large: every task holds several copies of a batch, off-heap and in Python.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 8_000_000


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and lower the Arrow batch size unless the session already sets it."""
    ship_library(spark)
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from local disk or, if ``path`` has a URI scheme, from any Hadoop-compatible file system."""
    return (
        HadoopPath(spark, path).read_bytes()
        if urlsplit(path).scheme
        else Path(path).read_bytes()
    )


def text_or_empty(text: Column | str) -> Column:
    """Replace null ``text`` with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def with_fields(df: DataFrame, struct: Column, field_names: Sequence[str]) -> DataFrame:
    """Evaluate an expensive ``struct`` once and append its fields, replacing columns with the same names."""
    return df.select(
        *columns_of(df.drop(*field_names)), inline(array(struct)).alias(*field_names)
    )


def with_text_columns(
    df: DataFrame,
    text_col: str,
    schema: str,
    compute: Callable[[pa.Array], Columns],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the columns in ``schema`` by applying ``compute`` to batches of ``text_col``.

    Only that column is sent to Python, with nulls replaced by empty strings. Batches are sized by bytes
    rather than row count, which bounds worker memory regardless of text length.
    """
    prepare_workers(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    field_names = return_type.names

    @arrow_udf(return_type)
    def compute_text_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices_by_bytes(texts, batch_bytes):
                columns = compute(texts[row_slice])
                yield pa.StructArray.from_arrays(
                    [columns[name] for name in field_names], field_names
                )

    return with_fields(df, compute_text_columns(text_or_empty(text_col)), field_names)
