"""Schemas and helpers for the tables in a corpus directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGE_SCHEMA = "page_id long, url string, html string"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def columns_of(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve correctly."""
    return [col(f"`{name.replace('`', '``')}`") for name in df.columns]
