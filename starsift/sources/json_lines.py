"""Read and write review dumps: JSON Lines files that may contain blank or malformed lines."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from starsift.operators.parsing import parse_lines
from starsift.operators.ranking import with_row_number_from_blocks
from starsift.schemas import REVIEW_FIELDS
from starsift.session import overridden
from starsift.workspace import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of a file or directory into ``value``, using LF as the only line separator."""
    return spark.read.text(path, lineSep="\n")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return `read_lines` with a 1-based ``line_no`` that runs across all files in path order.

    The first scan counts the lines in each input split, and the second materializes the numbered lines to
    a scratch table. Jobs can then reread them, or filter by ``line_no`` range, without recounting.
    """
    lines = read_lines(spark, path).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("counter"),
        "value",
    )
    # Both scans must use the same input splits, even if executors are added or removed between them.
    with overridden(
        spark,
        {"spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism},
    ):
        return materialize(
            with_row_number_from_blocks(
                lines, ["file_path", "file_block_start"], "counter", "line_no"
            ),
            "lines",
        )


def read_reviews(
    spark: SparkSession, path: str, fields: Collection[str] = REVIEW_FIELDS
) -> DataFrame:
    """Read the reviews in a dump. Blank lines are skipped, and malformed lines yield all-null reviews."""
    return parse_lines(read_lines(spark, path), fields)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``value`` column as text files, overwriting the directory at ``path``."""
    lines.select("value").write.mode("overwrite").text(path, lineSep="\n")
