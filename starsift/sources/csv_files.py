"""Read and write job outputs in a lossless CSV dialect that is compatible with other tools.

Spark's defaults would trim IDs, escape quotes with a backslash and read an empty ID as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

# Escape quotes by doubling them, preserve whitespace and use UTC for timestamps.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}


def write_csv(rows: DataFrame, path: str, header: bool = False) -> None:
    """Overwrite ``path`` with ``rows`` as CSV, writing null as an empty field and an empty string as ``""``."""
    rows.write.mode("overwrite").options(**CSV_DIALECT).csv(path, header=header)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = False
) -> DataFrame:
    """Recursively read the files written by `write_csv` under ``path``."""
    # A sentinel nullValue lets the reader distinguish an empty field (null) from a quoted empty string.
    return spark.read.options(**CSV_DIALECT).csv(
        path,
        schema,
        header=header,
        multiLine=True,
        lineSep="\n",
        nullValue="\0null",
        recursiveFileLookup=True,
    )


def write_batch_csv(
    rows: DataFrame, root: str, analysis_type: str, batch_no: int
) -> None:
    """Write one micro-batch's result to ``<analysis_type>/batch_<batch_no>``, overwriting it on replay."""
    write_csv(rows, f"{root}/{analysis_type}/batch_{batch_no}")


def read_batch_csv(
    spark: SparkSession, root: str, analysis_type: str, schema: StructType | str
) -> DataFrame:
    """Read the results of all micro-batches, deriving ``batch_no`` from the file path."""
    batch_no = regexp_extract("_metadata.file_path", r"/batch_(-?\d+)/[^/]*$", 1).cast(
        "int"
    )
    return read_csv(spark, f"{root}/{analysis_type}", schema).select(
        batch_no.alias("batch_no"), "*"
    )
