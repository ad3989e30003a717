"""CSV exports of the result store, used as input for the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    when,
)

from starsift.functions.expressions import evaluate_once
from starsift.functions.numbers import to_number
from starsift.functions.text import is_blank
from starsift.sources.csv_files import CSV_DIALECT

EXPORT_HEADER = '"analysis_type","key","value"'

# Matches a comma followed by a quoted or unquoted field. The capture group excludes the closing quote.
_FIELD_PATTERN = ',("(?:[^"]++|"")*+|[^,]*)'


def read_exports(
    spark: SparkSession, path: str, file_name: Column | None = None
) -> DataFrame:
    """Read all export files under ``path``, returning both ``value_text`` and the parsed numeric ``value``.

    Parsing is lenient. Headers may misname columns, so fields are read by position. An unterminated quote
    ends at the end of the line, missing and empty fields become null, and one leading apostrophe is
    stripped from keys. CRLF line endings are supported. ``file_name`` is an optional expression over
    ``_metadata`` that overrides the file name reported for each row.
    """
    # Use the CSV reader only to skip headers: it would parse a truncated empty field as a quote character.
    lines = spark.read.csv(
        path,
        "line string",
        header=True,
        sep="\x1e\x1f\x1e",
        quote="",
        lineSep="\n",
        recursiveFileLookup=True,
    )
    line = regexp_replace("line", r"\r\z", "")
    split_lines = lines.filter(~is_blank(col("line"))).select(
        (col("_metadata.file_name") if file_name is None else file_name).alias(
            "file_name"
        ),
        evaluate_once(
            regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)
        ).alias("fields"),
    )

    def parse_field(position: int) -> Column:
        raw = get("fields", position)
        unquoted = replace(substr(raw, lit(2)), lit('""'), lit('"'))
        return nullif(when(raw.startswith('"'), unquoted).otherwise(raw), lit(""))

    return split_lines.select(
        "file_name",
        parse_field(0).alias("analysis_type"),
        regexp_replace(parse_field(1), "^'", "").alias("key"),
        parse_field(2).alias("value_text"),
    ).withColumn("value", evaluate_once(to_number(col("value_text"))))


def write_exports(items: DataFrame, path: str) -> None:
    """Write fully quoted CSV with headers, overwriting the ``analysis=<type>`` partitions present in ``items``."""
    (
        items.select(*_export_columns(), col("analysis_type").alias("analysis"))
        .write.mode("overwrite")
        .options(**CSV_DIALECT, partitionOverwriteMode="dynamic")
        .partitionBy("analysis")
        .csv(path, header=True, quoteAll=True)
    )


def with_export_line(items: DataFrame) -> DataFrame:
    """Add ``csv_line``, the line that `write_exports` writes for each item."""
    quote = lit('"')
    quoted = (
        concat(quote, replace(field, quote, lit('""')), quote)
        for field in _export_columns()
    )
    return items.withColumn("csv_line", concat_ws(",", *quoted))


def _export_columns() -> list[Column]:
    return [
        col("analysis_type"),
        # Escape a leading hyphen so that spreadsheets do not interpret the key as a formula.
        regexp_replace("key", "^-", "'-").alias("key"),
        coalesce("value", lit("")).alias("value"),
    ]
