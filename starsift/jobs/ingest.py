"""Ingest a dump into a typed table, with audit metrics covering every input line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, octet_length, when

from starsift.operators.parsing import classify_lines, split_malformed
from starsift.schemas import REVIEW_FIELDS
from starsift.workspace import constant_table, run_concurrently

STATUSES = ("valid", "malformed", "blank")


def ingest_dump(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Overwrite the review table with the well-formed ``lines`` and the quarantine with the malformed ones.

    Returns one row per status with its ``line_count``, ``byte_count`` and ``first_line_no``. These metrics
    are collected in the same pass that writes the table, so they describe exactly what was written.
    """
    spark = lines.sparkSession
    status = col("status")

    def build_metrics(name: str) -> list[Column]:
        return [
            count_if(status == name).alias(f"{name}_line_count"),
            coalesce(F.sum(when(status == name, octet_length("value"))), lit(0)).alias(
                f"{name}_byte_count"
            ),
            F.min(when(status == name, col("line_no"))).alias(f"{name}_first_line_no"),
        ]

    audit = Observation()
    observed = classify_lines(lines).observe(
        audit, *(metric for name in STATUSES for metric in build_metrics(name))
    )
    _, malformed = split_malformed(lines)
    run_concurrently(
        spark,
        lambda: observed.filter(status == "valid")
        .select(*REVIEW_FIELDS)
        .write.mode("overwrite")
        .parquet(table_path),
        lambda: malformed.write.mode("overwrite").parquet(quarantine_path),
    )
    metrics = audit.get
    rows = [
        (
            name,
            metrics[f"{name}_line_count"],
            metrics[f"{name}_byte_count"],
            metrics[f"{name}_first_line_no"],
        )
        for name in STATUSES
    ]
    return constant_table(
        spark,
        "status string, line_count bigint, byte_count bigint, first_line_no bigint",
        *rows,
    )
