"""Resample an existing review dump to target sizes for capacity tests."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence

from starsift.operators.sampling import LineSampler, format_dump_line
from starsift.operators.skew import ROWS_PER_SALT

logger = logging.getLogger(__name__)

# The dump sizes of a standard capacity test.
SIZES_MB = (512, 1024, 2048, 3072, 5120)

Budgets = Mapping[str, int]


@dataclass(frozen=True)
class ResampleRun:
    """Result of a resampling run: all draws, and the ``records`` and ``bytes`` written per sample."""

    draws: DataFrame
    written: dict[str, dict[str, int]]


def resample_dump(
    lines: DataFrame,
    output_path: str,
    budgets: Budgets | Callable[[int], Budgets],
    seed: int = 0,
) -> ResampleRun:
    """Write or overwrite one JSON Lines partition, ``sample=<name>``, per named byte budget.

    ``budgets`` may be a function of the input size in bytes. The line that crosses a budget is
    included, so each dump is at least the requested size. Empty input is rejected.
    """
    sampler = LineSampler(lines)
    draws = sampler.draw(
        budgets(sampler.total_bytes) if callable(budgets) else budgets, seed
    )
    sample_sizes = (
        draws.groupBy("sample").agg(count("*"), F.sum("line_bytes")).collect()
    )
    write_stats = {
        sample: {"records": n_records, "bytes": n_bytes}
        for sample, n_records, n_bytes in sample_sizes
    }
    # Salt the join so that each line's draws are spread across tasks when a small dump is upsampled.
    n_salts = math.ceil(
        sum(n_records for _, n_records, _ in sample_sizes)
        / sampler.count
        / ROWS_PER_SALT
    )
    exploded_salts = explode(sequence(lit(0), lit(n_salts - 1))).alias("salt")
    (
        draws.withColumn("salt", col("draw_no") % n_salts)
        .join(
            lines.select("line_no", format_dump_line().alias("value"), exploded_salts),
            ["line_no", "salt"],
        )
        .sortWithinPartitions("sample", "draw_no")
        .select("sample", "value")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sample")
        .text(output_path, lineSep="\n")
    )
    logger.info("resampled into %s: %s", output_path, write_stats)
    return ResampleRun(draws, write_stats)
