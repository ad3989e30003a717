"""Top-k selection and row numbering that never move a whole table or large group into one partition."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from starsift.workspace import materialize, materialized

SortOrder = Sequence[Column | str]

MAX_BROADCAST_BLOCKS = 1_000_000


def top_k(df: DataFrame, k: int, order_by: SortOrder) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order_by)).alias("position"), "*")
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], k: int, order_by: SortOrder
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``position``.

    Spark pushes a ``row_number`` limit below the shuffle, so each task emits at most ``k`` rows
    even for a skewed group. That optimization only applies to small limits; for larger ones,
    each group is first limited per input partition, at the cost of an extra shuffle.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        local_rank = row_number().over(
            Window.partitionBy(*group_cols, "_task").orderBy(*order_by)
        )
        locally_ranked = df.withColumn("_task", spark_partition_id()).withColumn(
            "_place", local_rank
        )
        df = locally_ranked.filter(col("_place") <= k).select(df.columns)
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [column for column in df.columns if column not in group_cols]
    return df.select(*group_cols, position.alias("position"), *other_cols).filter(
        col("position") <= k
    )


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number using a distributed sort. Ties get consecutive numbers."""
    # The materialized row id lets many tied rows span several range partitions, and is stable across task retries.
    with materialized(
        df.withColumn("_id", monotonically_increasing_id()), "unsorted"
    ) as with_id:
        return with_row_number_no_ties(with_id, [*order_by, "_id"], output_col).drop(
            "_id"
        )


def with_row_number_no_ties(
    df: DataFrame, order_by: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Like `with_row_number`, but requires ``order_by`` to be a unique sort key."""
    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    return with_row_number_from_blocks(
        materialize(sorted_df, "sorted"), ["_range"], "_row", output_col
    )


def with_row_number_from_blocks(
    df: DataFrame, block_cols: Sequence[str], counter_col: str, output_col: str
) -> DataFrame:
    """Replace ``block_cols`` and ``counter_col`` with a global 1-based row number.

    ``counter_col`` must be consecutive within each block. A block is one task's partition of the
    data, so collecting the block sizes to the driver fetches only one row per task.
    """
    block_sizes = (
        df.groupBy(*block_cols)
        .agg(count("*").alias("size"), F.max(counter_col).alias("last"))
        .toArrow()
    )
    block_sizes = block_sizes.sort_by([(column, "ascending") for column in block_cols])
    offsets = pc.subtract(pc.cumulative_sum(block_sizes["size"]), block_sizes["last"])
    offsets_df = df.sparkSession.createDataFrame(
        block_sizes.select(block_cols).append_column("_shift", offsets)
    )
    if block_sizes.num_rows <= MAX_BROADCAST_BLOCKS:
        offsets_df = broadcast(offsets_df)
    other_cols = [
        column for column in df.columns if column not in (*block_cols, counter_col)
    ]
    return df.join(offsets_df, list(block_cols)).select(
        (col(counter_col) + col("_shift")).alias(output_col), *other_cols
    )
