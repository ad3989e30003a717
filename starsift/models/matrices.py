"""Distributed matrices for repeated multiplication by ``key, value`` vectors.

Sparse and overlap matrices stay partitioned and cached for the duration of a ``with`` block; only vectors are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from starsift.models.linear_systems import LinearOperator
from starsift.operators.skew import Salting
from starsift.session import (
    SHUFFLE_PARTITIONS,
    get_static_shuffle_partitions,
    overridden,
)
from starsift.workspace import cached, materialized

MEMBERS_PER_BLOCK = 4_000_000

# Counts over this many rows are exact in float32.
_ROWS_PER_PRODUCT = 4096


def sum_by_key(terms: DataFrame) -> DataFrame:
    return terms.groupBy("key").agg(F.sum("value").alias("value"))


@contextmanager
def sparse_matrix(
    df: DataFrame, source_col: str, target_col: str, weight: Column
) -> Iterator[LinearOperator]:
    """Yield an operator that multiplies each ``source_col`` key's value by ``weight`` and emits it under ``target_col``.

    Matrix entries are partitioned by source key, and skewed keys are salted.
    """
    entries = df.select(
        col(source_col).alias("key"),
        col(target_col).alias("target"),
        weight.alias("weight"),
    )
    salting = Salting(entries.groupBy("key").count(), "key", "count")
    salted_entries = salting.scatter(entries, by="target")
    product_cols = [
        col("target").alias("key"),
        (col("weight") * col("value")).alias("value"),
    ]
    with _partition_and_cache(salted_entries, *salting.join_keys) as cached_entries:
        yield lambda vector: cached_entries.join(
            salting.replicate(vector).hint("shuffle_hash"), salting.join_keys
        ).select(product_cols)


@contextmanager
def overlap_matrix(
    df: DataFrame, members: Column, weight: Column, among: DataFrame | None = None
) -> Iterator[LinearOperator]:
    """Yield a co-occurrence operator: entry (a, b) is the total ``weight`` of rows whose ``members`` contain both.

    If given, ``among`` restricts the matrix to the strings in its ``key`` column.

    Pairs are never materialized. Rows are packed into blocks, and each multiplication sends a block the
    vector values for its keys, sums them per row and aggregates the weighted row sums by key.

    Each block is one row: its distinct strings in ``keys``, plus raw NumPy buffers with each member's index
    into ``keys`` (``slots``) and each packed row's member count (``sizes``) and weight (``weights``).

    Even empty partitions add overhead to every multiplication, so while the matrix is in use the session's
    shuffle partitions are capped at the number of blocks or cores, whichever is greater.
    """
    spark = df.sparkSession

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if (
                sum(
                    len(buffered_batch.column("members").values)
                    for buffered_batch in buffer
                )
                >= MEMBERS_PER_BLOCK
            ):
                yield build_block(buffer)
                buffer = []
        if buffer:
            yield build_block(buffer)

    def build_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        member_lists, weights = (
            column.combine_chunks() for column in pa.Table.from_batches(batches).columns
        )
        encoded = member_lists.flatten().dictionary_encode()
        arrays = {
            "slots": encoded.indices,
            "sizes": member_lists.value_lengths(),
            "weights": weights,
        }
        keys = pa.ListArray.from_arrays(
            [0, len(encoded.dictionary)], encoded.dictionary
        )
        return pa.record_batch(
            {
                "keys": keys,
                **{
                    name: [array.to_numpy().tobytes()] for name, array in arrays.items()
                },
            }
        )

    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slots, sizes, weights, vector in zip(*batch.columns):
                slots = np.frombuffer(slots.as_buffer(), np.int32)
                sizes = np.frombuffer(sizes.as_buffer(), np.int32)
                vector_slots, keys, values = vector.values.flatten()
                dense_vector = np.bincount(vector_slots, values, slots.max() + 1)
                non_empty = sizes > 0
                slots = slots.astype(np.intp)
                sizes = sizes[non_empty]
                weights = np.frombuffer(weights.as_buffer())[non_empty]
                row_sums = (
                    np.add.reduceat(dense_vector.take(slots), np.cumsum(sizes) - sizes)
                    * weights
                )
                yield pa.record_batch(
                    {
                        "key": keys,
                        "value": np.bincount(slots, np.repeat(row_sums, sizes))[
                            vector_slots
                        ],
                    }
                )

    packed_df = (
        df.select(members.alias("members"), weight.cast("double").alias("weight"))
        .mapInArrow(
            pack_blocks,
            "keys array<string>, slots binary, sizes binary, weights binary",
        )
        .withColumn("block", monotonically_increasing_id())
    )
    block_vector = collect_list(
        struct("slot", "key", coalesce("value", lit(0.0)))
    ).alias("vector")

    def build_routing_table(packed_blocks: DataFrame) -> DataFrame:
        routing_table = packed_blocks.select(
            "block", posexplode("keys").alias("slot", "key")
        )
        return (
            routing_table
            if among is None
            else routing_table.join(among, "key", "left_semi")
        )

    def get_partition_count(packed_blocks: DataFrame) -> int:
        return min(
            get_static_shuffle_partitions(spark),
            max(packed_blocks.count(), spark.sparkContext.defaultParallelism),
        )

    with (
        materialized(packed_df, "blocks") as packed_blocks,
        overridden(spark, {SHUFFLE_PARTITIONS: get_partition_count(packed_blocks)}),
        _partition_and_cache(packed_blocks.drop("keys"), "block") as blocks,
        _partition_and_cache(
            build_routing_table(packed_blocks), "key"
        ) as routing_table,
    ):

        def multiply(vector: DataFrame) -> DataFrame:
            vectors_by_block = (
                routing_table.join(vector.hint("shuffle_hash"), "key", "left")
                .groupBy("block")
                .agg(block_vector)
            )
            operands = blocks.join(vectors_by_block.hint("shuffle_hash"), "block").drop(
                "block"
            )
            return operands.mapInArrow(multiply_blocks, "key string, value double")

        yield multiply


def cooccurrence_matrix(
    df: DataFrame, members: Column, keys: Sequence[str]
) -> np.ndarray:
    """Count the rows whose ``members`` contain each pair from a small set of ``keys``, pre-aggregating per partition."""
    n_keys = len(keys)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_array = pa.array(keys, pa.string())
        totals = np.zeros((n_keys, n_keys))
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_PRODUCT):
                member_lists = batch["members"][start : start + _ROWS_PER_PRODUCT]
                key_indices = (
                    pc.index_in(member_lists.flatten(), key_array)
                    .fill_null(n_keys)
                    .to_numpy()
                )
                indicators = np.zeros((len(member_lists), n_keys + 1), np.float32)
                indicators[
                    np.repeat(
                        np.arange(len(member_lists)), member_lists.value_lengths()
                    ),
                    key_indices,
                ] = 1
                totals += (indicators.T @ indicators)[:n_keys, :n_keys]
        flat_indices = np.flatnonzero(np.triu(totals))
        yield pa.record_batch({"key": flat_indices, "value": totals.flat[flat_indices]})

    pair_counts = sum_by_key(
        df.select(members.alias("members")).mapInArrow(
            count_pairs, "key long, value double"
        )
    ).toArrow()
    upper = np.zeros((n_keys, n_keys))
    upper.flat[pair_counts["key"].to_numpy()] = pair_counts["value"].to_numpy()
    return upper + np.triu(upper, 1).T


@contextmanager
def _partition_and_cache(df: DataFrame, *join_keys: str) -> Iterator[DataFrame]:
    """Repartition ``df`` for a join on ``join_keys`` and cache it for the duration of the context."""
    partitioned_df = df.repartition(
        get_static_shuffle_partitions(df.sparkSession), *join_keys
    )
    with cached(partitioned_df):
        # Spark only knows a cached table's partitioning once the cache is materialized.
        partitioned_df.count()
        yield partitioned_df
