"""Skew-resistant join and prefix sum for data where one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, octet_length, zeroifnull

from starsift.llm.key_filter import MAX_KEYS, split_by_keys
from starsift.operators.skew import Salting

MAX_BROADCAST_BYTES = 2**23


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    size: str,
    scatter_by: str,
    how: str,
    sparse: bool = False,
) -> DataFrame:
    """Join ``df`` to a flat ``lookup`` with one row per key, whose ``size`` column counts that key's rows in ``df``.

    A lookup of at most `MAX_BROADCAST_BYTES` is broadcast to avoid shuffling ``df``.
    Otherwise both sides are shuffled, and hot keys are salted across tasks by the ``scatter_by`` column.

    Set ``sparse`` when most rows have no match in the lookup, so a Bloom filter excludes them from the shuffle.
    This requires a second scan of ``df`` when ``how`` is "left" rather than "inner".
    """
    var_width_cols = [
        name for name, dtype in lookup.dtypes if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        (zeroifnull(octet_length(name)) for name in var_width_cols),
        lit(8 * (len(lookup.columns) + 1)),
    )
    n_keys, n_bytes = lookup.agg(count("*"), zeroifnull(F.sum(row_bytes))).first()
    if n_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup), key, how)
    salting = Salting(lookup, key, size)

    def join_with_salt(left: DataFrame) -> DataFrame:
        return (
            salting.scatter(left, scatter_by)
            .join(salting.replicate(lookup), salting.join_keys, how)
            .drop("_salt")
        )

    if not sparse or n_keys > MAX_KEYS:
        return join_with_salt(df)
    candidates, unmatched = split_by_keys(df, lookup, key, n_keys)
    joined = join_with_salt(candidates)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    value: Column,
    group_col: str,
    order_by: Sequence[Column | str],
    group_attrs: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over preceding rows with the same ``group_col``, which must be non-null.

    The ``stratum`` column must split each group into ranges of ``order_by`` small enough for one task to sort.
    Only the per-stratum totals of a group go to a single task. The columns of ``group_attrs`` (one row per
    group) are joined through those totals, which avoids a separate skewed join.
    """
    keys = [group_col, "stratum"]
    strata = df.groupBy(*keys).agg(F.sum(value).alias("total"))
    stratum_offset = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("stratum")
    ) - col("total")
    strata = strata.select(*keys, stratum_offset.alias("before"))
    if group_attrs is not None:
        strata = strata.join(group_attrs, group_col)
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.join(strata, keys).withColumn(
        "before", col("before") + F.sum(value).over(window) - value
    )
