"""Deduplication operators that keep the latest version of each record."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc_nulls_last, struct

from starsift.operators.ranking import top_k_per_group


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, ordering by ``order_by`` descending with nulls last.

    Each task emits only its own top row per key, so frequently updated keys do not cause skew.
    """
    return top_k_per_group(
        df, keys, 1, [desc_nulls_last(column) for column in order_by]
    ).select(df.columns)


def drop_nearby_duplicates(
    df: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate each Arrow batch by ``key``, keeping the row with the greatest ``order_by``, or the first on ties.

    Stateful streaming operators have no map-side combine. This acts as one, so that heavily duplicated keys do
    not overload a single task. It needs no shuffle and sends only the key and ordering columns to Python.
    """

    @arrow_udf("boolean")
    def is_latest_in_batch(records: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(records)
        keep_mask = np.zeros(len(records), bool)
        sorted_indices = pc.sort_indices(
            batch, [(column, "descending") for column in (key, *order_by)]
        )
        sorted_keys = batch[key].take(sorted_indices)
        keep_mask[
            sorted_indices.take(pc.index_in(pc.unique(sorted_keys), sorted_keys))
        ] = True
        return pa.array(keep_mask)

    return df.filter(is_latest_in_batch.asNondeterministic()(struct(key, *order_by)))
