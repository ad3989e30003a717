"""Persistent store for the results of batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starsift.operators.versions import get_latest_records
from starsift.schemas import ITEM_SCHEMA
from starsift.sources.keyed_table import KeyedTable

ITEM_KEYS = ("analysis_type", "key")


def get_latest_puts(puts: DataFrame) -> DataFrame:
    """Deduplicate a write log, keeping the write with the highest ``put_no`` for each item."""
    return get_latest_records(puts, ITEM_KEYS, ["put_no"])


class ResultStore:
    """A key-value store of items with three string columns, using last-write-wins ordering on ``put_no``.

    ``batch_no`` identifies the micro-batch that wrote an item; it is null for other writers.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{ITEM_SCHEMA}, put_no bigint, batch_no int, removed boolean"
        self._table = KeyedTable(spark, path, schema, ITEM_KEYS, ["put_no"])
        self._last_put_no = self._writes_seen = 0

    def apply_log(self, puts: DataFrame) -> None:
        """Merge writes that already have a ``put_no``. The merge is idempotent and order-independent."""
        self._table.upsert(
            get_latest_puts(puts).withColumns(
                {"batch_no": lit(None), "removed": lit(False)}
            )
        )

    def put(
        self,
        items: DataFrame,
        batch_no: int | None = None,
        removed: Column | bool = False,
    ) -> None:
        """Upsert ``items``, which must be unique by key. Keys for which ``removed`` is true are soft-deleted."""
        write_count = self._table.writes()
        if write_count != self._writes_seen:
            self._last_put_no = (
                self._table.unmerged().agg(F.max("put_no")).first()[0] or 0
            )
        self._last_put_no += 1
        metadata_columns = {
            "put_no": lit(self._last_put_no),
            "batch_no": lit(batch_no),
            "removed": lit(removed),
        }
        self._table.upsert(items.withColumns(metadata_columns))
        self._writes_seen = write_count + 1

    def read(self) -> DataFrame:
        return self._table.read().filter("removed IS NOT TRUE").drop("removed")
