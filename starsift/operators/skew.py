"""Salted joins for skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SALT = 50_000

# Limits the broadcast size. A key outside the top 10,000 has under 1/10,000 of the rows and needs no salting.
MAX_SALTED_KEYS = 10_000


class Salting:
    """Splits each hot key into salt buckets in proportion to its row count; other keys use a single bucket.

    ``sizes`` has one row per ``key``, with its row count in the ``size`` column.
    """

    def __init__(
        self, sizes: DataFrame, key: str, size: str, rows_per_salt: int = ROWS_PER_SALT
    ):
        self.join_keys = [key, "_salt"]
        self._key = key
        hot_keys = (
            sizes.filter(col(size) > rows_per_salt)
            .orderBy(desc(size), key)
            .limit(MAX_SALTED_KEYS)
            .select(key, ceil(col(size) / rows_per_salt).cast("int").alias("_salts"))
        ).toArrow()
        self._large_keys = (
            sizes.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None
        )
        if self._large_keys is None:
            self.join_keys = [key]

    def scatter(self, df: DataFrame, by: str) -> DataFrame:
        """Assign each row on the skewed side one of its key's salts by hashing the ``by`` column."""
        if self._large_keys is None:
            return df
        return (
            self._with_salts(df)
            .withColumn("_salt", pmod(xxhash64(by), "_salts").cast("int"))
            .drop("_salts")
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row on the lookup side (one row per key) once for each of its key's salts."""
        if self._large_keys is None:
            return lookup_df
        salt_values = explode(sequence(lit(0), col("_salts") - 1))
        return (
            self._with_salts(lookup_df).withColumn("_salt", salt_values).drop("_salts")
        )

    def _with_salts(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self._large_keys), self._key, "left").fillna(
            {"_salts": 1}
        )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    size: str,
    scatter_by: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner-join ``df`` to ``lookup_df`` on ``key``, salting hot keys.

    ``lookup_df`` has one row per key, and its ``size`` column holds that key's row count in ``df``.
    """
    salting = Salting(lookup_df, key, size, rows_per_salt)
    return (
        salting.scatter(df, scatter_by)
        .join(salting.replicate(lookup_df), salting.join_keys)
        .drop("_salt")
    )
