"""Word lookup tables applied to every token of every review."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    explode_outer,
    lit,
    map_from_entries,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    to_json,
)

from starsift.functions.expressions import Lookup, constant_lookup
from starsift.workspace import materialize

MAX_INLINE_WORDS = 100_000

# A joined lookup table is replicated once per salt bucket, spreading even the most common word over this many tasks.
_SALT_BUCKETS = 32


class WordLookupTable:
    """A lookup table with one row per ``word`` and its value in the ``meaning`` column.

    Tables of up to ``max_inline`` words are inlined in the query plan to avoid a shuffle.
    Larger tables use a distributed join, with the same results.
    """

    def __init__(self, entries: DataFrame, max_inline: int = MAX_INLINE_WORDS):
        self.entries = entries.select("word", "meaning").filter(col("word").isNotNull())
        self._max_inline = max_inline

    @cached_property
    def _inline(self) -> Lookup | None:
        rows = self.entries.limit(self._max_inline + 1).collect()
        if len(rows) > self._max_inline:
            return None
        values_by_word = {
            row.word: row.asDict(recursive=True)["meaning"] for row in rows
        }
        return constant_lookup(
            values_by_word, self.entries.schema["meaning"].dataType.simpleString()
        )

    def exclude(self, df: DataFrame, column: str) -> DataFrame:
        """Drop rows whose ``column`` value is in the lookup table."""
        if self._inline:
            return df.filter(self._inline(col(column)).isNull())
        salted_df = df.withColumn("_salt", spark_partition_id() % _SALT_BUCKETS)
        excluded_words = self._salted_entries().select(
            col("word").alias(column), "_salt"
        )
        return salted_df.join(excluded_words, [column, "_salt"], "left_anti").select(
            df.columns
        )

    def attach(self, df: DataFrame, words: Column) -> tuple[DataFrame, Lookup]:
        """Prepare ``df``, a static DataFrame or micro-batch, for lookups on the elements of the ``words`` array.

        Returns the DataFrame, possibly with helper columns, and a function that looks up a word's
        value. Use that function only with the returned DataFrame.
        """
        if self._inline:
            return df, self._inline
        # Deduplicate by hash so that each distinct text is looked up only once.
        text_key = sha2(to_json(words), 256).alias("_text_key")
        matches = (
            df.select(text_key, array_distinct(words).alias("words"))
            .distinct()
            .select("_text_key", explode_outer("words").alias("word"))
            .withColumn("_salt", pmod(F.hash("_text_key"), lit(_SALT_BUCKETS)))
            .join(self._salted_entries(), ["word", "_salt"])
            .groupBy("_text_key")
            .agg(
                map_from_entries(collect_list(struct("word", "meaning"))).alias(
                    "_meanings"
                )
            )
        )
        # With both join sides read from files, AQE can split partitions skewed by heavily duplicated texts.
        joined = df.select("*", text_key).join(
            materialize(matches, "meanings"), "_text_key", "left"
        )
        return joined, lambda word: col("_meanings")[word]

    def _salted_entries(self) -> DataFrame:
        return self.entries.withColumn(
            "_salt", explode(lit(list(range(_SALT_BUCKETS))))
        )
