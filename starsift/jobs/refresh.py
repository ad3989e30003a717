"""Update yearly ratings incrementally, without rescanning previously loaded reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from starsift.functions.times import review_year
from starsift.operators.ratings import sum_columns, mean_stars, star_aggregates
from starsift.sources.keyed_table import KeyedTable

_SCHEMA = "business_id string, year int, review_count bigint, new_reviews bigint, rated bigint, star_sum double"


class YearlyRatingTable:
    """Stores sums and counts per business and year. Unlike means, these can be merged incrementally."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, ["business_id", "year"])

    def add(self, reviews: DataFrame, load: str) -> bool:
        """Merge ``reviews`` into the totals unless ``load`` was already applied. Return whether they were merged."""
        if self._table.has_load(load):
            return False
        new_totals = reviews.groupBy(
            "business_id", review_year(col("date")).alias("year")
        ).agg(
            count("*").alias("review_count"),
            count("*").alias("new_reviews"),
            *star_aggregates(),
        )
        merged = (
            self._table.read()
            .withColumn("new_reviews", lit(0))
            .unionByName(new_totals)
            .groupBy(*self._table.keys)
            .agg(*sum_columns("review_count", "new_reviews", "rated", "star_sum"))
        )
        self._table.replace(merged, load)
        return True

    def read(self) -> DataFrame:
        """Return the ratings across all loads. ``new_reviews`` counts the rows added by the latest load."""
        return self._table.read().select(
            "business_id",
            "year",
            "review_count",
            "new_reviews",
            mean_stars().alias("avg_rating"),
        )
