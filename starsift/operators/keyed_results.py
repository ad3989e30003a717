"""Analysis results in key-value format, with string columns ``analysis_type``, ``key`` and ``value``."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import TimestampType

from starsift.functions.numbers import to_number
from starsift.functions.times import format_utc_timestamp
from starsift.operators.ratings import business_ratings

# String representation of a null key component.
NULL_KEY_PLACEHOLDER = "None"

# Maps each analysis type to its key columns and value column.
KEY_VALUE_COLUMNS = {
    "avg_rating": (["business_id"], "avg_rating"),
    "sentiment": (["business_id"], "avg_sentiment"),
    "keywords": (["keyword"], "occurrences"),
    "temporal_trends": (["business_id", "year"], "avg_rating"),
    "trending_keywords": (["window_start", "keyword"], "occurrences"),
    "realtime_ratings": (["business_id"], "avg_rating"),
    "sentiment_counts": (["business_id", "review_class"], "review_count"),
}


def fill_null_business_id(reviews: DataFrame) -> DataFrame:
    """Replace null business ids with the key placeholder. Apply before grouping to avoid duplicate keys."""
    return reviews.withColumn(
        "business_id", coalesce("business_id", lit(NULL_KEY_PLACEHOLDER))
    )


def to_keyed_items(
    result: DataFrame,
    analysis_type: str | Mapping[str, Column],
    *passthrough_columns: str,
) -> DataFrame:
    """Convert each row of ``result`` to a key-value item, preceded by ``passthrough_columns``.

    To convert several analyses in one pass, map each type to a condition. A row yields one item per matching condition.

    Key components are joined with underscores. Ids may also contain underscores, so keys are never parsed back.
    """
    if isinstance(analysis_type, str):
        return result.select(
            *passthrough_columns, *_item_columns(result, analysis_type)
        )
    items = (
        when(condition, struct(*_item_columns(result, name)))
        for name, condition in analysis_type.items()
    )
    return result.select(*passthrough_columns, inline(array_compact(array(*items))))


def _item_columns(result: DataFrame, analysis_type: str) -> list[Column]:
    key_columns, value_column = KEY_VALUE_COLUMNS[analysis_type]

    def format_key_component(name: str) -> Column:
        is_timestamp = isinstance(result.schema[name].dataType, TimestampType)
        return coalesce(
            (
                format_utc_timestamp(col(name))
                if is_timestamp
                else col(name).cast("string")
            ),
            lit(NULL_KEY_PLACEHOLDER),
        )

    return [
        lit(analysis_type).alias("analysis_type"),
        concat_ws("_", *map(format_key_component, key_columns)).alias("key"),
        col(value_column).cast("string").alias("value"),
    ]


def union_keyed_items(
    results: Mapping[str, DataFrame], *passthrough_columns: str
) -> DataFrame:
    """Convert ``results``, keyed by analysis type, to key-value items and union them."""
    return reduce(
        DataFrame.unionByName,
        (
            to_keyed_items(result, name, *passthrough_columns)
            for name, result in results.items()
        ),
    )


def with_numeric_values(items: DataFrame) -> DataFrame:
    """Parse ``value`` as a double, or null if it is not a finite decimal number."""
    return items.withColumn("value", to_number(col("value")))


def reconcile_ratings(
    items: DataFrame, reviews: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Reconcile stored ratings with ``reviews``, marking each ``current``, ``stale``, ``missing`` or ``orphaned``."""
    stored = with_numeric_values(
        items.filter(col("analysis_type") == "avg_rating")
    ).select("key", col("value").alias("stored_rating"), lit(True).alias("is_stored"))
    recomputed = business_ratings(fill_null_business_id(reviews)).select(
        col("business_id").alias("key"),
        col("avg_rating").alias("fresh_rating"),
        lit(True).alias("is_fresh"),
    )
    stored_rating = col("stored_rating")
    fresh_rating = col("fresh_rating")
    status = (
        when(col("is_stored").isNull(), "missing")
        .when(col("is_fresh").isNull(), "orphaned")
        .when(
            stored_rating.eqNullSafe(fresh_rating)
            | (F.abs(stored_rating - fresh_rating) <= tolerance),
            "current",
        )
        .otherwise("stale")
    )
    return stored.join(recomputed, "key", "full").select(
        "key", stored_rating, fresh_rating, status.alias("status")
    )
