"""The four batch analyses of a review dump: ratings, sentiment, top keywords and yearly trends.

The dump is parsed once and never cached. A single aggregation produces the totals per business and year
(which feed three of the analyses), the text fragment counts, and any lines to quarantine.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from starsift.files import HadoopPath
from starsift.functions.times import review_year
from starsift.operators.cleaning import fill_defaults, filter_valid_reviews
from starsift.operators.keyed_results import union_keyed_items, fill_null_business_id
from starsift.operators.keywords import (
    StopWords,
    count_keywords_in_fragments,
    frequency_order,
    split_text_on_spaces,
)
from starsift.operators.parsing import with_parsed_review, drop_blank_lines
from starsift.operators.ranking import top_k
from starsift.operators.ratings import mean_stars, pooled_mean_stars, star_aggregates
from starsift.operators.sentiment import (
    Lexicon,
    pooled_mean_sentiment,
    sentiment_aggregates,
    with_sentiment,
)
from starsift.sources.csv_files import write_csv
from starsift.sources.json_lines import read_lines, read_reviews, write_lines
from starsift.sources.result_store import ResultStore
from starsift.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

# The output folder of each analysis type.
OUTPUT_FOLDERS = {
    "avg_rating": "avg_ratings",
    "sentiment": "sentiment",
    "keywords": "keywords",
    "temporal_trends": "temporal_trends",
}

_USED_FIELDS = ("business_id", "stars", "text", "date")

# Row kinds in the shared aggregation: reviews, text fragments and rejected lines.
_REVIEWS, _PIECES, _REJECTS = range(3)


@dataclass(frozen=True)
class BatchRun:
    """The results of a completed run, keyed by analysis type, and its input counts."""

    results: dict[str, DataFrame]
    counts: dict[str, int]


def analyse_reviews(
    reviews: DataFrame, lexicon: Lexicon, stop_words: StopWords
) -> BatchRun:
    """Run the four analyses on ``reviews``. Null business ids become "None" so they can be used as keys."""
    totals, keywords, _ = _summarize(
        fill_null_business_id(reviews), lit(None), lexicon, stop_words
    )
    return BatchRun(
        _build_results(totals, totals, keywords), {"records": _count_records(totals)}
    )


def run_batch_analysis(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    store_path: str,
    lexicon: Lexicon,
    stop_words: StopWords,
) -> BatchRun:
    """Analyse a dump, overwrite four CSV folders without headers and upsert every result into the store.

    Parsing is permissive: a malformed line counts as an all-null review, and null stars are ignored.
    """
    run = analyse_reviews(
        read_reviews(spark, input_path, _USED_FIELDS), lexicon, stop_words
    )
    upsert = partial(ResultStore(spark, store_path).put, union_keyed_items(run.results))
    run_concurrently(
        spark, upsert, *_build_csv_writers(run.results, output_path, header=False)
    )
    logger.info("analysed %s: %s", input_path, run.counts)
    return run


def run_validated_analysis(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    lexicon: Lexicon,
    stop_words: StopWords,
) -> BatchRun:
    """Analyse a dump's well-formed lines and overwrite four CSV folders with headers.

    Malformed lines are written to ``quarantine`` and input counts to ``summary.json``. Missing stars
    default to 0, and reviews without a business id are excluded from the rating and sentiment results.
    """
    reviews = with_parsed_review(
        drop_blank_lines(read_lines(spark, input_path)), col("value"), _USED_FIELDS
    )
    rejected_line = when(col("malformed"), col("value"))
    totals, keywords, malformed = _summarize(
        fill_defaults(reviews), rejected_line, lexicon, stop_words
    )
    write_lines(malformed, f"{output_path}/quarantine")
    results = _build_results(
        filter_valid_reviews(totals), totals.filter(col("year").isNotNull()), keywords
    )
    counts = {
        "records": _count_records(totals),
        "invalid_records": malformed.count(),
        "businesses": results["avg_rating"].count(),
    }
    run_concurrently(spark, *_build_csv_writers(results, output_path, header=True))
    HadoopPath(spark, f"{output_path}/summary.json").write_text(json.dumps(counts))
    logger.info("analysed %s: %s", input_path, counts)
    return BatchRun(results, counts)


def _summarize(
    reviews: DataFrame, rejected_line: Column, lexicon: Lexicon, stop_words: StopWords
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute the totals per business and year, the top keywords and the rejected lines in a single scan."""
    scored = with_sentiment(
        reviews.select(*_USED_FIELDS, rejected_line.alias("rejected")), lexicon
    ).select(
        when(isnull("rejected"), _REVIEWS).otherwise(_REJECTS).alias("kind"),
        coalesce("rejected", "business_id").alias("key"),
        review_year(col("date")).alias("year"),
        "stars",
        "sentiment",
        "text",
    )
    # Explode each review into one review row (position 0) plus one row per text fragment.
    entries = scored.select(
        "*",
        posexplode(concat(array("key"), split_text_on_spaces())).alias(
            "place", "entry"
        ),
    )
    # Fragment rows use non-null grouping keys because Spark's fast first-level hash map skips null keys.
    fragment_values = {"kind": _PIECES, "year": 0, "stars": None, "sentiment": None}
    overrides = {
        name: when(col("place") == 0, col(name)).otherwise(value)
        for name, value in fragment_values.items()
    }
    groups = entries.withColumns(overrides).groupBy("kind", "entry", "year")
    summary = materialize(
        groups.agg(*star_aggregates(), *sentiment_aggregates()), "summary"
    )

    def filter_by_kind(kind: int, entry_alias: str) -> DataFrame:
        return summary.filter(col("kind") == kind).withColumnRenamed(
            "entry", entry_alias
        )

    keywords = count_keywords_in_fragments(
        filter_by_kind(_PIECES, "text").withColumnRenamed("review_count", "count"),
        stop_words,
    )
    top_keywords = materialize(
        top_k(keywords, 10, frequency_order()).drop("position"), "top-keywords"
    )
    return (
        filter_by_kind(_REVIEWS, "business_id"),
        top_keywords,
        _replicate_rows(filter_by_kind(_REJECTS, "value"), col("review_count")),
    )


def _replicate_rows(
    df: DataFrame, num_copies: Column, batch_size: int = 10_000
) -> DataFrame:
    """Repeat each row ``num_copies`` times, using a two-stage explode to avoid large arrays."""
    batches = df.withColumn(
        "_left", explode(sequence(num_copies, lit(1), lit(-batch_size)))
    )
    return batches.withColumn(
        "_copy", explode(sequence(lit(1), least("_left", lit(batch_size))))
    )


def _build_results(
    business_totals: DataFrame, yearly_totals: DataFrame, keywords: DataFrame
) -> dict[str, DataFrame]:
    businesses = business_totals.groupBy("business_id")
    return {
        "avg_rating": businesses.agg(pooled_mean_stars().alias("avg_rating")),
        "sentiment": businesses.agg(pooled_mean_sentiment().alias("avg_sentiment")),
        "keywords": keywords,
        "temporal_trends": yearly_totals.select(
            "business_id", "year", mean_stars().alias("avg_rating")
        ),
    }


def _count_records(totals: DataFrame) -> int:
    return totals.agg(F.sum("review_count")).first()[0] or 0


def _build_csv_writers(
    results: dict[str, DataFrame], output_path: str, header: bool
) -> list[Callable[[], None]]:
    return [
        partial(write_csv, df, f"{output_path}/{OUTPUT_FOLDERS[name]}", header)
        for name, df in results.items()
    ]
