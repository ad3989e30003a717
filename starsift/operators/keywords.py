"""Review tokenization and keyword counts, overall and per time window.

A keyword is a token that is not a stop word and contains no underscore. Where ``stop_words`` is
optional, passing None counts every token.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    spark_partition_id,
    split,
)

from starsift.functions.expressions import Lookup, evaluate_once
from starsift.functions.text import tokens
from starsift.functions.times import WINDOW_MINUTES, period_index, period_start
from starsift.operators.cleaning import filter_dated_reviews
from starsift.operators.ranking import top_k
from starsift.operators.word_table import MAX_INLINE_WORDS, WordLookupTable

# Per-window counts use tens of times the memory of the compressed text, so tasks are far smaller than a file split.
REVIEWS_PER_TASK = 10_000

# Caps the list of skewed windows inlined in the query plan. Any other window has under 1/10,000 of the reviews.
MAX_CROWDED_WINDOWS = 10_000


class StopWords(WordLookupTable):
    """Stop word lookup, built from a DataFrame with a ``word`` column."""

    def __init__(self, words: DataFrame, max_inline: int = MAX_INLINE_WORDS):
        super().__init__(words.withColumn("meaning", lit(True)), max_inline)

    @property
    def is_joined(self) -> bool:
        """Whether the list is too large to inline in the query plan, so filtering on it shuffles every token."""
        return self._inline is None

    def plus(self, words: DataFrame) -> StopWords:
        """Return the union of these stop words and ``words``."""
        return StopWords(
            self.entries.select("word").unionByName(words.select("word")),
            self._max_inline,
        )

    def keyword_test(self, reviews: DataFrame) -> tuple[DataFrame, Lookup]:
        """Return ``reviews`` with the lookup attached, and a predicate for whether one of its tokens is a keyword."""
        reviews, lookup = self.attach(reviews, tokens(col("text")))
        return reviews, lambda token: lookup(token).isNull() & ~token.contains("_")


def frequency_order() -> list[Column]:
    return [desc("occurrences"), asc("keyword")]


def trending_order() -> list[Column]:
    return [desc("occurrences"), asc("window_start"), asc("keyword")]


def with_keywords(reviews: DataFrame, stop_words: StopWords) -> DataFrame:
    """Add the ``tokens`` and ``keywords`` array columns, preserving text order and duplicates."""
    prepared, is_keyword = stop_words.keyword_test(reviews)
    return prepared.withColumn("tokens", evaluate_once(tokens(col("text")))).select(
        *reviews.columns, "tokens", F.filter("tokens", is_keyword).alias("keywords")
    )


def explode_keywords(
    reviews: DataFrame,
    stop_words: StopWords | None,
    *columns: Column | str,
    distinct: bool = False,
) -> DataFrame:
    """Return one row of ``columns`` and ``keyword`` per occurrence; ``distinct`` deduplicates within each review."""
    # Selecting first evaluates the columns once per review instead of once per keyword.
    projected = reviews.select(*columns, "text")
    words = array_distinct(tokens(col("text"))) if distinct else tokens(col("text"))
    exploded = projected.select(
        *projected.columns[:-1], explode(words).alias("keyword")
    )
    if stop_words is None:
        return exploded
    return stop_words.exclude(exploded, "keyword").filter(~col("keyword").contains("_"))


def keyword_counts(
    reviews: DataFrame, stop_words: StopWords | None, *group_cols: str
) -> DataFrame:
    """Count keyword occurrences, overall or within a few large groups such as years.

    Splitting on spaces is far cheaper than lower-casing and tokenizing, and no token spans a
    space, so fragments are pre-aggregated and only the distinct ones are tokenized.
    """
    fragments = reviews.select(
        *group_cols, explode(split_text_on_spaces()).alias("text")
    )
    return count_keywords_in_fragments(
        fragments.groupBy(*group_cols, "text").count(), stop_words, *group_cols
    )


def split_text_on_spaces() -> Column:
    return split(coalesce("text", lit("")), " ")


def count_keywords_in_fragments(
    fragments: DataFrame, stop_words: StopWords | None, *group_cols: str
) -> DataFrame:
    """Count keyword occurrences in ``text`` fragments, weighting each fragment by its ``count``."""
    occurrences = explode_keywords(fragments, stop_words, *group_cols, "count")
    return occurrences.groupBy(*group_cols, "keyword").agg(
        F.sum("count").alias("occurrences")
    )


def keyword_counts_for_small_groups(
    reviews: DataFrame, stop_words: StopWords | None, *group_cols: str
) -> DataFrame:
    """Like `keyword_counts`, for many small groups where fragments repeat too rarely to be worth pre-aggregating."""
    occurrences = explode_keywords(reviews, stop_words, *group_cols)
    return occurrences.groupBy(*group_cols, "keyword").agg(
        count("*").alias("occurrences")
    )


def top_keywords(
    reviews: DataFrame, stop_words: StopWords | None, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent keywords, breaking ties by keyword in ascending order."""
    return top_k(keyword_counts(reviews, stop_words), k, frequency_order())


def windowed_keyword_counts(
    reviews: DataFrame,
    stop_words: StopWords | None = None,
    minutes: int = WINDOW_MINUTES,
    sparse: bool = False,
) -> DataFrame:
    """Count keyword occurrences per tumbling event-time window. Undated reviews are excluded.

    Set ``sparse`` when each file has only a few reviews for most windows, as in a long history. The dates are
    then scanned eagerly to plan a shuffle of the texts instead of the counts. The result is the same.
    """
    window_no = col("window_no")
    windowed = filter_dated_reviews(reviews).withColumn(
        "window_no", period_index(col("review_time"), minutes)
    )
    # A stop word join would shuffle again and undo the partitioning by window.
    should_repartition = sparse and not (stop_words and stop_words.is_joined)
    subsets = (
        _partition_by_window(windowed.select("window_no", "text"))
        if should_repartition
        else [windowed]
    )
    return reduce(
        DataFrame.union,
        (
            keyword_counts_for_small_groups(subset, stop_words, "window_no")
            for subset in subsets
        ),
    ).select(
        period_start(window_no, minutes).alias("window_start"),
        period_start(window_no + 1, minutes).alias("window_end"),
        "keyword",
        "occurrences",
    )


def _partition_by_window(windowed: DataFrame) -> list[DataFrame]:
    """Split the reviews into subsets with disjoint windows, each partitioned for efficient aggregation.

    A task with few reviews per window would buffer and shuffle a partial count for nearly every word, so small
    windows are repartitioned into small tasks that aggregate them fully. A skewed window, too large for one task,
    keeps its input partitioning, where words repeat enough for map-side aggregation to be effective.
    """
    window_sizes = (
        windowed.withColumn("task_no", spark_partition_id())
        .rollup("window_no")
        .agg(count("*").alias("reviews"), (F.max("task_no") + 1).alias("tasks"))
        .filter(col("reviews") > REVIEWS_PER_TASK)
    )
    skewed = {
        row.window_no: row
        for row in window_sizes.orderBy(desc("reviews"))
        .limit(MAX_CROWDED_WINDOWS + 1)
        .collect()
    }
    total = skewed.pop(None, None)
    # A repartitioned task holds both partial and final counts, so it saves memory only if input tasks
    # are more than twice its size.
    if total is None or total.reviews / total.tasks <= 2 * REVIEWS_PER_TASK:
        return [windowed]
    num_partitions = (
        total.reviews - sum(row.reviews for row in skewed.values())
    ) // REVIEWS_PER_TASK + 1
    is_skewed = col("window_no").isin(list(skewed))
    return [
        windowed.filter(~is_skewed).repartition(num_partitions, "window_no"),
        windowed.filter(is_skewed),
    ]


def trending_keywords(
    reviews: DataFrame,
    stop_words: StopWords | None = None,
    minutes: int = WINDOW_MINUTES,
    k: int = 5,
    sparse: bool = False,
) -> DataFrame:
    """Return the ``k`` largest counts from `windowed_keyword_counts` across all windows."""
    return top_k(
        windowed_keyword_counts(reviews, stop_words, minutes, sparse),
        k,
        trending_order(),
    )
