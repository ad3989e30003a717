"""Keyword and phrase analytics by year, business and rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lag,
    lit,
    ln,
    rint,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starsift.functions.expressions import let
from starsift.functions.text import is_present, review_class, sentences, tokens
from starsift.functions.times import utc_year
from starsift.operators.classes import class_totals, filter_polar_reviews
from starsift.operators.cleaning import filter_dated_reviews, filter_valid_reviews
from starsift.operators.keywords import (
    StopWords,
    explode_keywords,
    keyword_counts,
    keyword_counts_for_small_groups,
    frequency_order,
)
from starsift.operators.ranking import top_k_per_group
from starsift.operators.ratings import sum_columns, pooled_mean_stars, star_aggregates
from starsift.operators.sentiment import Lexicon, with_sentiment
from starsift.operators.skew import salted_join
from starsift.workspace import materialize


def top_keywords_by_class(
    reviews: DataFrame, stop_words: StopWords, k: int = 5
) -> DataFrame:
    """Return the ``k`` most frequent keywords per business and review class (good or bad)."""
    group_cols = ["business_id", "review_class"]
    counts = keyword_counts_for_small_groups(
        filter_polar_reviews(reviews), stop_words, *group_cols
    )
    return top_k_per_group(counts, group_cols, k, frequency_order())


def keyword_ratings(reviews: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return the review count, mean rating, class counts and business count for each keyword."""
    class_col = review_class(col("text")).alias("review_class")
    return (
        explode_keywords(
            reviews, stop_words, "business_id", "stars", class_col, distinct=True
        )
        .groupBy("keyword", "business_id")
        .agg(count("*").alias("review_count"), *star_aggregates(), *class_totals())
        .groupBy("keyword")
        .agg(
            *sum_columns("review_count"),
            pooled_mean_stars().alias("avg_rating"),
            *sum_columns("good_reviews", "bad_reviews"),
            count_if(is_present("business_id")).alias("businesses"),
        )
    )


def rising_keywords(
    reviews: DataFrame, stop_words: StopWords, k: int = 10, smoothing: int = 10
) -> DataFrame:
    """Return each year's top ``k`` keywords by year-over-year growth.

    A year is skipped if the previous year has no keywords. ``smoothing`` is added to both counts
    so that small changes in rare keywords, such as one mention to five, do not dominate.
    """
    year = col("year")
    with_year = filter_dated_reviews(reviews).withColumn(
        "year", utc_year(col("review_time"))
    )
    counts = materialize(
        keyword_counts(with_year, stop_words, "year"), "yearly-keywords"
    )
    by_year = Window.partitionBy("keyword").orderBy("year")
    previous_count = when(
        lag(year).over(by_year) == year - 1, lag("occurrences").over(by_year)
    ).otherwise(0)
    # Years have four digits, which bounds the broadcast size.
    comparable_years = broadcast(counts.select((year + 1).alias("year")).distinct())
    with_growth = (
        counts.withColumn("previous_occurrences", previous_count)
        .withColumn(
            "growth",
            (col("occurrences") + smoothing)
            / (col("previous_occurrences") + smoothing),
        )
        .join(comparable_years, "year", "left_semi")
    )
    return top_k_per_group(with_growth, ["year"], k, [desc("growth"), "keyword"])


def distinctive_keywords(
    reviews: DataFrame, stop_words: StopWords, k: int = 5
) -> DataFrame:
    """Return the top ``k`` keywords per business by TF-IDF, treating each business as one document."""
    counts = materialize(
        keyword_counts_for_small_groups(
            filter_valid_reviews(reviews), stop_words, "business_id"
        ),
        "business-keywords",
    )
    doc_frequencies = counts.groupBy("keyword").agg(count("*").alias("businesses"))
    total_businesses = counts.agg(count_distinct("business_id")).scalar()
    scored = salted_join(
        counts, doc_frequencies, "keyword", size="businesses", scatter_by="business_id"
    ).select(
        "business_id",
        "keyword",
        "occurrences",
        "businesses",
        (col("occurrences") * ln(total_businesses / col("businesses"))).alias("score"),
    )
    # Round so that mathematically equal scores, such as 2 ln 3 and ln 9, tie despite floating-point error.
    rounded = scored.withColumn("rounded_score", rint(col("score") * 1e9))
    return top_k_per_group(
        rounded, ["business_id"], k, [desc("rounded_score"), "keyword"]
    ).drop("rounded_score")


def frequent_phrases(
    reviews: DataFrame, stop_words: StopWords, min_occurrences: int = 5
) -> DataFrame:
    """Return frequent bigrams and trigrams of adjacent keywords, with their review count and mean rating."""
    prepared, is_keyword = stop_words.keyword_test(reviews)
    masked_tokens = transform(
        tokens(col("text")), lambda token: when(is_keyword(token), token)
    )
    phrases = let(
        sort_array(let(masked_tokens, _extract_ngrams)), _flag_first_occurrences
    )
    is_first = col("first_in_review")
    return (
        prepared.select("stars", inline(phrases))
        .groupBy("phrase")
        .agg(
            size(split("phrase", " ")).alias("words"),
            count("*").alias("occurrences"),
            count_if(is_first).alias("review_count"),
            avg(when(is_first, col("stars"))).alias("avg_rating"),
        )
        .filter(col("occurrences") >= min_occurrences)
    )


def _extract_ngrams(words: Column) -> Column:
    """Return all bigrams and trigrams of ``words`` that contain no null element."""

    def extend_ngrams(ngrams: Column, length: int) -> Column:
        return transform(
            ngrams, lambda ngram, i: concat(ngram, lit(" "), get(words, i + length))
        )

    return let(
        extend_ngrams(words, 1),
        lambda bigrams: F.filter(concat(bigrams, extend_ngrams(bigrams, 2)), isnotnull),
    )


def _flag_first_occurrences(sorted_phrases: Column) -> Column:
    return transform(
        sorted_phrases,
        lambda phrase, i: struct(
            phrase.alias("phrase"),
            (~phrase.eqNullSafe(get(sorted_phrases, i - 1))).alias("first_in_review"),
        ),
    )


def count_aspect_sentiment(
    reviews: DataFrame, lexicon: Lexicon, stop_words: StopWords
) -> DataFrame:
    """Count positive and negative sentences per business and aspect (``subject``).

    A sentence's aspects are its keywords, excluding opinion words and their modifiers.
    """
    score = col("sentiment")
    scored = with_sentiment(
        filter_valid_reviews(reviews).select(
            "business_id", explode(sentences(col("text"))).alias("text")
        ),
        lexicon,
    )
    excluded_words = stop_words.plus(lexicon.listed_words)
    aspects = explode_keywords(
        scored.filter(score != 0),
        excluded_words,
        "business_id",
        "sentiment",
        distinct=True,
    )
    return aspects.groupBy("business_id", col("keyword").alias("subject")).agg(
        count_if(score > 0).alias("praises"), count_if(score < 0).alias("complaints")
    )
