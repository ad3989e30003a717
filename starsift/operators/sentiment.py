"""Sentiment per review and per business. Scoring is a single map-side expression and needs no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    rint,
    struct,
    transform,
    when,
)

from starsift.functions.expressions import evaluate_once
from starsift.functions.sentiment import (
    CONTRAST_WORD,
    VALENCE_SCALE,
    mean_score,
    score_to_fixed_point,
    sentiment_band,
    sentiment_score,
    words,
)
from starsift.functions.text import review_class
from starsift.operators.reports import with_percentages
from starsift.operators.word_table import MAX_INLINE_WORDS, WordLookupTable
from starsift.workspace import constant_table

SENTIMENT_BANDS = ("Negative", "Neutral", "Positive")


class Lexicon(WordLookupTable):
    """Lookup table of the word valences and modifiers used in sentiment scoring.

    ``valences`` has the columns ``token`` and ``valence``, which is rounded to six decimal places.
    ``modifiers`` has ``word`` and ``effect``: ``booster``, ``damper`` or ``negator``.
    """

    def __init__(
        self,
        valences: DataFrame,
        modifiers: DataFrame,
        max_inline: int = MAX_INLINE_WORDS,
    ):
        terms = valences.select(col("token").alias("word"), "valence").unionByName(
            modifiers.select("word", "effect"), allowMissingColumns=True
        )
        self.listed_words = terms.select("word")
        self.modifiers = modifiers
        contrast = constant_table(valences.sparkSession, "word string", [CONTRAST_WORD])
        effect = F.max("effect")
        attributes = struct(
            rint(F.max("valence") * VALENCE_SCALE).cast("long").alias("valence"),
            when(effect == "booster", 1).when(effect == "damper", -1).alias("degree"),
            when(effect == "negator", True).alias("negates"),
            when(col("word") == CONTRAST_WORD, True).alias("contrasts"),
        )
        entries = (
            terms.unionByName(contrast, allowMissingColumns=True)
            .groupBy("word")
            .agg(attributes.alias("meaning"))
        )
        super().__init__(entries, max_inline)


def with_sentiment(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``sentiment``, the score of each row's ``text``."""
    text = col("text")
    prepared, lookup = lexicon.attach(reviews, transform(words(text), lower))
    return prepared.select(
        *reviews.columns,
        evaluate_once(sentiment_score(text, lookup)).alias("sentiment"),
    )


def sentiment_aggregates() -> list[Column]:
    """Return the ``review_count`` and ``points`` (fixed-point score sum) aggregates, which give an exact mean."""
    return [
        count("*").alias("review_count"),
        F.sum(score_to_fixed_point(col("sentiment"))).alias("points"),
    ]


def mean_sentiment() -> Column:
    """Return the mean score from one row's `sentiment_aggregates`."""
    return mean_score(col("points"), col("review_count"))


def pooled_mean_sentiment() -> Column:
    """Return the mean score from a group's combined `sentiment_aggregates`."""
    return mean_score(F.sum("points"), F.sum("review_count"))


def business_points(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute `sentiment_aggregates` for each business."""
    scored = with_sentiment(reviews.select("business_id", "text"), lexicon)
    return scored.groupBy("business_id").agg(*sentiment_aggregates())


def banded_means(points: DataFrame) -> DataFrame:
    """Convert the output of `business_points` to mean scores and sentiment bands."""
    means = points.select(
        "business_id", "review_count", mean_sentiment().alias("avg_sentiment")
    )
    return means.withColumn("band", sentiment_band(col("avg_sentiment")))


def business_sentiment(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each business's review count, mean score and band. Null text is included with a score of 0."""
    return banded_means(business_points(reviews, lexicon))


def sentiment_distribution(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the sentiment band distribution at the review and business levels. Each text is scored once."""
    review_band = sentiment_band(col("sentiment"))
    business_totals = (
        with_sentiment(reviews.select("business_id", "text"), lexicon)
        .groupBy("business_id")
        .agg(
            *sentiment_aggregates(),
            *(count_if(review_band == name).alias(name) for name in SENTIMENT_BANDS),
        )
    )

    def build_band_count(level: str, band: Column, frequency: Column) -> Column:
        return struct(
            lit(level).alias("level"),
            band.alias("band"),
            frequency.cast("long").alias("frequency"),
        )

    band_counts = array(
        build_band_count("business", sentiment_band(mean_sentiment()), lit(1)),
        *(build_band_count("review", lit(name), col(name)) for name in SENTIMENT_BANDS),
    )
    counts = (
        business_totals.select(inline(band_counts))
        .groupBy("level", "band")
        .agg(F.sum("frequency").alias("frequency"))
    )
    return with_percentages(counts.filter(col("frequency") > 0), "level")


def sentiment_agreement(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Cross-tabulate reviews by stars, word-list class and sentiment band, with each cell's share of its rating."""
    stars_window = Window.partitionBy("stars")
    return (
        with_sentiment(reviews.select("stars", "text"), lexicon)
        .groupBy(
            "stars",
            review_class(col("text")).alias("review_class"),
            sentiment_band(col("sentiment")).alias("band"),
        )
        .agg(count("*").alias("review_count"))
        .withColumn(
            "share", col("review_count") / F.sum("review_count").over(stars_window)
        )
    )
