"""Approximate and model-based queries, which have no exact SQL equivalent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsift.jobs.learn_lexicon import learn_and_score
from starsift.models import (
    adjusted_ratings,
    recommendations,
    segments,
    topics,
    valences,
    word_graphs,
)
from starsift.models.text_models import ReviewClassifier, predict_stars
from starsift.operators import bootstrap, sampling, sketches
from starsift.sources.data_folder import DataFolder
from starsift.sources.json_lines import read_reviews
from starsift.streaming.scoring import classify_stream
from starsift.workspace import create_scratch_folder


def approx_distinct_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of businesses, reviewers and keywords, per year and overall."""
    data = DataFolder(spark, data_dir)
    return sketches.approx_distinct_totals(data.review_texts(), data.stop_words())


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that make up at least 0.1% of all occurrences, without counting the full vocabulary."""
    data = DataFolder(spark, data_dir)
    return sketches.approx_frequent_keywords(data.review_texts(), data.stop_words())


def approx_result_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating and sentiment percentiles for comparing a value against its distribution."""
    data = DataFolder(spark, data_dir)
    return sketches.approx_result_quantiles(data.review_texts(), data.lexicon())


def sampled_business_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate business sentiment from a random sample of up to 200 reviews per business."""
    data = DataFolder(spark, data_dir)
    return sampling.sampled_business_sentiment(data.review_texts(), data.lexicon())


def rating_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's average rating with a 90% bootstrap confidence interval."""
    return bootstrap.rating_confidence_intervals(DataFolder(spark, data_dir).reviews())


def reviewer_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business ratings adjusted for reviewer bias."""
    return adjusted_ratings.reviewer_adjusted_ratings(
        DataFolder(spark, data_dir).reviews()
    )


def central_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score keywords by centrality in the co-occurrence graph, as an alternative to frequency."""
    data = DataFolder(spark, data_dir)
    return word_graphs.keyword_centrality(data.review_texts(), data.stop_words())


def spread_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate polarity from positive and negative seed words to all keywords through co-occurrence in reviews."""
    data = DataFolder(spark, data_dir)
    return word_graphs.propagate_word_polarity(data.review_texts(), data.stop_words())


def learn_word_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each common keyword's effect on a review's rating, and also write the result as a lexicon table."""
    data = DataFolder(spark, data_dir)
    word_valences = valences.learn_word_valences(data.review_texts(), data.stop_words())
    valences.write_lexicon(
        word_valences, f"{create_scratch_folder(spark, 'valences').path}/lexicon"
    )
    return word_valences


def learn_lexicon_then_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a lexicon from historical reviews; return its words and the average score of each business in the dump."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "lexicon").path
    dump = read_reviews(spark, data.restore_dump(), ["business_id", "stars", "text"])
    result = learn_and_score(
        data.review_texts(), dump, output_dir, data.lexicon(), data.stop_words()
    )
    words = result.words.select(lit("word"), "keyword", "review_count", "valence")
    businesses = result.businesses.select(
        lit("business"), "business_id", "review_count", "avg_sentiment"
    )
    return words.union(businesses).toDF("kind", "key", "review_count", "value")


def recommend_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new businesses to each reviewer using collaborative filtering."""
    return recommendations.recommend_businesses(
        DataFolder(spark, data_dir).reviews()
    ).suggestions


def predict_stars_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict star ratings from text for held-out and unrated reviews."""
    return predict_stars(DataFolder(spark, data_dir).review_texts()).predictions


def stream_learned_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier on historical reviews, then use it to classify each stream record."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "classifier").path
    ReviewClassifier.train(data.review_texts()).save(spark, f"{output_dir}/model")
    return classify_stream(
        data.review_stream(), f"{output_dir}/model", f"{output_dir}/classes"
    ).catch_up()


def business_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster businesses into five segments by rating, sentiment and mix of good and bad reviews."""
    data = DataFolder(spark, data_dir)
    return segments.business_segments(data.review_texts(), data.lexicon())


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's topic distribution, with each topic's keywords and rating."""
    data = DataFolder(spark, data_dir)
    return topics.review_topics(data.review_texts(), data.stop_words())
