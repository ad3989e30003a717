"""Cluster businesses by rating, sentiment and share of good and bad reviews."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, stddev_pop, when

from starsift.operators.scorecard import business_metrics
from starsift.operators.sentiment import Lexicon
from starsift.workspace import materialize, run_concurrently

FEATURES = ("avg_rating", "avg_sentiment", "good_share", "bad_share")


def business_segments(
    reviews: DataFrame,
    lexicon: Lexicon,
    n_segments: int = 5,
    min_reviews: int = 5,
    n_init: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return the `FEATURES` and ``segment`` of each rated business with at least ``min_reviews`` reviews.

    Segments are k-means clusters of the features scaled to unit standard deviation. A single run can converge
    to a poor local optimum, so ``n_init`` models are fitted and the one with the lowest training cost is used.
    """
    review_count = col("review_count")
    businesses = materialize(
        business_metrics(reviews, lexicon)
        .filter((review_count >= min_reviews) & col("avg_rating").isNotNull())
        .withColumns(
            {
                "good_share": col("good_reviews") / review_count,
                "bad_share": col("bad_reviews") / review_count,
            }
        )
        .select("business_id", *FEATURES),
        "business-features",
    )
    stddevs = businesses.agg(
        *(when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_features = [
        col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev
    ]
    if not scaled_features:
        return businesses.withColumn("segment", lit(0))
    features_df = businesses.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    k_means = partial(
        KMeans,
        k=n_segments,
        initSteps=n_segments,
        maxIter=100,
        tol=0.005,
        predictionCol="segment",
    )
    estimators = (k_means(seed=seed + run_index) for run_index in range(n_init))
    models = run_concurrently(
        reviews.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
