"""Text models that predict a review's star rating and classify it as good or bad.

Both are linear models over ``hashed_features`` hashed terms, so model size is independent of vocabulary size. Increase
it when the number of frequent terms approaches that value. Training runs until the loss converges within ``tolerance``.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    flatten,
    get,
    greatest,
    least,
    lit,
    md5,
    sequence,
    size,
    sqrt,
    transform,
    when,
)

from starsift.files import HadoopPath
from starsift.functions.expressions import let
from starsift.functions.sentiment import (
    NEGATION_WINDOW,
    NEUTRAL_THRESHOLD,
    POSITIVE_THRESHOLD,
)
from starsift.functions.text import tokens
from starsift.operators.cleaning import MAX_STARS, MIN_STARS, has_plausible_stars
from starsift.workspace import cached, materialize

logger = logging.getLogger(__name__)

HASHED_FEATURES = 2**16
TOLERANCE = 1e-3

_MAX_STEPS = 10_000

# Tokens that negate the next few words; "t" is what remains of "n't" after tokenization.
NEGATING_TOKENS = (
    "no",
    "not",
    "nor",
    "never",
    "nothing",
    "without",
    "hardly",
    "cannot",
    "t",
)


def with_text_features(df: DataFrame, hashed_features: int) -> DataFrame:
    """Add ``features``: an L2-normalized vector of the tokens in ``text``, with an extra term per negated token."""

    def append_negated_terms(words: Column) -> Column:
        indices = sequence(lit(0), size(words))
        negation_indices = F.filter(
            indices, lambda i: get(words, i).isin(*NEGATING_TOKENS)
        )
        negated = flatten(
            transform(
                negation_indices, lambda i: F.slice(words, i + 2, NEGATION_WINDOW)
            )
        )
        return concat(words, transform(negated, lambda word: concat(lit("not "), word)))

    terms = df.withColumn("_terms", let(tokens(col("text")), append_negated_terms))
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="_counts", numFeatures=hashed_features, binary=True
    )
    normalizer = Normalizer(inputCol="_counts", outputCol="features")
    return normalizer.transform(hashing_tf.transform(terms)).drop("_terms", "_counts")


def _train(
    estimator: LinearRegression | LogisticRegression,
    labelled: DataFrame,
    penalty: float,
    hashed_features: int,
) -> tuple[LinearRegressionModel | LogisticRegressionModel | None, float | None]:
    """Return the fitted model (None unless the labels vary) and the mean ``label`` (None for empty input)."""
    training = with_text_features(labelled, hashed_features).drop("text")
    with cached(training):
        count, mean, labels_vary = training.agg(
            F.count("*"), avg("label"), F.min("label") < F.max("label")
        ).first()
        if not labels_vary:
            return None, mean
        model = estimator.setParams(
            regParam=penalty / count, standardization=False, maxIter=_MAX_STEPS
        ).fit(training)
        if model.summary.totalIterations >= _MAX_STEPS:
            raise ArithmeticError(
                f"the model has not converged after {_MAX_STEPS} steps"
            )
    logger.info("converged in %d steps", model.summary.totalIterations)
    return model, mean


@dataclass(frozen=True)
class StarPredictions:
    """``predictions`` for held-out and unrated reviews, with the model and baseline RMSE on the held-out set."""

    predictions: DataFrame
    held_out_error: float | None
    baseline_error: float | None


def predict_stars(
    reviews: DataFrame,
    penalty: float = 1.0,
    hashed_features: int = HASHED_FEATURES,
    tolerance: float = TOLERANCE,
) -> StarPredictions:
    """Fit a ridge regression of stars on text, evaluate it on held-out reviews and predict missing ratings.

    Three sixteenths of the texts are held out by MD5 hash, so duplicate texts never leak across the train/test
    split. The baseline always predicts the training mean; without training rows, model and baseline both predict 3.
    """
    stars = col("stars")
    predicted = col("predicted_stars")
    texts = reviews.select("review_id", "stars", "text").filter(col("text").isNotNull())
    is_held_out = md5("text") < "3"
    labelled = texts.filter(has_plausible_stars() & ~is_held_out).select(
        stars.alias("label"), "text"
    )
    model, mean = _train(
        LinearRegression(solver="l-bfgs", tol=tolerance),
        labelled,
        penalty,
        hashed_features,
    )
    mean = mean or (MIN_STARS + MAX_STARS) / 2
    unseen = texts.filter(stars.isNull() | (has_plausible_stars() & is_held_out))
    if model:
        unseen = model.transform(with_text_features(unseen, hashed_features))
    clamped = least(
        greatest("prediction" if model else lit(mean), lit(MIN_STARS)), lit(MAX_STARS)
    )
    predictions = materialize(
        unseen.select("review_id", stars, clamped.alias("predicted_stars")),
        "predictions",
    )
    errors = predictions.agg(
        sqrt(avg((predicted - stars) ** 2)), sqrt(avg((mean - stars) ** 2))
    ).first()
    logger.info("held-out error: %s stars; always predicting the mean: %s", *errors)
    return StarPredictions(predictions, *errors)


@dataclass(frozen=True)
class ReviewClassifier:
    """Logistic regression classifier that labels review text as good (4 to 5 stars) or bad (1 to 2 stars).

    If the training data lacks either class, ``model`` is None and ``good_share`` is used as every text's probability.
    """

    model: LogisticRegressionModel | None
    good_share: float

    @classmethod
    def train(
        cls,
        reviews: DataFrame,
        penalty: float = 0.1,
        hashed_features: int = HASHED_FEATURES,
        tolerance: float = TOLERANCE,
    ) -> ReviewClassifier:
        stars = col("stars")
        label = when(stars.between(4, 5), 1.0).when(stars.between(1, 2), 0.0)
        labelled = reviews.select(label.alias("label"), "text").dropna()
        model, good_share = _train(
            LogisticRegression(tol=tolerance), labelled, penalty, hashed_features
        )
        return cls(model, 0.5 if good_share is None else good_share)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ReviewClassifier:
        metadata = json.loads(HadoopPath(spark, f"{path}/classifier.json").read_bytes())
        return cls(
            (
                LogisticRegressionModel.load(f"{path}/model")
                if metadata["has_model"]
                else None
            ),
            metadata["good_share"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a directory, overwriting any existing classifier."""
        if self.model:
            self.model.write().overwrite().save(f"{path}/model")
        metadata = {"has_model": self.model is not None, "good_share": self.good_share}
        HadoopPath(spark, f"{path}/classifier.json").write_text(json.dumps(metadata))

    def classify(self, reviews: DataFrame) -> DataFrame:
        """Add ``p_good`` (null for null text) and ``review_class``. Also supports streaming DataFrames."""
        scored = reviews
        probability = lit(self.good_share)
        if self.model:
            scored = self.model.transform(
                with_text_features(reviews, self.model.numFeatures)
            )
            probability = vector_to_array(col("probability"))[1]
        scored = scored.select(
            *reviews.columns, when(col("text").isNotNull(), probability).alias("p_good")
        )
        p_good = col("p_good")
        label = (
            when(p_good < NEUTRAL_THRESHOLD, "bad")
            .when(p_good >= POSITIVE_THRESHOLD, "good")
            .otherwise("neutral")
        )
        return scored.withColumn("review_class", label)
