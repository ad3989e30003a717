"""Learn a sentiment lexicon from star ratings by estimating each keyword's contribution to a review's rating."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    stddev_samp,
    when,
)

from starsift.functions.expressions import constant_lookup
from starsift.models.linear_systems import solve
from starsift.models.matrices import cooccurrence_matrix, overlap_matrix
from starsift.operators.cleaning import has_plausible_stars
from starsift.operators.keywords import StopWords, with_keywords
from starsift.workspace import materialize, materialized

# Maximum magnitude of a lexicon valence, equivalent to one full star. Lexicon valences use steps of 0.1.
MAX_VALENCE = 4.0

# Approximate accuracy of the fitted valences, in stars.
_ACCURACY = 1e-3

# Keywords are never empty, so the empty string is a safe key for the intercept.
_INTERCEPT_KEY = ""

# Words in common phrases are nearly collinear, which slows convergence as the number of reviews grows. Each
# iteration therefore solves jointly for this many of the most frequent keywords. This does not change the solution.
CORE_KEYWORDS = 1024


def learn_word_valences(
    reviews: DataFrame,
    stop_words: StopWords,
    min_reviews: int = 20,
    penalty: float = 10.0,
) -> DataFrame:
    """Return ``keyword``, ``review_count`` and ``valence`` for keywords in at least ``min_reviews`` rated reviews.

    A rating is modelled as an intercept plus the valences of the review's distinct keywords. The valences
    are fitted by ridge regression with L2 strength ``penalty``. The vocabulary stays distributed.
    """
    rated = with_keywords(
        reviews.filter(has_plausible_stars()).select("stars", "text").dropna(),
        stop_words,
    )
    with materialized(
        rated.select("stars", array_distinct("keywords").alias("keywords")), "examples"
    ) as examples:
        mean, stddev = examples.agg(avg("stars"), stddev_samp("stars")).first()
        equations = materialize(
            _build_normal_equations(examples, mean, min_reviews, penalty), "equations"
        )
        vocabulary = (
            equations.filter(col("key") != _INTERCEPT_KEY)
            .select("key", "reviews")
            .toDF("keyword", "review_count")
        )
        if not stddev or vocabulary.isEmpty():
            return vocabulary.withColumn("valence", lit(0.0))
        valences = _fit(examples, equations)
    return vocabulary.join(valences, "keyword")


def to_lexicon_scale(valences: DataFrame) -> DataFrame:
    """Convert ``valences`` from stars to the scale expected by rule-based sentiment scoring."""
    scaled = least(greatest(col("valence"), lit(-1.0)), lit(1.0)) * MAX_VALENCE
    return valences.withColumn("valence", F.round(scaled, 1))


def write_lexicon(valences: DataFrame, path: str) -> None:
    """Write ``token`` and ``valence`` to Parquet for use as a sentiment lexicon, overwriting any existing data."""
    valences.select(col("keyword").alias("token"), "valence").write.mode(
        "overwrite"
    ).parquet(path)


def _members() -> Column:
    return array_append("keywords", _INTERCEPT_KEY)


def _build_normal_equations(
    examples: DataFrame, mean: float | None, min_reviews: int, penalty: float
) -> DataFrame:
    """Build the normal equations, treating the intercept as an extra keyword present in every review."""
    count = F.count("*")
    diagonal = when(col("key") == _INTERCEPT_KEY, 0.0).otherwise(penalty)
    return (
        examples.select("stars", explode(_members()).alias("key"))
        .groupBy("key")
        .agg(
            count.alias("reviews"),
            diagonal.alias("diagonal"),
            (count + diagonal).alias("scale"),
            F.sum(col("stars") - mean).alias("constant"),
            lit(_ACCURACY * penalty).alias("tolerance"),
        )
        .filter(col("reviews") >= min_reviews)
    )


def _fit(examples: DataFrame, equations: DataFrame) -> DataFrame:
    most_frequent = (
        equations.orderBy(desc("reviews"), "key").limit(CORE_KEYWORDS).collect()
    )
    key_to_index = {row.key: index for index, row in enumerate(most_frequent)}
    core = cooccurrence_matrix(examples, _members(), list(key_to_index)) + np.diag(
        [row.diagonal for row in most_frequent]
    )
    indexed_equations = equations.withColumn(
        "place", constant_lookup(key_to_index, "int")(col("key"))
    )
    with overlap_matrix(examples, _members(), lit(1), among=equations) as gram_matrix:
        return solve(indexed_equations, gram_matrix, core=core).toDF(
            "keyword", "valence"
        )
