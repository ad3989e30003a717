"""Topic modelling of reviews with probabilistic latent semantic analysis (Hofmann, 1999).

Each iteration uses the full corpus, and keywords are hashed into a fixed number of slots, so model size is
bounded regardless of corpus or vocabulary size. Topics are labelled by joining the slots back to the vocabulary.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starsift.operators.cleaning import filter_valid_reviews
from starsift.operators.keywords import StopWords, explode_keywords, with_keywords
from starsift.operators.ranking import top_k_per_group
from starsift.operators.ratings import sum_columns, pooled_mean_stars
from starsift.workspace import constant_table, materialize, materialized, ship_library

logger = logging.getLogger(__name__)

TOPIC_SCHEMA = (
    "business_id string, topic int, topic_keywords string, topic_rating double, topic_share double, "
    "business_share double"
)

HASHED_SLOTS = 2**18
KEYWORDS_PER_TOPIC = 10

_SMOOTHING = 0.01
_STEPS_PER_REVIEW = 12

# Small enough for a block to stay in the CPU cache across all of its iterations.
_KEYWORDS_PER_BLOCK = 8192


def review_topics(
    reviews: DataFrame,
    stop_words: StopWords,
    topics: int = 8,
    max_review_share: float = 0.1,
    hashed_slots: int = HASHED_SLOTS,
    tolerance: float = 0.002,
    seed: int = 0,
) -> DataFrame:
    """Fit a topic model and return one row per business and topic, excluding missing business ids.

    Each topic has its top ``topic_keywords``, its ``topic_share`` of all reviews, and
    ``topic_rating``, the mean rating weighted by each review's topic weight. ``business_share``
    is the topic's share of the business's reviews, or null if they contain no keywords.

    Keywords that appear in more than ``max_review_share`` of the reviews are treated as stop words.
    Fitting stops when an iteration improves the log likelihood per keyword by less than ``tolerance``. The result
    is empty if there are no keywords.
    """
    spark = reviews.sparkSession
    ship_library(spark)

    def hash_to_slot(keyword: Column) -> Column:
        return pmod(xxhash64(keyword), lit(hashed_slots))

    doc_freq = materialize(
        explode_keywords(reviews, stop_words, distinct=True).groupBy("keyword").count(),
        "keywords",
    )
    is_common = col("count") > max(
        max_review_share * reviews.count(), KEYWORDS_PER_TOPIC
    )
    vocabulary = doc_freq.filter(~is_common).withColumn(
        "slot", hash_to_slot(col("keyword"))
    )
    slot_counts = (
        vocabulary.groupBy("slot").agg(*sum_columns("count")).toArrow().sort_by("slot")
    )
    if not slot_counts.num_rows:
        return constant_table(spark, TOPIC_SCHEMA)

    shares = np.random.default_rng(seed).dirichlet(
        np.ones(topics), slot_counts.num_rows
    )
    initial_model = _TopicModel(
        slot_counts["slot"].to_numpy(),
        shares * slot_counts["count"].to_numpy()[:, None],
    )
    tokenized = with_keywords(
        reviews,
        stop_words.plus(doc_freq.filter(is_common).select("keyword").toDF("word")),
    )
    slots = transform(array_distinct("keywords"), hash_to_slot).alias("slots")
    with materialized(
        tokenized.select("business_id", "stars", slots), "documents"
    ) as documents:
        model = _fit(documents.select("slots"), initial_model, tolerance)
        return _aggregate_business_topics(
            _with_topic_distribution(documents, model), _topic_labels(vocabulary, model)
        )


@dataclass(frozen=True)
class _TopicModel:
    """PLSA parameters: the sorted hash slots in use and the expected count for each slot and topic."""

    slots: np.ndarray
    counts: np.ndarray

    @cached_property
    def _emissions(self) -> np.ndarray:
        smoothed = np.ascontiguousarray(self.counts) + _SMOOTHING
        return smoothed / smoothed.sum(axis=0)

    @cached_property
    def _place_of_slot(self) -> np.ndarray:
        indices = np.zeros(self.slots[-1] + 1, np.intp)
        indices[self.slots] = np.arange(len(self.slots))
        return indices

    def explain(
        self, reviews: pa.ListArray, totals: np.ndarray | None = None
    ) -> np.ndarray:
        """Infer each review's topic mixture, adding per-slot expected counts and log likelihood to ``totals``."""
        num_topics = self.counts.shape[1]
        mixtures = np.zeros((len(reviews), num_topics))
        for rows, slots in _iter_blocks_by_length(reviews):
            slot_indices = self._place_of_slot[slots]
            emissions = self._emissions.take(slot_indices, axis=0)
            mixture = np.full((len(rows), 1, num_topics), 1 / num_topics)
            for _ in range(_STEPS_PER_REVIEW):
                prior = mixture
                likelihood = emissions @ mixture.mT
                mixture = prior * ((1 / likelihood).mT @ emissions) + _SMOOTHING
                mixture /= slots.shape[1] + num_topics * _SMOOTHING
            mixtures[rows] = mixture[:, 0]
            if totals is not None:
                terms = np.concatenate(
                    [prior * emissions / likelihood, np.log(likelihood)], axis=2
                )
                flat_indices = slot_indices[..., None] * (num_topics + 1) + np.arange(
                    num_topics + 1
                )
                # np.add.at is many times faster on individual elements than on whole rows.
                np.add.at(totals.reshape(-1), flat_indices.ravel(), terms.ravel())
        return mixtures


def _iter_blocks_by_length(
    reviews: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and slot matrix for each block of equal-length reviews, skipping empty reviews."""
    slots = reviews.flatten().to_numpy()
    lengths = reviews.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        matching_rows = np.flatnonzero(lengths == length)
        block_size = max(_KEYWORDS_PER_BLOCK // length, 1)
        for start in range(0, len(matching_rows), block_size):
            rows = matching_rows[start : start + block_size]
            yield rows, slots[offsets[rows, None] + np.arange(length)]


def _fit(documents: DataFrame, model: _TopicModel, tolerance: float) -> _TopicModel:
    """Fit the model by expectation maximization. Each iteration collects one row per slot to the driver."""
    stat_columns = [
        *(f"topic_{topic}" for topic in range(model.counts.shape[1])),
        "likelihood",
    ]
    schema = ", ".join(["place long", *(f"{name} double" for name in stat_columns)])
    prev_log_likelihood = -math.inf

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(broadcast_model.value.slots), len(stat_columns)))
        for batch in batches:
            broadcast_model.value.explain(batch["slots"], totals)
        slot_indices = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            [slot_indices, *totals[slot_indices].T], ["place", *stat_columns]
        )

    while True:
        broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
        totals = (
            documents.mapInArrow(run_e_step, schema)
            .groupBy("place")
            .agg(*sum_columns(*stat_columns))
            .toArrow()
            .sort_by("place")
        )
        broadcast_model.unpersist()
        model = _TopicModel(model.slots, np.column_stack(totals.columns[1:-1]))
        log_likelihood = totals["likelihood"].to_numpy().sum() / model.counts.sum()
        logger.info("log likelihood per keyword: %.4f", log_likelihood)
        if log_likelihood - prev_log_likelihood <= tolerance:
            return model
        prev_log_likelihood = log_likelihood


def _with_topic_distribution(documents: DataFrame, model: _TopicModel) -> DataFrame:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<double>")
    def infer_mixtures(slots: pa.Array) -> pa.Array:
        mixtures = broadcast_model.value.explain(slots)
        return pa.FixedSizeListArray.from_arrays(
            mixtures.ravel(), mixtures.shape[1]
        ).cast(pa.list_(pa.float64()))

    return documents.withColumn("mix", infer_mixtures("slots"))


def _topic_labels(vocabulary: DataFrame, model: _TopicModel) -> list[str]:
    """Return each topic's top keywords, ranked by document frequency times the topic's share of the keyword's slot."""
    shares = pa.table(
        {
            "slot": model.slots,
            "shares": list(model.counts / model.counts.sum(axis=1, keepdims=True)),
        }
    )
    weighted = vocabulary.join(
        vocabulary.sparkSession.createDataFrame(shares), "slot"
    ).select("keyword", "count", posexplode("shares").alias("topic", "share"))
    top_keywords = top_k_per_group(
        weighted,
        ["topic"],
        KEYWORDS_PER_TOPIC,
        [expr("count * share").desc(), "keyword"],
    )
    rows = sorted(top_keywords.collect())
    return [
        ", ".join(row.keyword for row in rows if row.topic == topic)
        for topic in range(model.counts.shape[1])
    ]


def _aggregate_business_topics(documents: DataFrame, labels: list[str]) -> DataFrame:
    weight, stars = col("weight"), col("stars")
    topic_weights = posexplode("mix").alias("topic", "weight")
    totals = materialize(
        documents.select("business_id", stars, topic_weights)
        .groupBy("business_id", "topic")
        .agg(
            *sum_columns("weight"),
            F.sum(when(stars.isNotNull(), weight)).alias("rated"),
            F.sum(weight * stars).alias("star_sum"),
        ),
        "topic-totals",
    )
    topic_stats = totals.groupBy("topic").agg(
        get(lit(labels), col("topic")).alias("topic_keywords"),
        pooled_mean_stars().alias("topic_rating"),
        F.sum(weight).alias("topic_weight"),
    )
    return (
        filter_valid_reviews(totals)
        .join(broadcast(topic_stats), "topic")
        .select(
            "business_id",
            "topic",
            "topic_keywords",
            "topic_rating",
            (col("topic_weight") / totals.agg(F.sum(weight)).scalar()).alias(
                "topic_share"
            ),
            try_divide(
                weight, F.sum(weight).over(Window.partitionBy("business_id"))
            ).alias("business_share"),
        )
    )
