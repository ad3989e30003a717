"""Learn a sentiment lexicon from rated reviews and use it to score a dump."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, covar_pop, stddev_pop, try_divide

from starsift.files import HadoopPath
from starsift.models.valences import (
    learn_word_valences,
    to_lexicon_scale,
    write_lexicon,
)
from starsift.operators.cleaning import has_plausible_stars
from starsift.operators.keyed_results import fill_null_business_id
from starsift.operators.keywords import StopWords
from starsift.operators.sentiment import (
    Lexicon,
    banded_means,
    sentiment_aggregates,
    with_sentiment,
)
from starsift.schemas import LEXICON_SCHEMA
from starsift.sources.csv_files import write_csv
from starsift.workspace import materialize, materialized

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LexiconRun:
    """Learned words, per-business sentiment, and the correlation of ``learned`` and ``given`` scores with stars."""

    words: DataFrame
    businesses: DataFrame
    correlations: dict[str, float | None]


def learn_and_score(
    history: DataFrame,
    dump: DataFrame,
    output_path: str,
    baseline: Lexicon,
    stop_words: StopWords,
) -> LexiconRun:
    """Write or replace ``lexicon``, ``business_sentiment`` and ``correlations.json`` in ``output_path``.

    The lexicon is learned from ``history`` alone, and the reviews of ``dump`` are scored with it as it was
    written. The ``given`` lexicon lends its modifier words; its valences serve only for the comparison.
    """
    spark = history.sparkSession
    words = materialize(
        to_lexicon_scale(learn_word_valences(history, stop_words)), "learned-words"
    )
    write_lexicon(words, f"{output_path}/lexicon")
    learned = Lexicon(
        spark.read.schema(LEXICON_SCHEMA).parquet(f"{output_path}/lexicon"),
        baseline.modifiers,
    )

    def correlate_with_stars(score_col: str) -> Column:
        return try_divide(
            covar_pop(score_col, "stars"), stddev_pop(score_col) * stddev_pop("stars")
        )

    reviews = fill_null_business_id(dump).select("business_id", "stars", "text")
    scored = with_sentiment(
        with_sentiment(reviews, baseline).withColumnRenamed("sentiment", "given"),
        learned,
    )
    is_labelled = has_plausible_stars() & col("text").isNotNull()
    with materialized(
        scored.withColumn("labelled", is_labelled).drop("text"), "scores"
    ) as scores:
        businesses = materialize(
            banded_means(scores.groupBy("business_id").agg(*sentiment_aggregates())),
            "businesses",
        )
        metrics = (
            scores.filter("labelled")
            .agg(correlate_with_stars("sentiment"), correlate_with_stars("given"))
            .first()
        )
    correlations = dict(zip(("learned", "given"), metrics))
    write_csv(businesses, f"{output_path}/business_sentiment", header=True)
    HadoopPath(spark, f"{output_path}/correlations.json").write_text(
        json.dumps(correlations)
    )
    logger.info("correlation of scores with stars: %s", correlations)
    return LexiconRun(words, businesses, correlations)
