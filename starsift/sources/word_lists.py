"""Load word lists from Parquet tables, with small English defaults for getting started."""

from __future__ import annotations

import logging

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from starsift.operators.keywords import StopWords
from starsift.operators.sentiment import Lexicon
from starsift.schemas import LEXICON_SCHEMA, MODIFIER_SCHEMA, STOP_WORD_SCHEMA

logger = logging.getLogger(__name__)

# Common sentiment words in reviews, grouped by valence on a scale from -4 to 4.
DEFAULT_VALENCES = {
    3.0: "amazing awesome best brilliant delicious excellent fantastic love loved outstanding perfect superb wonderful",
    2.5: "beautiful delightful favorite great happy impressive lovely recommend",
    2.0: "attentive comfortable cozy enjoyed friendly fresh generous good helpful nice pleasant tasty welcoming",
    1.0: "affordable clean decent fair fast fine polite quick reasonable reliable",
    -1.0: "bland cramped crowded expensive greasy mediocre noisy pricey",
    -2.0: "bad broken careless dirty disappointed disappointing overpriced poor rude slow stale unfriendly wrong",
    -3.0: "appalling awful disgusting dreadful filthy hate hated horrible inedible terrible worst",
}

# Words that modify the following sentiment word, grouped by effect.
DEFAULT_MODIFIERS = {
    "booster": "absolutely extremely incredibly really so super totally truly very",
    "damper": "barely fairly kinda mildly slightly somewhat",
    "negator": "aren't can't cannot didn't doesn't don't hardly isn't never no nor not wasn't weren't without won't",
}


def load_lexicon(
    spark: SparkSession,
    valences_path: str | None = None,
    modifiers_path: str | None = None,
) -> Lexicon:
    """Load a lexicon from ``token, valence`` and ``word, effect`` tables, using defaults for omitted paths."""
    if not valences_path:
        logger.warning(
            "scoring with the small default lexicon; the command 'learn' makes a full one from reviews"
        )
    return Lexicon(
        _read_table_or_default(spark, valences_path, LEXICON_SCHEMA, DEFAULT_VALENCES),
        _read_table_or_default(
            spark, modifiers_path, MODIFIER_SCHEMA, DEFAULT_MODIFIERS
        ),
    )


def load_stop_words(spark: SparkSession, path: str | None = None) -> StopWords:
    """Load stop words from a ``word`` table, or use Spark's English list, split on apostrophes to match tokens."""
    if path:
        return StopWords(spark.read.schema(STOP_WORD_SCHEMA).parquet(path))
    tokens = {
        token
        for word in StopWordsRemover.loadDefaultStopWords("english")
        for token in word.split("'")
    }
    return StopWords(
        spark.createDataFrame([(token,) for token in sorted(tokens)], STOP_WORD_SCHEMA)
    )


def _read_table_or_default(
    spark: SparkSession, path: str | None, schema: str, default: dict
) -> DataFrame:
    if path:
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame(
        [(word, value) for value, words in default.items() for word in words.split()],
        schema,
    )
