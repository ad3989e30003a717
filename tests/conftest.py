from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from starsift.operators.keywords import StopWords
from starsift.operators.sentiment import Lexicon
from starsift.schemas import LEXICON_SCHEMA, MODIFIER_SCHEMA, STOP_WORD_SCHEMA
from starsift.session import build_session
from tests import by_hand
from tests.building import table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a session that retries a failed task once. Its time zone is far from UTC to expose time zone bugs."""
    settings = {
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Use small memory pages; otherwise tiny tasks spend their time zeroing large ones.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Avoid creating a class loader and many helper processes for each short streaming query.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    session = build_session("starsift tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def word_tables(spark):
    """Return the valences, modifiers and stop words from `by_hand` as DataFrames."""
    return (
        table(spark, LEXICON_SCHEMA, by_hand.VALENCES.items()),
        table(spark, MODIFIER_SCHEMA, by_hand.MODIFIERS.items()),
        table(spark, STOP_WORD_SCHEMA, [[word] for word in by_hand.STOP_WORDS]),
    )


@pytest.fixture(scope="session")
def lexicon(word_tables) -> Lexicon:
    return Lexicon(*word_tables[:2])


@pytest.fixture(scope="session")
def stop_words(word_tables) -> StopWords:
    return StopWords(word_tables[2])


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Provide a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
