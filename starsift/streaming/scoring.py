"""Classify streaming reviews with a model trained on historical reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.models.text_models import ReviewClassifier
from starsift.operators.parsing import decode_records
from starsift.streaming.job import StreamJob, append_to_table


def classify_stream(records: DataFrame, model_path: str, output_path: str) -> StreamJob:
    """Score each record with the saved `ReviewClassifier` and append ``p_good`` and ``review_class`` to a table."""
    texts = decode_records(records, ["text"]).select("sequence_no", "text")
    predictions = ReviewClassifier.load(records.sparkSession, model_path).classify(
        texts
    )
    return append_to_table(predictions.drop("text"), output_path)
