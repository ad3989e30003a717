"""Merge dumps containing updates and duplicates into a table with one row per review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from starsift.functions.numbers import content_fingerprint
from starsift.functions.text import is_present
from starsift.functions.times import review_time
from starsift.operators.parsing import classify_lines
from starsift.operators.versions import get_latest_records
from starsift.schemas import REVIEW_FIELDS, REVIEW_SCHEMA
from starsift.sources.keyed_table import KeyedTable
from starsift.workspace import materialize, materialized

# Break ties between versions that have the same review time and no line number.
TIE_BREAKERS = (
    "stars",
    "text",
    "business_id",
    "user_id",
    "useful",
    "funny",
    "cool",
    "date",
)


def extract_history_versions(reviews: DataFrame, quarantine_path: str) -> DataFrame:
    """Return the typed ``reviews`` that have an id, adding ``review_time``. Quarantine the rest."""
    _write_quarantine(reviews.filter(~is_present("review_id")), quarantine_path)
    return reviews.filter(is_present("review_id")).withColumn(
        "review_time", _review_timestamp()
    )


def parse_dump(lines: DataFrame) -> DataFrame:
    """Apply `classify_lines`. To save storage, keep the raw ``value`` only for lines that may be quarantined."""
    rejected_value = when(~is_present("review_id"), col("value")).alias("value")
    return classify_lines(lines).select(
        "line_no", rejected_value, "status", *REVIEW_FIELDS
    )


def extract_dump_versions(
    lines: DataFrame, quarantine_path: str, parsed: bool = False
) -> DataFrame:
    """Return reviews with ``review_time`` and ``line_no``, quarantining lines that are malformed or have no id.

    Set ``parsed`` if ``lines`` is the output of `parse_dump`, to avoid parsing it again.
    """
    has_id = is_present("review_id")
    status = col("status")
    reason = (
        when(status == "malformed", status).otherwise("no_review_id").alias("reason")
    )
    ids, reviews = (
        (lines, lines)
        if parsed
        else (classify_lines(lines, ["review_id"]), classify_lines(lines))
    )
    rejected = ids.filter(~has_id & (status != "blank"))
    _write_quarantine(rejected.select("line_no", "value", reason), quarantine_path)
    return reviews.filter(has_id).select(
        *REVIEW_FIELDS, _review_timestamp().alias("review_time"), "line_no"
    )


def _write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write a load's rejected rows to a partition named by their content fingerprint, so reruns are idempotent."""
    observation = Observation()
    with materialized(
        rejected.observe(
            observation, content_fingerprint(*rejected.columns).alias("name")
        ),
        "rejects",
    ) as df:
        df.write.mode("overwrite").parquet(f"{path}/load={observation.get['name']}")


class ReviewTable:
    """Stores the latest version of each review. Versions with unparseable dates are treated as the oldest."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, REVIEW_SCHEMA, ["review_id"])

    def load_history(self, reviews: DataFrame, quarantine_path: str) -> None:
        """Overwrite the table with the latest versions of the typed ``reviews``. Rows without an id are quarantined."""
        versions = extract_history_versions(reviews, quarantine_path)
        self._table.replace(
            get_latest_records(versions, ["review_id"], ["review_time", *TIE_BREAKERS])
        )

    def merge_dump(self, lines: DataFrame, quarantine_path: str) -> DataFrame:
        """Upsert the versions in ``lines`` that are at least as recent as the stored ones.

        Timestamp ties are broken by the highest line number. Malformed lines and lines without an id
        are quarantined. Returns each written ``review_id`` with its ``outcome``, which
        is ``inserted`` or ``replaced``.
        """
        incoming = extract_dump_versions(lines, quarantine_path)
        stored = self.read().select(
            "review_id",
            _review_timestamp().alias("stored_time"),
            lit("replaced").alias("outcome"),
        )
        upserts = (
            get_latest_records(incoming, ["review_id"], ["review_time", "line_no"])
            .join(stored, "review_id", "left")
            .filter(
                col("stored_time").isNull() | (col("review_time") >= col("stored_time"))
            )
            .select(
                *REVIEW_FIELDS, coalesce("outcome", lit("inserted")).alias("outcome")
            )
        )
        changes = materialize(upserts, "review-changes")
        self._table.upsert(changes)
        return changes.select("review_id", "outcome")

    def read(self) -> DataFrame:
        return self._table.read()


def _review_timestamp() -> Column:
    return review_time(col("date"))
