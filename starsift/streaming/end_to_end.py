"""End-to-end streaming pipeline that publishes a dump as records and then consumes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.jobs.publish import Publisher
from starsift.sources.receivers import create_folder_receiver
from starsift.sources.record_streams import read_records
from starsift.streaming.running import running_totals


def publish_and_consume(lines: DataFrame, path: str) -> DataFrame:
    """Publish ``lines`` to ``<path>/stream`` and return the `running_totals` of that stream.

    Raises ``RuntimeError`` if the sent and consumed record counts differ.
    """
    spark = lines.sparkSession
    stream_path = f"{path}/stream"
    publisher = Publisher(
        spark, create_folder_receiver(spark, stream_path), f"{path}/publisher"
    )
    publisher.publish(lines)
    totals = running_totals(
        read_records(spark, stream_path), f"{path}/totals"
    ).catch_up()
    sent_count = publisher.outcomes().filter("delivered").count()
    consumed_count = totals.agg(F.sum("review_count")).first()[0] or 0
    if consumed_count != sent_count:
        raise RuntimeError(
            f"{sent_count} records were sent, but {consumed_count} were consumed"
        )
    return totals
