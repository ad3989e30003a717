"""Event-time window aggregations across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    posexplode,
    unix_micros,
    window,
)

from starsift.functions.numbers import floor_div
from starsift.functions.text import review_class
from starsift.functions.times import (
    MICROS_PER_MINUTE,
    WINDOW_MINUTES,
    period_index,
    period_start,
)
from starsift.operators.cleaning import filter_dated_reviews, filter_valid_reviews
from starsift.operators.keywords import StopWords, explode_keywords, frequency_order
from starsift.operators.parsing import decode_records
from starsift.operators.ranking import top_k_per_group
from starsift.operators.ratings import sum_columns
from starsift.streaming.intake import LATE_AFTER_MINUTES, with_intake_status
from starsift.streaming.job import StreamJob, append_to_table, upsert_to_table


def window_top_keywords(
    records: DataFrame,
    stop_words: StopWords,
    path: str,
    k: int = 5,
    disorder_minutes: int | None = None,
) -> StreamJob:
    """Maintain the top ``k`` keywords per five-minute tumbling window, counting only on-time records.

    All other records are written to ``<path>/set_aside/table`` with their status. Set ``disorder_minutes``
    if the source never delivers records more than that many minutes out of arrival order. This adds a
    watermark, so that closed windows are evicted from the state.
    """
    with_status = with_intake_status(records, "text")
    is_on_time = col("status") == "on_time"
    occurrences = explode_keywords(
        with_status.filter(is_on_time), stop_words, "review_time"
    )
    if disorder_minutes is not None:
        occurrences = occurrences.withWatermark(
            "review_time", f"{LATE_AFTER_MINUTES + disorder_minutes} minutes"
        )
    counts = (
        occurrences.groupBy(
            window("review_time", f"{WINDOW_MINUTES} minutes"), "keyword"
        )
        .agg(count("*").alias("occurrences"))
        .select(col("window.start").alias("window_start"), "keyword", "occurrences")
    )

    def select_top_k(df: DataFrame) -> DataFrame:
        return top_k_per_group(df, ["window_start"], k, frequency_order())

    # Counts never decrease, so a keyword in a window's top k was also in the top k of the updated
    # keywords in the batch that last updated it. Storing each batch's top k is therefore enough.
    ranking_job = upsert_to_table(
        counts, ["window_start", "keyword"], path, select=select_top_k
    ).presented(select_top_k)
    rejected = with_intake_status(records).filter(~is_on_time)
    quarantine_job = append_to_table(
        rejected.select(*records.columns, "status"), f"{path}/set_aside"
    )
    return StreamJob([*ranking_job.sinks, *quarantine_job.sinks], ranking_job.read)


def sliding_ratings(
    records: DataFrame,
    path: str,
    length: str = "15 minutes",
    slide: str = "5 minutes",
    lateness: str | None = None,
) -> StreamJob:
    """Maintain the mean rating per sliding window for each valid business ID.

    Late reviews are always counted, unless ``lateness`` sets a watermark to bound the state.
    """
    reviews = decode_records(records, ["business_id", "stars", "date"])
    rated_reviews = filter_dated_reviews(
        filter_valid_reviews(reviews).filter(col("stars").isNotNull())
    )
    if lateness:
        rated_reviews = rated_reviews.withWatermark("review_time", lateness)
    ratings = (
        rated_reviews.groupBy("business_id", window("review_time", length, slide))
        .agg(count("*").alias("review_count"), avg("stars").alias("avg_rating"))
        .select(
            "business_id",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "review_count",
            "avg_rating",
        )
    )
    return upsert_to_table(ratings, ["business_id", "window_start"], path)


def keyword_bursts(
    records: DataFrame,
    stop_words: StopWords,
    path: str,
    min_mentions: int = 3,
    lookback_windows: int = 12,
) -> StreamJob:
    """Detect keywords with more mentions in a five-minute window than in the previous ``lookback_windows`` combined.

    Event time is bucketed into spans of one lookback period. The state for a keyword and span holds the
    window counts of that span and the previous one, which is all that burst detection needs. A late review
    therefore updates every affected window without reading earlier results.
    """
    window_no = col("window_no")
    slot = col("slot")
    mentions = explode_keywords(
        filter_dated_reviews(decode_records(records, ["text", "date"])),
        stop_words,
        period_index(col("review_time"), WINDOW_MINUTES).alias("window_no"),
        distinct=True,
    )
    span_index = floor_div(window_no, lookback_windows)
    first_window = (col("span") - 1) * lookback_windows
    span_counts = (
        mentions.withColumn("span", explode(array(span_index, span_index + 1)))
        .withColumn("slot", window_no - first_window)
        .groupBy("keyword", "span")
        .agg(
            array(
                *(count_if(slot == index) for index in range(2 * lookback_windows))
            ).alias("counts")
        )
    )
    lookback_counts = F.slice("counts", slot + 1 - lookback_windows, lookback_windows)
    candidates = (
        span_counts.select("*", posexplode("counts").alias("slot", "mentions"))
        .filter((slot >= lookback_windows) & (col("mentions") >= min_mentions))
        .select(
            period_start(first_window + slot, WINDOW_MINUTES).alias("window_start"),
            "keyword",
            "mentions",
            aggregate(
                lookback_counts, lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("previous_mentions"),
        )
    )
    # A late review can invalidate a burst, so store all candidates and filter them at read time.
    return upsert_to_table(candidates, ["window_start", "keyword"], path).presented(
        lambda df: df.filter(col("mentions") > col("previous_mentions"))
    )


def complaint_spells(records: DataFrame, path: str, gap_minutes: int = 10) -> StreamJob:
    """Sessionize bad reviews for each valid business ID, starting a new session after a gap over ``gap_minutes``.

    Spark's session windows would drop very late reviews and not emit open sessions. Instead, the
    stream keeps one row per business and time slot of ``gap_minutes``. Reviews in a slot always belong
    to the same session, so only adjacent slots need to be merged at read time.
    """
    reviews = decode_records(records, ["business_id", "text", "date"])
    complaints = filter_dated_reviews(
        filter_valid_reviews(reviews).filter(review_class(col("text")) == "bad")
    )
    slots = complaints.groupBy(
        "business_id", period_index(col("review_time"), gap_minutes).alias("slot")
    ).agg(
        F.min("review_time").alias("first_time"),
        F.max("review_time").alias("last_time"),
        count("*").alias("bad_reviews"),
    )

    def sessionize(df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("business_id").orderBy("slot")
        gap_micros = unix_micros("first_time") - unix_micros(
            lag("last_time").over(window_spec)
        )
        return (
            df.withColumn("starts_spell", gap_micros > gap_minutes * MICROS_PER_MINUTE)
            .withColumn("spell", count_if("starts_spell").over(window_spec))
            .groupBy("business_id", "spell")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                *sum_columns("bad_reviews"),
            )
            .drop("spell")
        )

    return upsert_to_table(slots, ["business_id", "slot"], path).presented(sessionize)
