"""Queries that run a streaming job to completion over the recorded stream.

Jobs with per-batch output use `replay` to reproduce the recorded micro-batches. The others
read the recording directly, since their results do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.keyed_results import with_numeric_values
from starsift.operators.keywords import trending_order
from starsift.operators.ranking import top_k_per_group
from starsift.plans import sql_fragments as sql
from starsift.sources.data_folder import DataFolder
from starsift.streaming import edits, intake, per_batch, running, windows
from starsift.streaming.job import StreamJob
from starsift.streaming.replay import replay
from starsift.workspace import create_scratch_folder

_NAMED_STREAM = f"(SELECT * FROM {sql.PARSED_STREAM} WHERE business_id <> '')"
_DATED_STREAM = f"(SELECT * FROM {sql.with_time_columns(sql.PARSED_STREAM)} WHERE review_time IS NOT NULL)"


def _run_replay(
    data: DataFolder, job_factory: Callable[..., StreamJob], *job_args: object
) -> DataFrame:
    """Run ``job_factory(records_df, *job_args, output_dir)`` over the recorded micro-batches."""
    output_dir = create_scratch_folder(data.spark, "stream").path
    return replay(
        data.recorded_stream(),
        lambda records_df: job_factory(records_df, *job_args, output_dir),
    )


def _run_backfill(
    data: DataFolder, job_factory: Callable[..., StreamJob], *job_args: object
) -> DataFrame:
    """Run ``job_factory(records_df, *job_args, output_dir)`` directly over the recorded stream's files."""
    return job_factory(
        data.review_stream(),
        *job_args,
        create_scratch_folder(data.spark, "stream").path,
    ).catch_up()


def decode_review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's payload into the nine review fields."""
    return _run_backfill(DataFolder(spark, data_dir), intake.decoded_reviews)


DECODE_REVIEW_STREAM_SQL = (
    f"SELECT sequence_no, malformed, {sql.REVIEW_COLUMNS} FROM {sql.PARSED_STREAM}"
)


def stream_batch_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens in five-minute windows and return the top five counts per micro-batch."""
    counts_df = _run_replay(
        DataFolder(spark, data_dir), per_batch.single_analysis, "trending_keywords"
    )
    return top_k_per_group(counts_df, ["batch_no"], 5, trending_order())


STREAM_BATCH_TRENDING_SQL = f"""
SELECT batch_no,
    row_number() OVER (PARTITION BY batch_no ORDER BY count(*) DESC, window_start, keyword)::INT AS position,
    window_start, window_start + INTERVAL 5 MINUTE AS window_end, keyword, count(*) AS occurrences
FROM {sql.explode_tokens(_DATED_STREAM)}
GROUP BY batch_no, window_start, keyword
QUALIFY position <= 5
"""


def stream_batch_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per business within each micro-batch."""
    return _run_replay(
        DataFolder(spark, data_dir), per_batch.single_analysis, "realtime_ratings"
    )


STREAM_BATCH_RATINGS_SQL = f"SELECT batch_no, business_id, avg(stars) AS avg_rating FROM {sql.PARSED_STREAM} GROUP BY ALL"


def stream_batch_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count good, bad and neutral reviews per business within each micro-batch."""
    return _run_replay(
        DataFolder(spark, data_dir), per_batch.single_analysis, "sentiment_counts"
    )


STREAM_BATCH_CLASS_COUNTS_SQL = f"""
SELECT batch_no, business_id, review_class, count(*) AS review_count FROM {sql.classed(sql.PARSED_STREAM)} GROUP BY ALL
"""


def stream_review_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch's three analyses into the result store and return its final contents."""

    def create_job(records_df: DataFrame, output_dir: str) -> StreamJob:
        return per_batch.review_analysis(
            records_df,
            f"{output_dir}/csv",
            f"{output_dir}/store",
            f"{output_dir}/checkpoint",
        )

    return with_numeric_values(
        _run_replay(DataFolder(spark, data_dir), create_job).drop("put_no")
    )


STREAM_BATCH_ITEMS_SQL = f"""
WITH named AS (SELECT * REPLACE (coalesce(business_id, 'None') AS business_id) FROM {sql.classed(sql.PARSED_STREAM)})
SELECT batch_no, 'realtime_ratings' AS analysis_type, business_id AS key, avg(stars) AS value FROM named GROUP BY ALL
UNION ALL
SELECT batch_no, 'sentiment_counts', business_id || '_' || review_class, count(*) FROM named GROUP BY ALL
UNION ALL
SELECT batch_no, 'trending_keywords', strftime(window_start, '%Y-%m-%d %H:%M:%S_') || keyword, occurrences
FROM ({STREAM_BATCH_TRENDING_SQL})
"""

STREAM_REVIEW_ANALYSIS_SQL = f"""
SELECT analysis_type, key, value, batch_no FROM ({STREAM_BATCH_ITEMS_SQL})
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY analysis_type, key)
"""


def stream_rating_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag businesses whose micro-batch rating is at least one star below their historical average."""
    data = DataFolder(spark, data_dir)
    return _run_replay(data, per_batch.rating_alerts, data.reviews())


STREAM_RATING_ALERTS_SQL = f"""
SELECT batch_no, business_id, n AS batch_reviews, total / n AS batch_rating, past_total / past_n AS history_rating
FROM (SELECT batch_no, business_id, count(stars) AS n, sum(stars) AS total FROM {_NAMED_STREAM} GROUP BY ALL)
JOIN (SELECT business_id, count(stars) AS past_n, sum(stars) AS past_total FROM reviews GROUP BY ALL)
    USING (business_id)
WHERE n >= 2 AND past_n >= 5 AND (total + n) * past_n <= past_total * n
"""


def stream_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each micro-batch's records by status: malformed, undated, early, late or on time."""
    return _run_replay(DataFolder(spark, data_dir), intake.intake_audit)


STREAM_INTAKE_AUDIT_SQL = f"""
SELECT batch_no,
    CASE WHEN malformed THEN 'malformed' WHEN review_time IS NULL THEN 'undated'
        WHEN review_time > arrived_at THEN 'early'
        WHEN review_time < arrived_at - INTERVAL 10 MINUTE THEN 'late' ELSE 'on_time' END AS status,
    count(*) AS records, sum(octet_length(data))::BIGINT AS payload_bytes,
    floor(max(epoch_us(arrived_at) - epoch_us(review_time)) / 1e6)::BIGINT AS max_delay_seconds
FROM {sql.with_time_columns(sql.PARSED_STREAM)}
GROUP BY ALL
"""


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate well-formed payloads, keeping the sequence number of an arbitrary delivery of each."""
    reviews_df = _run_replay(DataFolder(spark, data_dir), intake.drop_redeliveries)
    return reviews_df.select(
        "payload_digest", "review_id", "business_id", "stars", "sequence_no"
    )


def stream_running_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's all-time rating across historical and streamed reviews."""
    data = DataFolder(spark, data_dir)
    return _run_replay(data, running.running_ratings, data.reviews())


STREAM_RUNNING_RATINGS_SQL = f"""
SELECT business_id, count(*) AS review_count, count(sequence_no) AS live_reviews, avg(stars) AS avg_rating,
    avg(stars) FILTER (sequence_no IS NOT NULL) AS live_rating
FROM (SELECT * FROM reviews UNION ALL BY NAME SELECT * FROM {sql.PARSED_STREAM})
GROUP BY business_id
"""


def stream_running_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's mean sentiment score and sentiment band over the stream."""
    data = DataFolder(spark, data_dir)
    return _run_replay(data, running.running_sentiment, data.lexicon())


STREAM_RUNNING_SENTIMENT_SQL = f"""
SELECT business_id, count(*) AS review_count, {sql.MEAN_SENTIMENT} AS avg_sentiment, {sql.sentiment_band("avg_sentiment")} AS band
FROM {sql.with_sentiment_points(sql.PARSED_STREAM)}
GROUP BY business_id
"""


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business ratings from the latest version of each review, ignoring duplicate deliveries."""
    return _run_replay(DataFolder(spark, data_dir), edits.current_ratings)


STREAM_CURRENT_RATINGS_SQL = f"""
SELECT business_id, count(*) AS review_count, avg(stars) AS avg_rating
FROM (
    SELECT * FROM {sql.with_time_columns(sql.PARSED_STREAM)} WHERE review_id <> ''
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_time DESC NULLS LAST, sequence_no DESC) = 1)
GROUP BY business_id
"""


def stream_keyword_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords by cumulative count after each micro-batch."""
    data = DataFolder(spark, data_dir)
    return _run_replay(data, running.keyword_leaderboard, data.stop_words())


STREAM_KEYWORD_LEADERBOARD_SQL = f"""
SELECT batches.batch_no,
    row_number() OVER (PARTITION BY batches.batch_no ORDER BY count(*) DESC, keyword)::INT AS position,
    keyword, count(*) AS occurrences
FROM (SELECT DISTINCT batch_no FROM review_stream) batches
JOIN {sql.explode_keywords(sql.PARSED_STREAM)} seen ON seen.batch_no <= batches.batch_no
GROUP BY batches.batch_no, keyword
QUALIFY position <= 10
"""


def stream_approx_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per business."""
    return _run_backfill(DataFolder(spark, data_dir), running.approx_reviewers)


def stream_window_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five keywords per five-minute tumbling window, counting only on-time records."""
    data = DataFolder(spark, data_dir)
    return _run_backfill(data, windows.window_top_keywords, data.stop_words())


STREAM_WINDOW_TOP_KEYWORDS_SQL = f"""
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, keyword)::INT AS position,
    keyword, count(*) AS occurrences
FROM {sql.explode_keywords(_DATED_STREAM)}
WHERE review_time BETWEEN arrived_at - INTERVAL 10 MINUTE AND arrived_at
GROUP BY window_start, keyword
QUALIFY position <= 5
"""


def stream_keyword_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect keywords with more mentions in a five-minute window than in the entire preceding hour."""
    data = DataFolder(spark, data_dir)
    return _run_backfill(data, windows.keyword_bursts, data.stop_words())


STREAM_KEYWORD_BURSTS_SQL = f"""
SELECT window_start, keyword, count(*) AS mentions,
    coalesce(sum(count(*)) OVER (
        PARTITION BY keyword ORDER BY window_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 5 MINUTE PRECEDING), 0)::BIGINT AS previous_mentions
FROM {sql.explode_keywords(_DATED_STREAM, distinct=True)}
GROUP BY window_start, keyword
QUALIFY mentions >= 3 AND mentions > previous_mentions
"""


def stream_sliding_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's mean rating over a fifteen-minute window that slides every five minutes."""
    return _run_backfill(DataFolder(spark, data_dir), windows.sliding_ratings)


STREAM_SLIDING_RATINGS_SQL = f"""
SELECT business_id, opens AS window_start, opens + INTERVAL 15 MINUTE AS window_end, count(*) AS review_count,
    avg(stars) AS avg_rating
FROM (SELECT *, window_start - to_minutes(unnest([0, 5, 10])) AS opens FROM {_DATED_STREAM})
WHERE business_id <> '' AND stars IS NOT NULL
GROUP BY business_id, opens
"""


def stream_complaint_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each business's bad reviews into session windows with a maximum gap of ten minutes."""
    return _run_backfill(DataFolder(spark, data_dir), windows.complaint_spells)


STREAM_COMPLAINT_SPELLS_SQL = f"""
SELECT business_id, min(review_time) AS first_time, max(review_time) AS last_time, count(*) AS bad_reviews
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY business_id ORDER BY review_time) AS spell
    FROM (
        SELECT *,
            review_time > lag(review_time) OVER (PARTITION BY business_id ORDER BY review_time) + INTERVAL 10 MINUTE
                AS starts
        FROM {sql.classed(_DATED_STREAM)}
        WHERE business_id <> '' AND review_class = 'bad'))
GROUP BY business_id, spell
"""
