"""Tests for streaming jobs across micro-batches, restarts and replays."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starsift.schemas import RECORDING_SCHEMA
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.record_streams import read_connector
from starsift.streaming import edits, intake, per_batch, running, windows
from starsift.streaming.job import BatchLog, StreamJob, for_each_batch
from starsift.streaming.replay import Replay
from tests.building import (
    NOON,
    StreamInputFolder,
    read_folder_lines,
    make_recording,
    reviews,
)
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows


@pytest.fixture
def inbox(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(spark, tmp_path / "inbox")


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_review(business_id="a", stars=None, text=None, minutes=None, **fields) -> dict:
    date = None if minutes is None else str(minutes_after_noon(minutes))
    return {
        "business_id": business_id,
        "stars": stars,
        "text": text,
        "date": date,
        **fields,
    }


def delete_last_commit(path: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(path, "checkpoint", "commits")
    last_batch_no = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in commits_dir.iterdir():
        if file.name.lstrip(".").split(".")[0] == str(last_batch_no):
            file.unlink()


def test_batches_are_independent_and_resume_after_failure(spark, out):
    batches = {
        2: [
            make_review("a", 1, "bad", 0),
            make_review("a", 2),
            make_review("b", 4),
            b"\xff",
        ],
        5: [make_review("a", 5, "good", -60)],
        10: [make_review("b")],
    }
    replay = Replay(make_recording(spark, batches), f"{out}/replay")
    seen_batches = []

    def fail_once(batch_no: int) -> None:
        seen_batches.append(batch_no)
        if seen_batches == [2, 5]:
            raise InterruptedError

    def make_job() -> StreamJob:
        return per_batch.review_analysis(
            replay.records, f"{out}/csv", f"{out}/store", f"{out}/saved", fail_once
        )

    with pytest.raises(StreamingQueryException):
        replay.run(make_job())
    replay.run(make_job())
    store_df = replay.run(make_job())

    assert seen_batches == [2, 5, 5, 10]
    assert read_folder_lines(f"{out}/csv/realtime_ratings/batch_2") == [
        "None,",
        "a,1.5",
        "b,4.0",
    ]
    assert read_folder_lines(f"{out}/csv/sentiment_counts/batch_5") == ["a,good,1"]
    assert read_folder_lines(f"{out}/csv/trending_keywords/batch_5") == [
        "2025-01-11T11:00:00.000Z,2025-01-11T11:05:00.000Z,good,1"
    ]
    assert per_batch.read_batch_items(spark, f"{out}/csv").count() == 13
    assert_same_rows(
        store_df.filter("analysis_type != 'sentiment_counts'").select(
            "key", "value", "batch_no"
        ),
        [
            ("a", "5.0", 5),
            ("b", None, 10),
            ("None", None, 2),
            ("2025-01-11 12:00:00_bad", "1", 2),
            ("2025-01-11 11:00:00_good", "1", 5),
        ],
    )


def test_empty_batches_are_skipped(inbox, out):
    job = per_batch.single_analysis(inbox.records, "realtime_ratings", out)
    inbox.add()
    assert collect_rows(job.catch_up()) == []
    inbox.add(make_review("", 2), make_review(None, 3), make_review("a ", 4))
    assert_same_rows(job.catch_up(), [(1, "", 2.0), (1, None, 3.0), (1, "a ", 4.0)])
    assert [folder.name for folder in Path(out, "realtime_ratings").iterdir()] == [
        "batch_1"
    ]


def test_reads_from_arbitrary_connector(spark, out):
    records = read_connector(
        spark, "rate-micro-batch", {"rowsPerBatch": "2"}, {"value": "data"}
    )
    payloads = []
    sink = for_each_batch(
        records,
        out,
        lambda batch_df, _: payloads.extend(row.data for row in batch_df.collect()),
    )
    StreamJob([sink], read=lambda: None).catch_up()
    assert sorted(payloads) == [0, 1]


def test_alerts_compare_exact_fractions_and_are_logged_once(spark, inbox, out):
    history_stars = {
        "a": [4, 4, 5] * 2,
        "b": [4, 4, 5] * 2,
        "c": [5] * 9,
        "new": [5] * 4,
    }
    history_df = reviews(
        spark,
        [
            make_review(business_id, float(value))
            for business_id, values in history_stars.items()
            for value in values
        ],
    )
    batch_stars = {"a": [3, 3, 4, None], "b": [3, 4], "c": [1], "new": [1, 1]}
    inbox.add(
        *(
            make_review(business_id, value)
            for business_id, values in batch_stars.items()
            for value in values
        )
    )
    job = per_batch.rating_alerts(inbox.records, history_df, out)
    job.catch_up()
    delete_last_commit(out)
    assert_same_rows(job.catch_up(), [(0, "a", 3, 10 / 3, 13 / 3)])


def test_alerts_avoid_rounding_overflow_and_history_shuffle(
    spark, inbox, out, monkeypatch
):
    cases = {
        "just above": ([4.0] * 5, [3.0000002, 3]),
        "one bit above": ([4.0] * 5, [math.nextafter(3, 4), 3, 3, 3]),
        "a trace above": ([1.0] * 5, [5e-324, 0]),
        "exactly below": ([1.0] * 5, [0, -0.0]),
        "huge": ([1e18, 4.0, 4.0, 4.0, 4.0], [5, 5]),
        "beyond doubles": ([1.7e308] * 5, [1.6e308] * 2),
        "cancelled": ([1e300, 10.0, -1e300, 5.0, 5.0], [3, 3]),
    }
    history_df = reviews(
        spark,
        [
            make_review(name, value)
            for name, (history_stars, _) in cases.items()
            for value in history_stars
        ],
    )
    inbox.add(
        *(
            make_review(name, value)
            for name, (_, batch_stars) in cases.items()
            for value in batch_stars
        )
    )
    plans, original_write = [], BatchLog.write
    monkeypatch.setattr(
        BatchLog,
        "write",
        lambda log, df, batch_no: plans.append(get_executed_plan(df))
        or original_write(log, df, batch_no),
    )
    alerts_df = per_batch.rating_alerts(inbox.records, history_df, out).catch_up()
    expected = [
        ("exactly below", 1.0),
        ("huge", 2e17),
        ("beyond doubles", 1.7e308),
        ("cancelled", 4.0),
    ]
    assert_same_rows(alerts_df.select("business_id", "history_rating"), expected)
    assert "ShuffledHashJoin" in plans[0] and plans[0].count("Exchange") == 2


def test_intake_audit(spark, inbox, out):
    inbox.add(
        b"\xff",
        "{}",
        *(make_review(minutes=minutes) for minutes in (0.001, 0, -10, -10.001)),
    )
    audit_df = intake.intake_audit(inbox.records, out).catch_up()
    assert_same_rows(
        audit_df.select("status", "records", "max_delay_seconds"),
        [
            ("malformed", 1, None),
            ("undated", 1, None),
            ("early", 1, -1),
            ("on_time", 2, 600),
            ("late", 1, 600),
        ],
    )
    assert collect_rows(
        spark.read.parquet(f"{out}/quarantine/batch_0").select("sequence_no", "data")
    ) == [(1, b"\xff")]


def test_redeliveries_are_deduplicated_across_restarts(inbox, out):
    original = '{"review_id":"r","stars":1}'
    edited = '{"review_id":"r","stars":2}'
    inbox.add(original, original, "{broken")
    intake.drop_redeliveries(inbox.records, out).catch_up()
    inbox.add(original, edited, "{}")
    rows_by_stars = {
        row.stars: row
        for row in intake.drop_redeliveries(inbox.records, out).catch_up().collect()
    }
    assert intake.drop_redeliveries(inbox.records, out).read().count() == 3
    assert (rows_by_stars[1].sequence_no, rows_by_stars[2].sequence_no) in (
        (1, 5),
        (2, 5),
    )
    assert (
        rows_by_stars[None].payload_digest
        == "44136fa355b3678a1146ad16f7e8649e94fb4fc21fe77e8310c060f61caaff8a"
    )


def test_running_ratings_are_idempotent_on_batch_replay(spark, inbox, out):
    history_df = reviews(
        spark, [make_review("a", 1.0), make_review("a"), make_review("old", 2.0)]
    )
    inbox.add(make_review("a", 3), "{broken")
    running.running_ratings(inbox.records, history_df, out).catch_up()
    delete_last_commit(out)
    inbox.add(make_review("a", 5), make_review("", 4))
    assert_same_rows(
        running.running_ratings(inbox.records, history_df, out).catch_up(),
        [
            ("a", 4, 2, 3.0, 4.0),
            ("old", 1, 0, 2.0, None),
            (None, 1, 1, None, None),
            ("", 1, 1, 4.0, 4.0),
        ],
    )


def test_repeat_reviewer_is_counted_once(inbox, out):
    rows = [make_review(user_id=f"u{i}") for i in range(5000)]
    inbox.add(
        *rows,
        make_review("b", user_id=""),
        make_review("b"),
        make_review("", user_id="u"),
    )
    initial_estimates = dict(
        collect_rows(
            running.approx_reviewers(inbox.records, out).catch_up().drop("review_count")
        )
    )
    inbox.add(*rows[:2000])
    updated_df = running.approx_reviewers(inbox.records, out).catch_up()
    assert initial_estimates["a"] == pytest.approx(5000, rel=0.05)
    assert_same_rows(updated_df, [("a", 7000, initial_estimates["a"]), ("b", 2, 0)])


def test_leaderboard_retains_counts_outside_top_k(spark, stop_words, out):
    batches = {
        0: [make_review(text="tea tea tea soup soup cake")],
        1: [make_review(text="the")],
        7: [make_review(text="cake " * 3)],
    }
    replay = Replay(make_recording(spark, batches), f"{out}/replay")
    assert_same_rows(
        replay.run(running.keyword_leaderboard(replay.records, stop_words, out, k=2)),
        [
            (0, 1, "tea", 3),
            (0, 2, "soup", 2),
            (1, 1, "tea", 3),
            (1, 2, "soup", 2),
            (7, 1, "cake", 4),
            (7, 2, "tea", 3),
        ],
    )


def test_leaderboard_is_idempotent_on_batch_replay(inbox, stop_words, out):
    job = running.keyword_leaderboard(inbox.records, stop_words, out, k=1)
    for text in ("tea tea", "soup", "soup soup"):
        inbox.add(make_review(text=text))
        job.catch_up()
        delete_last_commit(out)
    assert_same_rows(
        job.catch_up(), [(0, 1, "tea", 2), (1, 1, "tea", 2), (2, 1, "soup", 3)]
    )


def test_edits_replace_earlier_versions(inbox, out):
    job = edits.current_ratings(inbox.records, out)
    inbox.add(
        make_review("gone", 1, minutes=0, review_id="moved"),
        make_review("a", 1e300, minutes=0, review_id="tied"),
        make_review("a", 0.1, minutes=5, review_id="settled"),
        make_review("a", 1, review_id=""),
        make_review(None, None, review_id="undated"),
    )
    job.catch_up()
    inbox.add(
        make_review("b", 5, minutes=1, review_id="moved"),
        make_review("a", 0.3, minutes=0, review_id="tied"),
        make_review("a", 1, minutes=4, review_id="settled"),
        make_review("a", 1, review_id="settled"),
        make_review(None, 2, review_id="undated"),
    )
    job.catch_up()
    delete_last_commit(out)
    assert_same_rows(job.catch_up(), [("a", 2, 0.2), ("b", 1, 5.0), (None, 1, 2.0)])


@pytest.mark.parametrize("written", [False, True], ids=["before", "after"])
def test_failure_around_upsert_does_not_double_count_edits(
    inbox, out, monkeypatch, written
):
    original_upsert = KeyedTable.upsert

    def failing_upsert(table: KeyedTable, *args) -> None:
        if written:
            original_upsert(table, *args)
        raise InterruptedError

    inbox.add(make_review("a", 1, review_id="r"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        edits.current_ratings(inbox.records, out).catch_up()
    inbox.add(make_review("a", 2, review_id="r"), make_review("a", 5, review_id="r"))
    assert collect_rows(edits.current_ratings(inbox.records, out).catch_up()) == [
        ("a", 1, 5.0)
    ]


def test_edits_update_only_affected_reviews_without_full_scan(inbox, out, monkeypatch):
    job = edits.current_ratings(inbox.records, out)
    inbox.add(*(make_review(f"b{i}", 1, review_id=str(i)) for i in range(2000)))
    job.catch_up()
    inbox.add(make_review("b7", 5, review_id="7"))
    with monkeypatch.context() as patch:
        patch.delattr(KeyedTable, "_scan")
        with job.running(availableNow=True) as [query]:
            query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1
    assert collect_rows(job.read().filter("avg_rating > 1")) == [("b7", 1, 5.0)]


@pytest.mark.parametrize(
    ("arrivals", "error"),
    [([[4], [4]], "is split over"), ([[4, 5]], "mixes the recorded")],
)
def test_rejects_split_or_mixed_recorded_batches(spark, out, arrivals, error):
    Path(out, "inbox").mkdir()
    records = spark.readStream.schema(RECORDING_SCHEMA).parquet(f"{out}/inbox")
    with pytest.raises(StreamingQueryException, match=error):
        for batch_numbers in arrivals:
            make_recording(
                spark, {batch_no: [make_review("a", 1)] for batch_no in batch_numbers}
            ).write.parquet(f"{out}/inbox", "append")
            per_batch.single_analysis(records, "realtime_ratings", out).catch_up()


def test_window_counts_span_batches(spark, inbox, stop_words, out):
    job = windows.window_top_keywords(inbox.records, stop_words, out, k=1)
    inbox.add(
        make_review(text="tea tea tea soup soup", minutes=-4),
        make_review(text="late " * 9, minutes=-11),
        "{broken",
    )
    job.catch_up()
    inbox.add(
        make_review(text="soup soup", minutes=-1),
        make_review(text="cake", minutes=0),
        make_review(text="early", minutes=1),
    )
    assert_same_rows(
        job.catch_up(),
        [(minutes_after_noon(-5), 1, "soup", 4), (minutes_after_noon(0), 1, "cake", 1)],
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/set_aside/table").select("sequence_no", "status"),
        [(2, "late"), (3, "malformed"), (6, "early")],
    )


def test_expired_windows_are_evicted_from_state(spark, inbox, stop_words, out):
    job = windows.window_top_keywords(
        inbox.records, stop_words, out, disorder_minutes=0
    )
    inbox.add(make_review(text="tea", minutes=0))
    inbox.add(make_review(text="soup", minutes=60), arrived_at=minutes_after_noon(60))
    assert_same_rows(
        job.catch_up(),
        [(minutes_after_noon(0), 1, "tea", 1), (minutes_after_noon(60), 1, "soup", 1)],
    )
    assert collect_rows(
        spark.read.format("statestore").load(f"{out}/checkpoint").select("key.keyword")
    ) == [("soup",)]


def test_sliding_windows_accept_very_late_reviews_by_default(inbox, out):
    job = windows.sliding_ratings(inbox.records, out)
    inbox.add(
        make_review("a", 1, minutes=0),
        make_review("b", 5, minutes=10_000),
        make_review("a", minutes=0),
        make_review("a", 5),
    )
    job.catch_up()
    inbox.add(make_review("a", 3, minutes=10))
    assert_same_rows(
        job.catch_up()
        .filter("business_id = 'a'")
        .select("window_start", "review_count", "avg_rating"),
        [
            (minutes_after_noon(-10), 1, 1.0),
            (minutes_after_noon(-5), 1, 1.0),
            (minutes_after_noon(0), 2, 2.0),
            (minutes_after_noon(5), 1, 3.0),
            (minutes_after_noon(10), 1, 3.0),
        ],
    )


def test_sliding_windows_drop_reviews_older_than_watermark(inbox, out):
    job = windows.sliding_ratings(inbox.records, out, lateness="1 hour")
    inbox.add(make_review("a", 1, minutes=0))
    job.catch_up()
    inbox.add(
        make_review("late", 1, minutes=-30), make_review("too late", 1, minutes=-600)
    )
    assert {row.business_id for row in job.catch_up().collect()} == {"a", "late"}


def test_late_mentions_can_retract_keyword_burst(inbox, stop_words, out):
    job = windows.keyword_bursts(inbox.records, stop_words, out)
    inbox.add(
        *[make_review(text="tea soup soup", minutes=7)] * 3,
        *[make_review(text="tea soup", minutes=-56)] * 2,
    )
    assert_same_rows(
        job.catch_up(),
        [(minutes_after_noon(5), "tea", 3, 0), (minutes_after_noon(5), "soup", 3, 0)],
    )
    inbox.add(
        make_review(text="tea soup", minutes=-55),
        make_review(text="tea", minutes=-20),
        make_review(text="tea", minutes=4),
    )
    assert_same_rows(job.catch_up(), [(minutes_after_noon(5), "soup", 3, 1)])


def test_late_complaint_merges_two_session_windows(inbox, out):
    job = windows.complaint_spells(inbox.records, out)
    inbox.add(
        *(make_review(text="bad", minutes=minutes) for minutes in (1, 21, 21, 31.01)),
        make_review(text="good", minutes=11),
    )
    assert job.catch_up().count() == 3
    inbox.add(make_review(text="slow", minutes=11))
    assert_same_rows(
        job.catch_up(),
        [
            ("a", minutes_after_noon(1), minutes_after_noon(21), 4),
            ("a", minutes_after_noon(31.01), minutes_after_noon(31.01), 1),
        ],
    )
