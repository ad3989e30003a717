"""Tests for reads, writes and shuffles during incremental refresh. All reviews and malformed lines are synthetic."""

import random
from unittest.mock import patch

from pyspark.sql.functions import udf

from starsift.jobs.refresh_analysis import IncrementalAnalysis
from starsift.sources.keyed_table import AdditiveTable
from tests.building import line, make_lines, reviews, table
from tests.comparing import assert_same_rows, get_executed_plan, measure_shuffle_bytes


def test_single_version_reviews_are_not_shuffled(
    spark, configure, lexicon, stop_words, out
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(7)
    base_review = {
        "business_id": "b",
        "stars": 5.0,
        "text": "good tea",
        "date": "2020-01-01",
    }
    # No analysis reads user_id, so its large values only affect shuffle size when full rows are shuffled.
    rows = [
        {**base_review, "review_id": f"r{i}", "user_id": rng.randbytes(1000).hex()}
        for i in range(2000)
    ]
    history = reviews(
        spark, [*rows, rows[0], {**rows[1], "stars": 4.0, "date": "2021-01-01"}]
    )
    dump = [
        {**rows[2], "stars": 1.0, "date": "2022-01-01"},
        {**rows[3], "stars": 1.0, "date": "2019-01-01"},
        rows[4],
        {**base_review, "review_id": "new"},
        *(
            {**base_review, "review_id": "twice", "stars": stars}
            for stars in (3.0, 2.0)
        ),
    ]
    analysis = IncrementalAnalysis(
        spark, f"{out}/table", f"{out}/store", lexicon, stop_words
    )

    user_id_bytes = sum(len(row["user_id"]) for row in rows)
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: analysis.merge_history(history))
        < user_id_bytes / 10
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: analysis.merge_dump(make_lines(spark, dump))
        )
        < user_id_bytes / 10
    )

    stars = {row["review_id"]: 5.0 for row in rows} | {
        "r1": 4.0,
        "r2": 1.0,
        "new": 5.0,
        "twice": 2.0,
    }
    assert_same_rows(
        analysis.reviews.read().select("review_id", "stars"), stars.items()
    )
    stored = {
        (row.analysis_type, row.key): float(row.value)
        for row in analysis.store.read().collect()
    }
    assert (stored["avg_rating", "b"], stored["keywords", "tea"]) == (
        sum(stars.values()) / len(stars),
        len(stars),
    )


def test_dump_and_totals_are_each_scanned_once(spark, lexicon, stop_words, out):
    lines_read = spark.sparkContext.accumulator(0)
    count_reads = udf(lambda value: lines_read.add(1) or value).asNondeterministic()
    dump = make_lines(
        spark,
        [{"review_id": "r", "text": "good tea"}, {"text": "no id"}, "{broken", " "],
    )
    analysis = IncrementalAnalysis(
        spark, f"{out}/table", f"{out}/store", lexicon, stop_words
    )
    with patch.object(analysis.store, "put") as mock_put:
        analysis.merge_dump(dump.withColumn("value", count_reads("value")))
    assert lines_read.value == 4
    assert (
        get_executed_plan(mock_put.call_args.args[0]).count(
            "ReadSchema: struct<business_id"
        )
        == 1
    )


def test_edge_case_loads_upsert_only_affected_items(spark, lexicon, stop_words, out):
    def make_review(review_id, stars, year):
        return {
            "review_id": review_id,
            "stars": stars,
            "date": year and f"{year}-01-01",
        }

    analysis = IncrementalAnalysis(
        spark, f"{out}/table", f"{out}/store", lexicon, stop_words
    )
    history = [
        make_review("kept", 5.0, 2019),
        make_review("moved", 4.0, 2020),
        make_review("undated", None, None),
        {},
    ]
    analysis.merge_history(reviews(spark, history * 2))
    dump = [
        make_review("moved", 1.0, 2021),
        make_review("moved", 1.0, 2021),
        make_review("", 3.0, 2021),
        "{broken",
        "",
    ]
    for load in (dump, [], dump):
        analysis.merge_dump(make_lines(spark, load))
    assert_same_rows(
        analysis.store.read().select("analysis_type", "key", "value", "put_no"),
        [
            ("avg_rating", "None", "3.0", 2),
            ("sentiment", "None", "0.0", 2),
            ("temporal_trends", "None_2019", "5.0", 1),
            ("temporal_trends", "None_2021", "1.0", 2),
            ("temporal_trends", "None_None", None, 1),
        ],
    )
    assert spark.read.parquet(f"{out}/table/quarantined_rows").count() == 2
    assert_same_rows(
        spark.read.parquet(f"{out}/table/quarantined_lines").drop("load"),
        [(3, line(dump[2]), "no_review_id"), (4, "{broken", "malformed")],
    )


def test_affected_totals_are_complete_before_and_after_compaction(spark, out):
    schema = "shop string, year int, n bigint"
    totals = AdditiveTable(spark, out, schema, ["shop", "year"], merge_after=2)

    def upsert_and_get_affected(*rows):
        totals.upsert(table(spark, schema, rows))
        return totals.last_touched("shop")

    initial_rows = [(None, 1, 5), (None, 2, 7), ("b", 1, 9)]
    assert_same_rows(
        upsert_and_get_affected(*initial_rows), [(*row, True) for row in initial_rows]
    )
    assert_same_rows(
        upsert_and_get_affected((None, 2, -7)),
        [(None, 1, 5, False), (None, 2, 0, True)],
    )
    assert_same_rows(
        upsert_and_get_affected(("b", 1, 1)),
        [(None, 1, 5, True), (None, 2, 0, True), ("b", 1, 10, True)],
    )
