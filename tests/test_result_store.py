"""Tests for keyed tables, the result store and conversion of results to key-value items."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from starsift.operators.keyed_results import union_keyed_items, reconcile_ratings
from starsift.schemas import ITEM_SCHEMA, PUT_SCHEMA
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.result_store import ResultStore
from tests.building import reviews, table
from tests.comparing import assert_same_rows, collect_rows

KEY_VALUE_SCHEMA = "key string, value int"


def test_upsert_keeps_latest_values_across_compactions(spark, out):
    keyed_table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"], merge_after=2)
    expected = {}
    assert collect_rows(keyed_table.read()) == []
    for updates in [
        {"a": 1, "b": 2, None: 3},
        {"a": 4, "": 5},
        {None: None},
        {},
        {"b": 6},
    ]:
        snapshot = keyed_table.read()
        expected_snapshot = dict(expected)
        keyed_table.upsert(table(spark, KEY_VALUE_SCHEMA, updates.items()))
        expected.update(updates)
        assert dict(collect_rows(keyed_table.read())) == expected
        assert dict(collect_rows(snapshot)) == expected_snapshot
    assert keyed_table.superseded_folders() == [
        f"{out}/version={version}" for version in range(4)
    ]
    assert_same_rows(
        keyed_table.lookup(table(spark, "key string", [["a"], ["a"], [None], ["z"]])),
        [("a", 4), (None, None)],
    )


def test_failed_upsert_leaves_table_unchanged(spark, out):
    keyed_table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"])
    keyed_table.upsert(
        table(spark, KEY_VALUE_SCHEMA, [("a", 1)]), load="2025/01: a.json"
    )
    failing_df = (
        spark.range(8)
        .toDF("key")
        .withColumn("value", when(col("key") == 7, raise_error("lost")))
    )
    with pytest.raises(PySparkException):
        keyed_table.upsert(failing_df, load="second")
    assert keyed_table.has_load("2025/01: a.json") and not keyed_table.has_load(
        "second"
    )
    keyed_table.upsert(table(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    assert_same_rows(keyed_table.read(), [("a", 1), ("b", 2)])


def test_keeps_highest_put_no_regardless_of_load_order(spark, out):
    newer_puts = table(
        spark,
        PUT_SCHEMA,
        [
            (9, "t", "a", None),
            (9, "t", "a", None),
            (7, "t", "a", "7"),
            (8, "u", "a", ""),
        ],
    )
    store = ResultStore(spark, out)
    for puts in (
        newer_puts,
        table(spark, PUT_SCHEMA, [(1, "t", "a", "old"), (2, "t", "A", "2")]),
        newer_puts,
    ):
        store.apply_log(puts)
    assert_same_rows(
        store.read().drop("batch_no"),
        [("t", "a", None, 9), ("u", "a", "", 8), ("t", "A", "2", 2)],
    )

    ResultStore(spark, out).put(
        table(spark, ITEM_SCHEMA, [("t", "a", "fresh")]), batch_no=0
    )
    assert ("t", "a", "fresh", 10, 0) in collect_rows(store.read())


def test_last_write_wins_across_store_instances(spark, out):
    store_a = ResultStore(spark, out)
    store_b = ResultStore(spark, out)
    for store, value in (
        (store_a, "1"),
        (store_b, "2"),
        (store_b, "3"),
        (store_a, "last"),
    ):
        store.put(table(spark, ITEM_SCHEMA, [("t", "a", value), ("t", "b", value)]))
    store_b.put(table(spark, ITEM_SCHEMA, [("t", "b", None)]), removed=True)
    assert collect_rows(store_a.read().select("key", "value")) == [("a", "last")]


def test_composite_keys_format_nulls_and_utc_timestamps(spark):
    results = {
        "temporal_trends": table(
            spark,
            "business_id string, year int, avg_rating double",
            [("a_1", None, None)],
        ),
        "trending_keywords": table(
            spark,
            "window_start timestamp, keyword string, occurrences bigint",
            [(datetime(2020, 1, 1, 10), "tea", 3)],
        ),
    }
    assert_same_rows(
        union_keyed_items(results),
        [
            ("temporal_trends", "a_1_None", None),
            ("trending_keywords", "2020-01-01 10:00:00_tea", "3"),
        ],
    )


def test_reconciliation(spark):
    stored_ratings = {
        "same": "4.0000005",
        "off": "4.1",
        "None": "nan",
        "junk": "n/a",
        "gone": "1",
    }
    items = table(
        spark,
        ITEM_SCHEMA,
        [
            *(("avg_rating", *item) for item in stored_ratings.items()),
            ("sentiment", "new", "4"),
        ],
    )
    current_reviews = reviews(
        spark,
        [
            *(
                {"business_id": business_id, "stars": 4.0}
                for business_id in ("same", "off", "junk", "new")
            ),
            {},
        ],
    )
    assert dict(
        collect_rows(reconcile_ratings(items, current_reviews).select("key", "status"))
    ) == {
        "same": "current",
        "None": "current",
        "off": "stale",
        "junk": "stale",
        "gone": "orphaned",
        "new": "missing",
    }
