"""Scalability tests: column pruning, shuffle counts, no row-wise Python UDFs, and skew handling."""

import re
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starsift.models.matrices import overlap_matrix, sparse_matrix, sum_by_key
from starsift.operators.keywords import top_keywords
from starsift.operators.parsing import parse_lines
from starsift.operators.ranking import with_row_number, top_k_per_group
from starsift.operators.ratings import business_ratings
from starsift.operators.sentiment import business_sentiment
from starsift.operators.skew import Salting, salted_join
from starsift.operators.trends import yearly_ratings
from starsift.operators.versions import drop_nearby_duplicates
from starsift.plans import keywords, ratings, sentiment
from starsift.sources.data_folder import DataFolder
from starsift.workspace import (
    checkpoint_partitioned,
    materialize,
    materialized,
    get_shared_root,
)
from tests.building import make_edge_case_reviews, reviews, table
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows


@pytest.mark.parametrize(
    ("query", "columns", "shuffles"),
    [
        (ratings.business_ratings, {"business_id", "stars"}, 1),
        (ratings.yearly_ratings, {"business_id", "stars", "date"}, 1),
        (sentiment.review_sentiment, {"review_id", "business_id", "text"}, 0),
        (sentiment.business_sentiment, {"business_id", "text"}, 1),
        (sentiment.business_class_counts, {"business_id", "text"}, 1),
        (keywords.top_keywords, {"text"}, 2),
        (keywords.trending_keywords, {"text", "date"}, 1),
    ],
)
def test_core_plans_prune_columns_and_avoid_expensive_operators(
    spark, data_dir, query, columns, shuffles
):
    plan = get_executed_plan(query(spark, data_dir))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert plan.count("ENSURE_REQUIREMENTS") == shuffles
    assert not re.search("EvalPython|MapInArrow|CartesianProduct|NestedLoopJoin", plan)


def test_top_k_per_group_applies_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(sentiment.most_useful_reviews(spark, data_dir)),
    )


def test_large_top_k_applies_per_partition_limit_first(spark):
    top_k_df = top_k_per_group(
        spark.range(9000, numPartitions=3).withColumn("key", col("id") % 2),
        ["key"],
        1001,
        ["id"],
    )
    assert_same_rows(top_k_df, [(i % 2, i // 2 + 1, i) for i in range(2002)])
    assert re.search(r"hashpartitioning\(key#\d+L, _task", get_executed_plan(top_k_df))


def test_filters_do_not_duplicate_json_parsing(spark, data_dir):
    parsed = parse_lines(DataFolder(spark, data_dir).review_lines())
    assert get_executed_plan(parsed.filter("stars > 3 AND text != ''")).count(
        "from_json"
    ) == get_executed_plan(parsed).count("from_json")


def test_results_are_invariant_to_repartitioning_and_duplicated_input(
    spark, lexicon, stop_words
):
    history = reviews(spark, make_edge_case_reviews())
    duplicated = history.union(history).repartition(7)
    analyses = (
        business_ratings,
        yearly_ratings,
        lambda df: business_sentiment(df, lexicon).drop("review_count"),
        lambda df: top_keywords(df, stop_words).drop("occurrences"),
    )
    for analysis in analyses:
        assert_same_rows(
            analysis(duplicated),
            collect_rows(analysis(history.coalesce(1))),
            tolerance=0,
        )


def test_salting_splits_only_hot_keys(spark):
    pairs = [("hot" if i % 3 == 0 else f"k{i % 50}", i) for i in range(900)]
    df = table(spark, "key string, n int", pairs)
    key_counts = df.groupBy("key").count()
    salted = (
        Salting(key_counts, "key", "count", rows_per_salt=30)
        .scatter(df, by="n")
        .groupBy("key", "_salt")
        .count()
    )
    assert salted.agg(F.max("count"), count("*")).first() == (
        pytest.approx(40, abs=15),
        10 + 50,
    )

    joined = salted_join(
        df, key_counts, "key", size="count", scatter_by="n", rows_per_salt=30
    )
    assert_same_rows(
        joined, [(key, i, 300 if key == "hot" else 12) for key, i in pairs]
    )


def test_salted_matrix_product_counts_each_value_once(spark):
    edges = spark.range(120_000).select(
        lit("hub").alias("source"), col("id").cast("string")
    )
    with sparse_matrix(edges, "source", "id", lit(0.5)) as multiply:
        values = sum_by_key(
            multiply(table(spark, "key string, value double", [("hub", 6.0)]))
        )
        assert collect_rows(values.groupBy("value").count()) == [(3.0, 120_000)]


def test_overlap_matrix_product_sums_across_blocks(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    monkeypatch.setattr("starsift.models.matrices.MEMBERS_PER_BLOCK", 5)
    sets = table(
        spark,
        "members array<string>, weight int",
        [(["a", "b"], 1), (["b", "c"], 2), ([], 9)] * 5,
    )
    with overlap_matrix(sets.coalesce(1), col("members"), col("weight")) as multiply:
        values = sum_by_key(
            multiply(
                table(spark, "key string, value double", [("a", 1.0), ("b", 10.0)])
            )
        )
        assert_same_rows(values, [("a", 55.0), ("b", 155.0), ("c", 100.0)])


def test_small_matrix_product_limits_shuffle_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "64"})
    sets = table(
        spark, "members array<string>", [([],), (["a", "b"],), ([],), (["b"],), ([],)]
    )
    with overlap_matrix(sets.coalesce(1), col("members"), lit(1)) as multiply:
        terms = multiply(
            table(spark, "key string, value double", [("a", 1.0), ("b", 10.0)])
        )
        values = checkpoint_partitioned(sum_by_key(terms))
    assert_same_rows(values, [("a", 11.0), ("b", 21.0)])
    assert values.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == "64"


def test_deduplicates_within_partitions_before_stateful_shuffle(spark):
    duplicates = spark.range(3000, numPartitions=3).withColumn("key", lit("hot"))
    assert_same_rows(
        drop_nearby_duplicates(duplicates, "key"),
        [(0, "hot"), (1000, "hot"), (2000, "hot")],
    )


def test_row_numbers_are_consecutive_across_partitions_and_ties(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    values = [500 if i % 2 else i * 37 % 1000 for i in range(1000)]
    numbered = with_row_number(
        table(spark, "x int", [[value] for value in values]), ["x"]
    )
    assert_same_rows(numbered, enumerate(sorted(values), 1))


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(3, numPartitions=1), "test").inputFiles()
    assert f"{spark.conf.get('spark.checkpoint.dir')}/starsift-test-" in file


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(3, numPartitions=1), "test") as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(mock_spark)
