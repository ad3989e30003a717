"""Queries that run the batch jobs and work with the result store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from starsift.jobs.batch_analysis import (
    analyse_reviews,
    run_batch_analysis,
    run_validated_analysis,
)
from starsift.operators.keyed_results import (
    KEY_VALUE_COLUMNS,
    union_keyed_items,
    reconcile_ratings,
    with_numeric_values,
)
from starsift.plans import sql_fragments as sql
from starsift.sources.data_folder import DataFolder
from starsift.sources.exports import with_export_line, write_exports
from starsift.sources.result_store import ResultStore, get_latest_puts
from starsift.workspace import constant_table, materialize, create_scratch_folder


def batch_review_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the result store from the write log, upsert the batch job's results and return the store's contents."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "batch").path
    store = ResultStore(spark, f"{output_dir}/store")
    store.apply_log(data.store_puts())
    run_batch_analysis(
        spark,
        data.restore_dump(),
        f"{output_dir}/csv",
        f"{output_dir}/store",
        data.lexicon(),
        data.stop_words(),
    )
    return with_numeric_values(store.read().select("analysis_type", "key", "value"))


def four_analyses_sql(source: str) -> str:
    return f"""
    WITH named AS (SELECT * REPLACE (coalesce(business_id, 'None') AS business_id) FROM {sql.with_sentiment_points(sql.with_time_columns(source))})
    SELECT 'avg_rating' AS analysis_type, business_id AS key, avg(stars) AS value FROM named GROUP BY ALL
    UNION ALL
    SELECT 'sentiment', business_id, {sql.MEAN_SENTIMENT} FROM named GROUP BY ALL
    UNION ALL
    SELECT 'temporal_trends', business_id || '_' || coalesce(year::VARCHAR, 'None'), avg(stars) FROM named GROUP BY ALL
    UNION ALL
    (SELECT 'keywords', keyword, count(*) FROM {sql.explode_keywords("named")} GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 10)"""


BATCH_REVIEW_ANALYSIS_SQL = f"""
WITH results AS ({four_analyses_sql(sql.PARSED_DUMP)})
SELECT * FROM results
UNION ALL
SELECT analysis_type, key, {sql.parse_number("value")} FROM {sql.LATEST_STORE_ITEMS} ANTI JOIN results USING (analysis_type, key)
"""


def keyed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key-value items that the batch job would upsert for the typed review history."""
    data = DataFolder(spark, data_dir)
    run = analyse_reviews(data.review_texts(), data.lexicon(), data.stop_words())
    return with_numeric_values(union_keyed_items(run.results))


KEYED_RESULTS_SQL = four_analyses_sql("reviews")


def validated_review_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four analyses on the dump's well-formed lines and union the results with the three input counts."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "validated").path
    run = run_validated_analysis(
        spark, data.restore_dump(), output_dir, data.lexicon(), data.stop_words()
    )
    result_dfs = [
        constant_table(spark, "analysis string, value double", *run.counts.items())
    ]
    for name, df in run.results.items():
        key_cols, value_col = KEY_VALUE_COLUMNS[name]
        result_dfs.append(
            df.select(
                lit(name).alias("analysis"),
                *key_cols,
                col(value_col).cast("double").alias("value"),
            )
        )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        result_dfs,
    )
    return combined_df.select("analysis", "business_id", "year", "keyword", "value")


VALIDATED_REVIEW_ANALYSIS_SQL = f"""
WITH dump AS {sql.PARSED_DUMP},
kept AS (SELECT * REPLACE (coalesce(stars, 0) AS stars) FROM {sql.with_sentiment_points(sql.with_time_columns("dump"))} WHERE NOT malformed)
SELECT 'avg_rating' AS analysis, business_id, NULL::INT AS year, NULL::VARCHAR AS keyword, avg(stars) AS value
FROM kept WHERE business_id <> '' GROUP BY ALL
UNION ALL
SELECT 'sentiment', business_id, NULL, NULL, {sql.MEAN_SENTIMENT} FROM kept WHERE business_id <> '' GROUP BY ALL
UNION ALL
SELECT 'temporal_trends', business_id, year, NULL, avg(stars) FROM kept WHERE year IS NOT NULL GROUP BY ALL
UNION ALL
(SELECT 'keywords', NULL, NULL, keyword, count(*) FROM {sql.explode_keywords("kept")}
    GROUP BY ALL ORDER BY count(*) DESC, keyword LIMIT 10)
UNION ALL
SELECT 'records', NULL, NULL, NULL, count(*) FROM kept
UNION ALL
SELECT 'invalid_records', NULL, NULL, NULL, count(*) FROM dump WHERE malformed
UNION ALL
SELECT 'businesses', NULL, NULL, NULL, count(DISTINCT nullif(business_id, '')) FROM kept
"""


def upsert_keyed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the result store by upserting its write log in two batches, older half first."""
    puts_df = DataFolder(spark, data_dir).store_puts()
    store = ResultStore(spark, create_scratch_folder(spark, "store").path)
    is_older = col("put_no") <= lit(
        puts_df.agg(percentile_approx("put_no", 0.5, 100)).first()[0]
    )
    store.apply_log(puts_df.filter(is_older))
    store.apply_log(puts_df.filter(~is_older))
    return store.read().drop("batch_no")


UPSERT_KEYED_RESULTS_SQL = f"SELECT * FROM {sql.LATEST_STORE_ITEMS}"


def export_keyed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored items as quoted CSV for the reports and return each item's CSV line."""
    items_df = materialize(
        get_latest_puts(DataFolder(spark, data_dir).store_puts()), "items"
    )
    write_exports(items_df, f"{create_scratch_folder(spark, 'export').path}/csv")
    return with_export_line(items_df).select("analysis_type", "key", "csv_line")


EXPORT_KEYED_RESULTS_SQL = f"""
SELECT analysis_type, key, array_to_string(list_transform(
    [analysis_type, CASE WHEN key LIKE '-%' THEN '''' || key ELSE key END, coalesce(value, '')],
    lambda field: '"' || replace(field, '"', '""') || '"'), ',') AS csv_line
FROM {sql.LATEST_STORE_ITEMS}
"""


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored business ratings with recomputed ones to find stale, missing and orphaned items."""
    data = DataFolder(spark, data_dir)
    return reconcile_ratings(get_latest_puts(data.store_puts()), data.reviews())


STORE_RECONCILIATION_SQL = f"""
WITH stored AS (SELECT key, {sql.parse_number("value")} AS stored_rating FROM {sql.LATEST_STORE_ITEMS} WHERE analysis_type = 'avg_rating'),
fresh AS (SELECT coalesce(business_id, 'None') AS key, avg(stars) AS fresh_rating FROM reviews GROUP BY ALL)
SELECT key, stored_rating, fresh_rating,
    CASE WHEN stored.key IS NULL THEN 'missing' WHEN fresh.key IS NULL THEN 'orphaned'
        WHEN stored_rating IS NOT DISTINCT FROM fresh_rating OR abs(stored_rating - fresh_rating) <= 1e-6 THEN 'current'
        ELSE 'stale' END AS status
FROM stored FULL JOIN fresh USING (key)
"""
