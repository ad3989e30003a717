"""Report queries that summarise analysis results, mostly from CSV exports of the result store."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from starsift.jobs import reports
from starsift.operators.ranking import top_k
from starsift.operators.reports import rating_histograms
from starsift.plans import sql_fragments as sql
from starsift.plans.ratings import BUSINESS_RATINGS_SQL, YEARLY_RATINGS_SQL
from starsift.plans.results import four_analyses_sql
from starsift.sources.data_folder import DataFolder
from starsift.workspace import create_scratch_folder


def read_result_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV exports and parse their values as numbers."""
    return DataFolder(spark, data_dir).exports()


_CSV_FIELD = '(?:"((?:[^"]|"")*)"?|([^,]*))'

READ_RESULT_EXPORTS_SQL = f"""
SELECT file_name, fields[1] AS analysis_type, regexp_replace(fields[2], '^''', '') AS key, fields[3] AS value_text,
    {sql.parse_number("fields[3]")} AS value
FROM (
    SELECT file_name, list_transform(
        [[m.quoted1, m.plain1], [m.quoted2, m.plain2], [m.quoted3, m.plain3]],
        lambda field: nullif(concat(replace(field[1], '""', '"'), field[2]), '')) AS fields
    FROM (
        SELECT file_name, regexp_extract(
            regexp_replace(value, '\\r$', ''), '^{_CSV_FIELD}(?:,{_CSV_FIELD}(?:,{_CSV_FIELD})?)?',
            ['quoted1', 'plain1', 'quoted2', 'plain2', 'quoted3', 'plain3']) AS m
        FROM export_lines
        WHERE file_line <> 1 AND {sql.strip_whitespace("value")} <> ''))
"""


def _export_rows_sql(analysis_type: str) -> str:
    return f"(SELECT * FROM ({READ_RESULT_EXPORTS_SQL}) WHERE analysis_type = '{analysis_type}')"


def rating_histogram_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram of the exported business ratings."""
    return reports.rating_histogram(
        reports.materialize_exports(DataFolder(spark, data_dir).exports())
    )


RATING_HISTOGRAM_REPORT_SQL = (
    f"SELECT * FROM {sql.histogram(_export_rows_sql('avg_rating'))}"
)


def trend_histogram_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram of the exported yearly business ratings."""
    return reports.trend_histogram(
        reports.materialize_exports(DataFolder(spark, data_dir).exports())
    )


TREND_HISTOGRAM_REPORT_SQL = (
    f"SELECT * FROM {sql.histogram(_export_rows_sql('temporal_trends'))}"
)


def sentiment_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of exported business sentiment across the negative, neutral and positive bands."""
    return reports.sentiment_distribution(DataFolder(spark, data_dir).exports())


SENTIMENT_SPLIT_REPORT_SQL = f"""
SELECT *, {sql.percent("sum(frequency) OVER ()")} AS pct
FROM (
    SELECT {sql.sentiment_band("value")} AS band, count(*) AS frequency
    FROM {_export_rows_sql("sentiment")} WHERE value IS NOT NULL GROUP BY ALL)
"""


def keyword_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all exported keywords by frequency."""
    return reports.keyword_frequencies(DataFolder(spark, data_dir).exports())


KEYWORD_RANKING_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY value DESC NULLS LAST, key NULLS LAST) AS position,
    key AS keyword, value AS frequency
FROM {_export_rows_sql("keywords")}
"""


def rating_histograms_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both rating histograms directly from the reviews, without an intermediate export."""
    return rating_histograms(DataFolder(spark, data_dir).reviews())


RATING_HISTOGRAMS_FROM_REVIEWS_SQL = f"""
SELECT 'avg_rating' AS analysis_type, *
FROM {sql.histogram(f"(SELECT avg_rating AS value FROM ({BUSINESS_RATINGS_SQL}))")}
UNION ALL
SELECT 'temporal_trends', * FROM {sql.histogram(f"(SELECT avg_rating AS value FROM ({YEARLY_RATINGS_SQL}))")}
"""


def analyse_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the dump, store and export the results, and union the four reports built from that export."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "batch-path").path
    report_dfs = reports.analyse_and_report(
        spark, data.restore_dump(), output_dir, data.lexicon(), data.stop_words()
    )
    bands_df = top_k(report_dfs["sentiment_split"], 3, [desc("frequency"), "band"])
    reports_by_type = {
        "avg_rating": report_dfs["rating_histogram"].withColumn(
            "position", col("bin") + 1
        ),
        "temporal_trends": report_dfs["trend_histogram"].withColumn(
            "position", col("bin") + 1
        ),
        "sentiment": bands_df.withColumnRenamed("band", "label"),
        "keywords": report_dfs["keyword_ranking"].withColumnRenamed("keyword", "label"),
    }
    tagged_dfs = (
        df.withColumn("analysis_type", lit(name))
        for name, df in reports_by_type.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    position = col("position").cast("int")
    frequency = col("frequency").cast("long")
    return combined_df.select(
        "analysis_type", position, "label", "lower_edge", "upper_edge", frequency, "pct"
    )


def _histogram_bins_sql(analysis_type: str) -> str:
    values_sql = f"(SELECT value FROM items WHERE analysis_type = '{analysis_type}')"
    columns = "bin + 1, NULL, lower_edge, upper_edge, frequency, NULL"
    return f"SELECT '{analysis_type}', {columns} FROM {sql.histogram(values_sql)}"


ANALYSE_THEN_REPORT_SQL = f"""
WITH items AS MATERIALIZED ({four_analyses_sql(sql.PARSED_DUMP)})
SELECT analysis_type, (row_number() OVER (same_type ORDER BY frequency DESC, label))::INT AS position, label,
    NULL::DOUBLE AS lower_edge, NULL::DOUBLE AS upper_edge, frequency,
    CASE WHEN analysis_type = 'sentiment' THEN {sql.percent("sum(frequency) OVER same_type")} END AS pct
FROM (
    SELECT analysis_type, {sql.sentiment_band("value")} AS label, count(*) AS frequency
    FROM items WHERE analysis_type = 'sentiment' GROUP BY ALL
    UNION ALL
    SELECT analysis_type, key, value::BIGINT FROM items WHERE analysis_type = 'keywords')
WINDOW same_type AS (PARTITION BY analysis_type)
UNION ALL {_histogram_bins_sql("avg_rating")}
UNION ALL {_histogram_bins_sql("temporal_trends")}
"""
