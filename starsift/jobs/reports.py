"""Build the four standard reports from exported results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starsift.jobs.batch_analysis import run_batch_analysis
from starsift.operators.keywords import StopWords
from starsift.operators.reports import band_distribution, histogram, rank_keywords
from starsift.operators.sentiment import Lexicon
from starsift.sources.csv_files import write_csv
from starsift.sources.exports import read_exports, write_exports
from starsift.sources.result_store import ResultStore
from starsift.workspace import materialize, run_concurrently


def rating_histogram(exports: DataFrame) -> DataFrame:
    """Return a histogram of average ratings per business."""
    return histogram(_filter_by_analysis_type(exports, "avg_rating"), "value")


def trend_histogram(exports: DataFrame) -> DataFrame:
    """Return a histogram of average ratings per business and year, binned by rating rather than by year."""
    return histogram(_filter_by_analysis_type(exports, "temporal_trends"), "value")


def sentiment_distribution(exports: DataFrame) -> DataFrame:
    """Return the distribution of average sentiment per business across the three sentiment bands."""
    return band_distribution(_filter_by_analysis_type(exports, "sentiment"), "value")


def keyword_frequencies(exports: DataFrame) -> DataFrame:
    """Rank all exported keywords by frequency. Keywords are not deduplicated across files."""
    return rank_keywords(_filter_by_analysis_type(exports, "keywords"))


def write_reports(
    spark: SparkSession, exports_path: str, output_path: str
) -> dict[str, DataFrame]:
    """Write each report as CSV with a header, overwriting its directory. Return the reports by directory name."""
    exports = materialize_exports(read_exports(spark, exports_path))
    reports = {
        "rating_histogram": rating_histogram(exports).orderBy("bin"),
        "trend_histogram": trend_histogram(exports).orderBy("bin"),
        "sentiment_split": sentiment_distribution(exports),
        "keyword_ranking": keyword_frequencies(exports).orderBy("position"),
    }
    write_tasks = (
        partial(write_csv, df, f"{output_path}/{name}", header=True)
        for name, df in reports.items()
    )
    run_concurrently(spark, *write_tasks)
    return reports


def analyse_and_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    lexicon: Lexicon,
    stop_words: StopWords,
) -> dict[str, DataFrame]:
    """Run the full batch pipeline on a dump, writing ``analyses``, ``store``, ``exports`` and ``reports``."""
    store_path = f"{output_path}/store"
    exports_path = f"{output_path}/exports"
    run_batch_analysis(
        spark, input_path, f"{output_path}/analyses", store_path, lexicon, stop_words
    )
    write_exports(ResultStore(spark, store_path).read(), exports_path)
    return write_reports(spark, exports_path, f"{output_path}/reports")


def materialize_exports(exports: DataFrame) -> DataFrame:
    """Materialize the columns of ``exports`` that the reports need, since each histogram scans its input twice."""
    keyword = when(col("analysis_type") == "keywords", col("key")).alias("key")
    return materialize(exports.select("analysis_type", keyword, "value"), "exports")


def _filter_by_analysis_type(exports: DataFrame, analysis_type: str) -> DataFrame:
    return exports.filter(col("analysis_type") == analysis_type)
