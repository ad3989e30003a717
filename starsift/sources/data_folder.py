"""Access to the input directory, which stores each table as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    lit,
    md5,
    regexp_extract,
    replace,
    struct,
    to_json,
    when,
)

from starsift import schemas
from starsift.functions.text import is_blank
from starsift.operators.keywords import StopWords
from starsift.operators.sentiment import Lexicon
from starsift.sources.exports import EXPORT_HEADER, read_exports
from starsift.sources.json_lines import write_lines
from starsift.sources.record_streams import read_records
from starsift.sources.word_lists import load_lexicon, load_stop_words
from starsift.workspace import create_scratch_folder, ensure_parallelism


class DataFolder:
    """Reader for the review history, word lists, and archived dumps, streams and exports."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def reviews(self) -> DataFrame:
        return self._table("reviews", schemas.REVIEW_SCHEMA)

    def review_texts(self) -> DataFrame:
        """Read `reviews` for text processing, repartitioning a small table to use all cores."""
        return ensure_parallelism(self.reviews())

    def review_lines(self) -> DataFrame:
        """Read the raw lines of the archived dump."""
        return self._table("review_lines", schemas.LINE_SCHEMA)

    def restore_dump(self) -> str:
        """Write `review_lines` as JSON-lines files for the batch jobs and return their directory."""
        path = f"{create_scratch_folder(self.spark, 'dump').path}/lines"
        # An embedded line feed would split the record. Use a carriage return, which JSON treats the same way.
        single_line = replace("value", lit("\n"), lit("\r")).alias("value")
        write_lines(ensure_parallelism(self.review_lines()).select(single_line), path)
        return path

    def recorded_stream(self) -> DataFrame:
        """Read the archived stream as a batch DataFrame."""
        return self._table("review_stream", schemas.RECORDING_SCHEMA)

    def review_stream(self) -> DataFrame:
        """Read `recorded_stream` in place as a streaming DataFrame, ignoring the recorded micro-batch boundaries."""
        # The file stream source accepts a single file only if the path is a glob pattern.
        return read_records(self.spark, f"{self.path}/{{review_stream}}.parquet")

    def store_puts(self) -> DataFrame:
        """Read the log of earlier writes to the result store."""
        return self._table("store_puts", schemas.PUT_SCHEMA)

    def exports(self) -> DataFrame:
        """Restore the archived CSV exports to files and read them back as a DataFrame."""
        path = f"{create_scratch_folder(self.spark, 'exports').path}/files"
        # Partition each export by input split to keep the part files small.
        split_key = struct(
            "file_name", "_metadata.file_path", "_metadata.file_block_start"
        )
        lines_df = self._table("export_lines", schemas.EXPORT_LINE_SCHEMA).withColumn(
            "part", md5(to_json(split_key))
        )
        _restore_exports(lines_df, path)
        part_id = regexp_extract("_metadata.file_path", r"/part=(\w+)/[^/]*$", 1)
        exports_df = read_exports(self.spark, path, file_name=part_id)
        file_names_df = lines_df.groupBy("part").agg(
            F.max("file_name").alias("file_name")
        )
        return (
            exports_df.withColumnRenamed("file_name", "part")
            .join(file_names_df, "part", "left")
            .select(exports_df.columns)
        )

    def stop_words(self) -> StopWords:
        return load_stop_words(self.spark, self._path("stop_words"))

    def lexicon(self) -> Lexicon:
        return load_lexicon(
            self.spark, self._path("lexicon"), self._path("modifier_words")
        )

    def _path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))


def _restore_exports(lines_df: DataFrame, path: str) -> None:
    """Write one CSV file per ``part``, falling back to the default header if the part has none."""
    is_header = col("file_line") == 1
    value = col("value")
    original_header = F.max(when(is_header & ~is_blank(value), value))
    headers_df = lines_df.groupBy("part").agg(
        coalesce(original_header, lit(EXPORT_HEADER)).alias("value")
    )
    (
        lines_df.filter(~is_header)
        .unionByName(headers_df, allowMissingColumns=True)
        .repartition("part")
        .sortWithinPartitions("part", asc_nulls_first("file_line"))
        .select("part", "value")
        .write.partitionBy("part")
        .text(path)
    )
