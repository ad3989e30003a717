"""Build a global capture index, ordered by URL key and timestamp, with an external merge sort.

Each entry is a CDXJ line: URL key, timestamp and a JSON object. Each task sorts its partition into a run.
Sampled boundaries split the lines into ranges of roughly equal size, and one task per range merges its slice
of every run. Boundaries include the timestamp and JSON object, so a hot URL key can span several ranges.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    from_json,
    inline,
    lag,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from starsift.llm.balanced import join_lookup
from starsift.llm.loser_tree import merge_runs
from starsift.operators.ranking import with_row_number_no_ties
from starsift.workspace import materialize, materialized, ship_library

RANGE_LINES = 500_000
BLOCK_LINES = 128

_SAMPLES_PER_RANGE = 24

# Skips the scheme and userinfo; captures the host, port, path and query.
_URL = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)(?:\?([^#]*))?"


def url_key(url: Column) -> Column:
    """The sort-friendly form of a URL: ``https://www.Example.org/a/?y&x#top`` becomes ``org,example)/a?x&y``."""
    normalized_url = regexp_replace(
        lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        regexp_extract(normalized_url, _URL, group) for group in (1, 2, 3, 4)
    )
    return concat(
        array_join(reverse(split(regexp_replace(host, r"^www\d*\.", ""), r"\.")), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
        when(query == "", "").otherwise(
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
        ),
    )


def build_capture_index(
    captures: DataFrame, range_lines: int = RANGE_LINES, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Add index columns to ``captures``, the output of `warc.read_archives`.

    ``position`` is the 1-based global row number by ``url_key`` and ``timestamp``; ``capture_no`` is the row
    number within a URL key. Ties are broken by the capture's JSON representation. Duplicate rows are kept,
    null URLs and dates sort as empty strings, and empty input produces an empty index.
    """
    spark = captures.sparkSession
    ship_library(spark)
    captures = captures.drop("position", "url_key", "timestamp", "capture_no")
    timestamp = regexp_replace(coalesce("date", lit("")), r"\D", "")
    line = concat_ws(" ", url_key(col("url")), timestamp, to_json(struct("*")))

    with materialized(captures.select(line.alias("line")), "capture-lines") as lines:
        boundaries = spark.sparkContext.broadcast(
            _sample_range_boundaries(lines, range_lines)
        )
        blocks = lines.sortWithinPartitions("line").mapInArrow(
            lambda run: _split_run_into_blocks(run, boundaries.value, block_lines),
            "range_no int, after string, block_no long, lines array<string>",
        )
        partitioned = blocks.repartitionById(len(boundaries.value) + 1, "range_no")
        merged = partitioned.sortWithinPartitions("after", "block_no").mapInArrow(
            _merge_range,
            "range_no int, position long, url_key string, capture_no long, timestamp string, json string",
        )
        merged = materialize(merged, "capture-index")

    with_offsets = join_lookup(
        merged,
        materialize(_range_offsets(merged), "ranges"),
        "range_no",
        "size",
        "position",
        "inner",
    )
    capture_offset = when(
        col("url_key") == col("open_key"), col("open_captures")
    ).otherwise(0)
    return with_offsets.select(
        (col("position") + col("lines_before")).alias("position"),
        "url_key",
        "timestamp",
        (col("capture_no") + capture_offset).alias("capture_no"),
        inline(array(from_json("json", captures.schema))),
    )


def _sample_range_boundaries(lines: DataFrame, range_lines: int) -> list[str]:
    """Pick evenly spaced range boundaries from a sorted sample, collecting only one line per range."""
    n_lines = lines.count()
    n_ranges = max(
        math.ceil(n_lines / range_lines),
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    sample_modulus = max(n_lines // (n_ranges * _SAMPLES_PER_RANGE), 1)
    sample = with_row_number_no_ties(
        lines.filter(xxhash64("line") % sample_modulus == 0).distinct(), ["line"]
    )
    return sorted(
        row.line
        for row in sample.filter(col("position") % _SAMPLES_PER_RANGE == 0).collect()
    )


def _split_run_into_blocks(
    run: Iterator[pa.RecordBatch], boundaries: list[str], block_lines: int
) -> Iterator[pa.RecordBatch]:
    """Split a sorted run into blocks within each range.

    ``after`` holds the previous block's last line, which tells the merge when to load the block. It is empty
    for the run's first block in each range.
    """

    def iter_blocks() -> Iterator[dict]:
        lines = (line for batch in run for line in batch["line"].to_pylist())
        for range_no, lines_in_range in groupby(
            lines, lambda line: bisect_right(boundaries, line)
        ):
            previous_line = ""
            for block_no, block in enumerate(batched(lines_in_range, block_lines)):
                yield {
                    "range_no": np.int32(range_no),
                    "after": previous_line,
                    "block_no": block_no,
                    "lines": block,
                }
                previous_line = block[-1]

    return (
        pa.RecordBatch.from_pylist(list(chunk)) for chunk in batched(iter_blocks(), 64)
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """K-way merge one range. Blocks arrive in consumption order, so only one block per run is buffered."""
    blocks = (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )
    if (next_block := next(blocks, None)) is None:
        return
    range_no = next_block["range_no"]

    def read_block(previous_line: str) -> list[str]:
        nonlocal next_block
        if next_block is None or next_block["after"] != previous_line:
            return []
        lines, next_block = next_block["lines"], next(blocks, None)
        return lines

    def iter_run(lines: list[str]) -> Iterator[str]:
        while lines:
            yield from lines
            lines = read_block(lines[-1])

    def iter_entries() -> Iterator[tuple]:
        previous_key, capture_no = None, 0
        for position, line in enumerate(
            merge_runs(
                [
                    iter_run(first_block)
                    for first_block in iter(lambda: read_block(""), [])
                ]
            ),
            1,
        ):
            key, timestamp, capture_json = line.split(" ", 2)
            previous_key, capture_no = key, capture_no + 1 if key == previous_key else 1
            yield position, key, capture_no, timestamp, capture_json

    for chunk in batched(iter_entries(), 4096):
        columns = [
            pa.repeat(pa.scalar(range_no, pa.int32()), len(chunk)),
            *map(pa.array, zip(*chunk)),
        ]
        yield pa.record_batch(
            columns,
            ["range_no", "position", "url_key", "capture_no", "timestamp", "json"],
        )


def _range_offsets(merged: DataFrame) -> DataFrame:
    """Return each range's line offset, plus the previous range's last URL key and its cumulative capture count."""
    range_stats = merged.groupBy("range_no").agg(
        count("*").alias("size"), F.max(struct("url_key", "capture_no")).alias("last")
    )
    cumulative_captures = F.sum("last.capture_no").over(
        Window.partitionBy("last.url_key").orderBy("range_no")
    )
    window_spec = Window.orderBy("range_no")
    return range_stats.withColumn("so_far", cumulative_captures).select(
        "range_no",
        "size",
        (F.sum("size").over(window_spec) - col("size")).alias("lines_before"),
        lag("last.url_key").over(window_spec).alias("open_key"),
        lag("so_far").over(window_spec).alias("open_captures"),
    )
