"""Extract the main text of web pages by classifying flat text blocks (based on Kohlschütter et al., 2010).

A decision tree classifies each block by its word count and link density, those of its neighbours, and its
position in the markup. Python only splits the page into blocks; the tree is compiled to a Spark expression.
Extraction runs during the scan and requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    get,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starsift.llm.html_blocks import BLOCK_FIELDS, extract_text_blocks
from starsift.llm.workers import with_text_columns
from starsift.workspace import materialized

MAX_LABELLED_PAGES = 2000

_LAYOUT_FEATURES = (
    "in_margin",
    "in_article",
    "in_main",
    "in_densest",
    "beside_title",
    "text_share",
    "depth_share",
)

# Each feature is an (offset, field) pair referring to the current (0), previous (-1) or next (1) block.
FEATURES = (
    *((0, field) for field in (*_LAYOUT_FEATURES, "heading")),
    *((offset, field) for offset in (0, -1, 1) for field in ("words", "link_density")),
    (1, "in_densest"),
)


class Split(NamedTuple):
    """A decision tree node. Each child is another split or a leaf predicting whether a block is main text."""

    feature: int
    threshold: float
    at_most: Split | bool
    above: Split | bool


def train_block_tree(
    labelled: DataFrame, max_pages: int = MAX_LABELLED_PAGES, max_depth: int = 9
) -> Split | bool:
    """Train a tree on at most ``max_pages`` rows of ``html`` and its main ``text`` (one block per line).

    Pages are sampled by hash, so the same table produces the same tree. Null text labels all of a page's
    blocks as boilerplate. If there are no training blocks, the tree keeps everything.
    """
    sample = (
        labelled.select("html", "text")
        .orderBy(xxhash64("html"), "text")
        .limit(max_pages)
    )
    pages = _with_blocks(sample).withColumn(
        "lines", split(coalesce("text", lit("")), "\n")
    )

    def build_example(block: Column, block_index: Column) -> Column:
        features = array(
            *(
                _feature(feature_index, block_index)
                for feature_index in range(len(FEATURES))
            )
        )
        return struct(
            features.alias("features"),
            array_contains("lines", block.text).cast("double").alias("label"),
        )

    with materialized(
        pages.select(inline(transform("blocks", build_example))), "labelled-blocks"
    ) as examples:
        if examples.isEmpty():
            return True
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth,
            maxBins=128,
            minInstancesPerNode=15,
            impurity="entropy",
            seed=0,
        )
        model = classifier.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
    return _parse_tree(
        re.finditer(
            r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", model.toDebugString
        )
    )


def extract_main_text(
    pages: DataFrame, tree: Split | bool, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks that ``tree`` classifies as main text, newline-joined in page order.

    Character references are decoded, and whitespace within a block is collapsed to single spaces. The full page
    is parsed even if long or malformed; null HTML and pages without main text produce an empty string. All
    rows are kept, and any existing ``text`` column is replaced.
    """
    packed = pages.select(struct("*").alias("row"), col(html_col).alias("html"))
    main_blocks = F.filter(
        "blocks", lambda _, block_index: _predict_block(tree, block_index)
    )
    df = _with_blocks(packed).select(
        col("row").withField("text", array_join(main_blocks.text, "\n")).alias("row")
    )
    return df.select("row.*")


def _with_blocks(pages: DataFrame) -> DataFrame:
    blocks_ddl = f"array<struct<{BLOCK_FIELDS}>>"
    arrow_type = to_arrow_type(DataType.fromDDL(blocks_ddl))

    def split_into_blocks(html_batch: pa.Array) -> dict[str, pa.Array]:
        return {
            "blocks": pa.array(
                [extract_text_blocks(html) for html in html_batch.to_pylist()],
                arrow_type,
            )
        }

    return with_text_columns(pages, "html", f"blocks {blocks_ddl}", split_into_blocks)


def _feature(feature_index: int, block_index: Column) -> Column:
    offset, field = FEATURES[feature_index]
    return coalesce(get("blocks", block_index + offset)[field], lit(0.0))


def _parse_tree(lines: Iterator[re.Match]) -> Split | bool:
    feature, threshold, label = next(lines).groups()
    return (
        float(label) > 0
        if label
        else Split(
            int(feature), float(threshold), _parse_tree(lines), _parse_tree(lines)
        )
    )


def _predict_block(tree: Split | bool, block_index: Column) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    go_left = _feature(tree.feature, block_index) <= tree.threshold
    return when(go_left, _predict_block(tree.at_most, block_index)).otherwise(
        _predict_block(tree.above, block_index)
    )
