"""Compare each predefined query with its reference SQL, and run queries without SQL on empty tables."""

import inspect
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starsift.plans import (
    estimates,
    keywords,
    publishing,
    quality,
    ratings,
    reports,
    results,
    sentiment,
    streams,
)
from starsift.schemas import REVIEW_FIELDS, REVIEW_SCHEMA
from starsift.workspace import run_concurrently
from tests.building import arrow_table, make_edge_case_reviews
from tests.comparing import assert_matches_sql

WORD_LISTS = ("lexicon", "modifier_words", "stop_words")
GROWING_TABLES = (
    "reviews",
    "review_lines",
    "review_stream",
    "store_puts",
    "export_lines",
)

for_each_query_with_sql = pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(query, sql, id=name)
        for module in (
            quality,
            ratings,
            sentiment,
            keywords,
            reports,
            results,
            publishing,
            streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if (sql := getattr(module, f"{name.upper()}_SQL", None))
    ],
)


def copy_with_empty_tables(data_dir: str, target_dir: Path) -> Path:
    for name in WORD_LISTS:
        shutil.copyfile(f"{data_dir}/{name}.parquet", target_dir / f"{name}.parquet")
    for name in GROWING_TABLES:
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return target_dir


@pytest.fixture(scope="module")
def odd_dir(spark, data_dir, tmp_path_factory) -> str:
    """Create a data directory with edge-case reviews and empty dump, stream, log and export tables."""
    target_dir = copy_with_empty_tables(data_dir, tmp_path_factory.mktemp("odd"))
    rows = (
        [row.get(field) for field in REVIEW_FIELDS] for row in make_edge_case_reviews()
    )
    pq.write_table(arrow_table(REVIEW_SCHEMA, rows), target_dir / "reviews.parquet")
    return str(target_dir)


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory) -> str:
    return str(copy_with_empty_tables(data_dir, tmp_path_factory.mktemp("empty")))


@for_each_query_with_sql
def test_query_matches_reference_sql(spark, data_dir, odd_dir, query, sql):
    """Concurrently check the standard tables, `odd_dir` and, if present, the ``odd`` directory of nulls and duplicates."""

    def assert_query_matches(input_dir: str) -> None:
        assert_matches_sql(query(spark.newSession(), input_dir), sql, input_dir)

    input_dirs = [data_dir, odd_dir, *map(str, Path(data_dir).parent.glob("odd"))]
    run_concurrently(
        spark, *(partial(assert_query_matches, input_dir) for input_dir in input_dirs)
    )


@pytest.mark.parametrize(
    "query",
    [
        query
        for _, query in inspect.getmembers(estimates, inspect.isfunction)
        if query.__module__ == estimates.__name__
    ],
)
def test_estimate_query_handles_empty_input(spark, empty_dir, query):
    expected = (
        [("all", None, 0, 0, 0, 0)] if query is estimates.approx_distinct_totals else []
    )
    assert query(spark, empty_dir).collect() == expected
