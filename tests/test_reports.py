"""Tests for result store exports and the reports built from them."""

import csv
import random

import numpy as np
import pytest

from starsift.operators.reports import band_distribution, histogram, rank_keywords
from starsift.schemas import ITEM_SCHEMA
from starsift.sources.csv_files import read_csv, write_csv
from starsift.sources.exports import (
    EXPORT_HEADER,
    read_exports,
    with_export_line,
    write_exports,
)
from tests.building import read_folder_lines, table, write_dump
from tests.comparing import assert_same_rows, collect_rows


def random_strings(alphabet: str, count: int = 300) -> list[str]:
    rng = random.Random(4)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randrange(1, 6))) for _ in range(count)}
    )


@pytest.mark.parametrize(
    "values",
    [
        [i / 10 for i in range(10, 51)],
        [5.0] * 19,
        list(np.random.default_rng(0).normal(size=200)),
    ],
    ids=["on-edges", "constant", "random"],
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=20)
    df = table(
        spark,
        "x double",
        [[value] for value in [*values, None, float("nan"), float("inf")]],
    )
    expected = zip(range(20), edges.tolist(), edges.tolist()[1:], counts.tolist())
    assert_same_rows(histogram(df, "x"), expected, tolerance=0)


def test_band_distribution_excludes_null_and_nan_scores(spark):
    scores = table(spark, "x double", [[0.9], [0.0], [-1.0], [None], [float("nan")]])
    assert collect_rows(band_distribution(scores, "x")) == [
        ("Negative", 2, 66.7),
        ("Positive", 1, 33.3),
    ]


def test_keyword_ranking_sorts_nulls_last(spark):
    sorted_rows = [
        ("tea", 100.0),
        ("a", 9.0),
        ("a", 9.0),
        ("b", 9.0),
        (None, 9.0),
        ("a", None),
        (None, None),
    ]
    ranked = rank_keywords(
        table(spark, "key string, value double", reversed(sorted_rows))
    )
    assert_same_rows(
        ranked, [(position, *row) for position, row in enumerate(sorted_rows, 1)]
    )


def test_read_exports_handles_csv_edge_cases(spark, tmp_path):
    cases = {
        '"avg_rating","\'-a","5.0"': ("avg_rating", "-a", "5.0", 5.0),
        '"keywords","x, ""annex"""," 1e2 ","further"': (
            "keywords",
            'x, "annex"',
            " 1e2 ",
            100.0,
        ),
        "sentiment,''b\\,4d": ("sentiment", "'b\\", "4d", None),
        '"sentiment","","4,5"': ("sentiment", None, "4,5", None),
        '"sentiment","c"': ("sentiment", "c", None, None),
        '"",""': (None, None, None, None),
        "# no comment": ("# no comment", None, None, None),
        '"avg_rating","open","3.5': ("avg_rating", "open", "3.5", 3.5),
        '"avg_rating","a\rb","': ("avg_rating", "a\rb", None, None),
        ',,""""\r': (None, None, '"', None),
        '"avg_rating","last","2"': ("avg_rating", "last", "2", 2.0),
    }
    write_dump(
        tmp_path / "one.csv", ['"avg_rating","key","value"', "", " \t\xa0", *cases]
    )
    assert_same_rows(
        read_exports(spark, str(tmp_path)),
        [("one.csv", *row) for row in cases.values()],
    )


def test_exports_round_trip(spark, out):
    keys = [key for key in random_strings("a-,\"\\ é'") if not key.startswith("'")]
    items = [*(("keywords", key, "5.0E-4") for key in keys), ("avg_rating", "-b", None)]
    items_df = table(spark, ITEM_SCHEMA, items)
    write_exports(items_df, out)

    assert_same_rows(
        read_exports(spark, out).select("analysis_type", "key", "value_text"), items
    )
    written_lines = [line for line in read_folder_lines(out) if line != EXPORT_HEADER]
    assert written_lines == sorted(
        row.csv_line for row in with_export_line(items_df).collect()
    )
    assert read_folder_lines(f"{out}/analysis=avg_rating") == [
        EXPORT_HEADER,
        '"avg_rating","\'-b",""',
    ]


def test_csv_outputs_round_trip(spark, tmp_path):
    rows = [(None, None), ("", 0.1 + 0.2), ("null", 5e-324)]
    rows += [(row_id, 1.0) for row_id in random_strings('a,"\\ \t\n\r#')]
    write_csv(table(spark, "id string, x double", rows), str(tmp_path))
    assert_same_rows(
        read_csv(spark, str(tmp_path), "id string, x double"), rows, tolerance=0
    )

    csv_reader_ids = []
    for file in tmp_path.glob("part-*"):
        with file.open(newline="", encoding="utf-8") as handle:
            csv_reader_ids += [fields[0] for fields in csv.reader(handle)]
    assert sorted(csv_reader_ids) == sorted(row_id or "" for row_id, _ in rows)


@pytest.mark.parametrize("ending", ["", "\r"], ids=["LF", "CRLF"])
def test_read_exports_handles_lf_and_crlf(spark, tmp_path, ending):
    lines = [
        EXPORT_HEADER,
        "keywords,soup",
        "keywords,tea,",
        "keywords,cake,3",
        '"keywords","pie","4',
    ]
    exports = read_exports(
        spark, write_dump(tmp_path / "export.csv", [line + ending for line in lines])
    )
    assert_same_rows(
        exports.select("key", "value_text"),
        [("soup", None), ("tea", None), ("cake", "3"), ("pie", "4")],
    )
