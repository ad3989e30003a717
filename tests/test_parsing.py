"""Tests for parsing JSON lines and payloads. The malformed records are synthetic."""

import json
import random

from starsift.operators.parsing import (
    classify_lines,
    decode_records,
    parse_lines,
    split_malformed,
)
from starsift.schemas import REVIEW_FIELDS
from starsift.sources.json_lines import read_numbered_lines, read_reviews
from tests import by_hand
from tests.building import make_lines, make_recording, write_dump
from tests.comparing import assert_same_rows, collect_rows

WELL_FORMED = [
    '  \t{"business_id":"b","stars":4}\r',
    '{"stars":4.5},',
    '{"stars":1} and then junk',
    "{}",
    '{"stars":"4","useful":1.5,"funny":3000000000,"cool":-2,"text":"kept"}',
    '{"stars":"NaN","useful":"","cool":true,"funny":[1],"date":"2020-01-01"}',
    '{"text":12345,"review_id":false,"user_id":["a",1],"date":{"y":2020}}',
    '{"reply":{"business_id":"owner","stars":1},"Stars":2,"_suspect":"x"}',
    '{"\\u0073tars":3,"text":"caf\\u00e9\\n\\"\\ud83d\\udc4d"}',
    '{"stars":1,"stars":2,"text":null}',
]
MALFORMED = [
    '{"stars":4,"text":"cut of',
    '{"stars":4',
    '{"stars":4,"text":"bad escape \\x}',
    '{"stars":4,"text":"raw\ttab"}',
    '{"stars":"4",}',
    "{'stars':4}",
    "{stars:4}",
    '{"stars":NaN}',
    '{"stars":04}',
    '[{"stars":4}]',
    '"stars":4}',
    "null",
    "42",
    "upstream timed out",
]
BLANK = ["", "   ", "\t\r"]


def test_lines_are_classified(spark):
    lines_by_status = {"valid": WELL_FORMED, "malformed": MALFORMED, "blank": BLANK}
    assert_same_rows(
        classify_lines(make_lines(spark, WELL_FORMED + MALFORMED + BLANK)).select(
            "value", "status"
        ),
        [(line, status) for status, lines in lines_by_status.items() for line in lines],
    )


def test_fields_are_parsed_independently(spark):
    expected = [by_hand.parse_review_line(line) for line in WELL_FORMED] + [
        (None,) * 9
    ] * len(MALFORMED)
    assert_same_rows(
        parse_lines(make_lines(spark, WELL_FORMED + MALFORMED + BLANK)), expected
    )


def test_fuzzed_lines_match_reference_parser(spark):
    rng = random.Random(3)
    valid_line = json.dumps(
        {
            "business_id": "b",
            "stars": 4,
            "useful": 2,
            "tags": ["a", {"b": None}],
            "text": 'a "b"\n{c}',
        }
    )
    fuzzed_lines = []
    for _ in range(1500):
        offset = rng.randrange(len(valid_line))
        fuzzed_lines.append(
            valid_line[:offset]
            + rng.choice([*'{}[]",:\\ 0x', ""])
            + valid_line[offset + rng.choice([0, 1, 1, 4]) :]
        )
    expected = [
        (line, *(by_hand.parse_review_line(line) or (None,) * 9))
        for line in fuzzed_lines
    ]
    assert_same_rows(
        classify_lines(make_lines(spark, fuzzed_lines)).select("value", *REVIEW_FIELDS),
        expected,
    )


def test_split_malformed_keeps_rejected_lines_unchanged(spark):
    valid_df, rejected_df = split_malformed(
        make_lines(spark, [{"stars": 2}, " {broken ", ""])
    )
    assert collect_rows(valid_df.select("stars")) == [(2.0,)]
    assert collect_rows(rejected_df) == [(2, " {broken ")]


def test_payloads_must_be_utf8(spark):
    payloads = [
        '{"text":"café"}'.encode(),
        b'{"text":"caf\xc3"}',
        b"",
        b'{"stars":1}\xff',
        "{}".encode("utf-16-le"),
    ]
    decoded_df = decode_records(make_recording(spark, {0: payloads})).select(
        "sequence_no", "malformed", "text"
    )
    assert_same_rows(
        decoded_df,
        [
            (1, False, "café"),
            *((sequence_no, True, None) for sequence_no in range(2, 6)),
        ],
    )


def test_line_feed_is_the_only_line_separator(spark, tmp_path):
    dump = write_dump(tmp_path / "dump.json", ['{"stars":\r1}\r', "", "{broken"])
    assert_same_rows(read_reviews(spark, dump).select("stars"), [(1.0,), (None,)])


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path, configure):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 401)]
    write_dump(tmp_path / "a.json", lines[:50])
    write_dump(tmp_path / "b.json", lines[50:])
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    assert_same_rows(read_numbered_lines(spark, str(tmp_path)), enumerate(lines, 1))


def test_json_array_or_bom_line_produces_one_malformed_record(spark, tmp_path):
    dump = write_dump(
        tmp_path / "dump.json",
        ["[]", '[{"stars":1},{"stars":2},{}]', '\ufeff{"stars":3}'],
    )
    assert collect_rows(read_reviews(spark, dump).select("stars")) == [(None,)] * 3
