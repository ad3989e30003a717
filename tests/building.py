"""Builders for small test inputs. All reviews, IDs and malformed records in the tests are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.schemas import LINE_SCHEMA, RECORDING_SCHEMA, REVIEW_FIELDS, REVIEW_SCHEMA
from starsift.sources.record_streams import read_records

NOON = datetime(2025, 1, 11, 12)


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``rows``. Naive timestamps are treated as UTC."""
    return spark.createDataFrame(arrow_table(schema, rows))


def reviews(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of reviews, with omitted fields set to null."""
    return table(
        spark,
        REVIEW_SCHEMA,
        ([row.get(field) for field in REVIEW_FIELDS] for row in rows),
    )


def make_text_reviews(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return reviews(spark, ({"text": text} for text in texts))


def line(value: dict | str) -> str:
    return value if isinstance(value, str) else json.dumps(value)


def make_lines(spark: SparkSession, values: Iterable[dict | str]) -> DataFrame:
    return table(spark, LINE_SCHEMA, enumerate(map(line, values), 1))


def write_dump(path: Path, values: Iterable[dict | str]) -> str:
    path.write_bytes("".join(f"{line(value)}\n" for value in values).encode())
    return str(path)


def read_folder_lines(path: Path | str) -> list[str]:
    """Return the sorted lines of all part files under ``path``."""
    return sorted(
        line
        for file in Path(path).rglob("part-*")
        for line in file.read_bytes().decode().split("\n")[:-1]
    )


def _make_record(
    sequence_no: int, payload: dict | str | bytes, batch_no: int, arrived_at: datetime
) -> tuple:
    return (
        sequence_no,
        arrived_at,
        "key",
        payload if isinstance(payload, bytes) else line(payload).encode(),
        batch_no,
    )


def make_recording(spark: SparkSession, batches: dict[int, list]) -> DataFrame:
    """Build a recorded stream from the given payloads per batch number, all arriving at noon."""
    payloads = [
        (payload, batch_no) for batch_no, batch in batches.items() for payload in batch
    ]
    return table(
        spark,
        RECORDING_SCHEMA,
        (_make_record(seq, *entry, NOON) for seq, entry in enumerate(payloads, 1)),
    )


class StreamInputFolder:
    """A file stream source that a test can append records to between runs of a job."""

    def __init__(self, spark: SparkSession, path: Path):
        path.mkdir()
        self._path = path
        self._count = 0
        self.records = read_records(spark, str(path))

    def add(self, *payloads: dict | str | bytes, arrived_at: datetime = NOON) -> None:
        rows = [
            _make_record(seq, payload, 0, arrived_at)
            for seq, payload in enumerate(payloads, self._count + 1)
        ]
        self._count += len(rows) or 1
        pq.write_table(
            arrow_table(RECORDING_SCHEMA, rows), self._path / f"{self._count}.parquet"
        )


def make_edge_case_reviews(count: int = 300, seed: int = 1) -> list[dict]:
    """Generate random reviews with nulls, empty IDs, duplicates, unusual stars and dates, and a hot business key."""
    rng = random.Random(seed)
    words = "good GREAT bad slow not very but the and soup tea staff room café x² a_b don't barely fine! 7".split()
    dates = [
        "2019-12-31T23:30:00-01:00",
        "2020-01-01 00:31:00",
        "2021-03-05",
        " 2023-07-01 10:00:00.5 ",
        "nope",
        None,
    ]
    rows = [
        {
            "review_id": rng.choice([f"r{rng.randrange(count)}"] * 8 + ["", None]),
            "user_id": rng.choice(
                [f"u{rng.randrange(30)}"] * 6 + ["regular"] * 3 + ["", None]
            ),
            "business_id": rng.choice(
                [f"b{rng.randrange(12)}"] * 8
                + ["hot"] * 6
                + ["B1", "b1 ", "None", "", None]
            ),
            "stars": rng.choice(
                [1.0, 2.0, 3.0, 4.0, 5.0] * 3 + [4.5, 0.0, -1.0, 10.0, None]
            ),
            "useful": rng.choice([0, 1, 7, -1, None]),
            "text": rng.choice(
                [rng.choice([" ", ". ", "\n"]).join(rng.choices(words, k=6))] * 9
                + ["", "?!", None]
            ),
            "date": rng.choice(dates),
        }
        for _ in range(count)
    ]
    return [*rows, *rows[:20], {}, {}]
