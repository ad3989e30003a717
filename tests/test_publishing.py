"""Tests for converting lines to records and publishing them. Receiver failures are simulated."""

from contextlib import contextmanager, nullcontext
from datetime import datetime
from unittest.mock import ANY

import pyarrow as pa
import pytest
from pyspark import TaskContext

from starsift.jobs.publish import PublishCheckpoint, Publisher
from starsift.jobs.publish_in_order import OrderedPublisher, consume_in_order
from starsift.operators.records import (
    MAX_PAYLOAD_BYTES,
    delivery_totals,
    partition_key_load,
    to_records,
)
from starsift.schemas import LINE_SCHEMA, RECORD_SCHEMA
from starsift.sources.receivers import (
    ARRIVAL_SCHEMA,
    DeliveryPolicy,
    create_arrival_log,
    deliver_with_retries,
    create_folder_receiver,
)
from tests.building import line, make_lines, table
from tests.comparing import assert_same_rows, collect_rows


def make_record_batch(*sizes: int) -> pa.RecordBatch:
    rows = [
        {"line_no": i, "partition_key": "k", "data": b"", "payload_bytes": size}
        for i, size in enumerate(sizes)
    ]
    return pa.RecordBatch.from_pylist(rows)


def read_received_records(spark, path: str):
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def test_payload_limit_counts_trimmed_utf8_bytes(spark):
    max_payload = '{"text":"' + "é" * ((MAX_PAYLOAD_BYTES - 12) // 2) + 'x"}'
    records = to_records(
        make_lines(
            spark,
            [f" {max_payload}\t\r", f"{max_payload},", "x" * (MAX_PAYLOAD_BYTES + 1)],
        )
    )
    assert_same_rows(
        records.select("line_no", "defect", "payload_bytes"),
        [
            (1, None, MAX_PAYLOAD_BYTES),
            (2, "oversize", MAX_PAYLOAD_BYTES + 1),
            (3, "oversize", MAX_PAYLOAD_BYTES + 1),
        ],
    )


def test_batches_respect_record_and_byte_limits():
    assert [
        batch.num_rows
        for batch in DeliveryPolicy().groups(make_record_batch(*[1] * 1001))
    ] == [500, 500, 1]
    assert [
        batch.num_rows
        for batch in DeliveryPolicy(group_bytes=10).groups(
            make_record_batch(4, 6, 1, 11, 5)
        )
    ] == [2, 1, 1, 1]


def test_retries_only_failed_records():
    requests, backoff_delays = [], []

    def send(batch):
        requests.append(batch.column("line_no").to_pylist())
        if len(requests) == 2:
            raise ConnectionError("throttled")
        return [
            line_no == 0 or (line_no == 1 and len(requests) == 3)
            for line_no in requests[-1]
        ]

    outcome = deliver_with_retries(
        make_record_batch(1, 1, 1), send, DeliveryPolicy(sleep=backoff_delays.append)
    )
    assert requests == [[0, 1, 2], [1, 2], [1, 2], [2], [2]]
    assert backoff_delays == [2, 4, 8, 16, 30]
    assert {name: values.tolist() for name, values in outcome.items()} == {
        "attempts": [1, 3, 5],
        "delivered": [True, True, False],
        "wait_seconds": [0, 6, 60],
    }


def test_ack_count_mismatch_raises():
    with pytest.raises(ValueError, match="1 answers for 2 records"):
        deliver_with_retries(
            make_record_batch(1, 1), lambda batch: [True], DeliveryPolicy()
        )


def test_publishes_only_valid_payloads(spark, out):
    valid_payloads = {
        '{"business_id":"é"}': "é",
        '{"business_id":""},': "",
        '{"business_id":17}': "17",
        '{"business_id":null}': "default_partition",
        '{"reply":{"business_id":"x"}}': "default_partition",
    }
    dump = make_lines(
        spark, [*(f" {payload}\r" for payload in valid_payloads), "\t", " {broken"]
    )
    publisher = Publisher(
        spark, create_folder_receiver(spark, f"{out}/stream"), f"{out}/ledger"
    )
    for _ in range(2):
        publisher.publish(dump)
        assert_same_rows(
            read_received_records(spark, f"{out}/stream").select(
                "data", "partition_key"
            ),
            [(payload.encode(), key) for payload, key in valid_payloads.items()],
        )
    assert_same_rows(
        publisher.outcomes().groupBy("status").count(),
        [("sent", 5), ("blank", 1), ("malformed", 1)],
    )
    assert collect_rows(publisher.quarantine()) == [(7, " {broken", "malformed")]


def test_undelivered_lines_can_be_republished(spark, out):
    class RejectSecondLineReceiver:
        def connect(self):
            return nullcontext(
                lambda batch: [
                    line_no != 2 for line_no in batch.column("line_no").to_pylist()
                ]
            )

    publisher = Publisher(
        spark,
        RejectSecondLineReceiver(),
        f"{out}/first",
        DeliveryPolicy(sleep=lambda seconds: None),
    )
    publisher.publish(make_lines(spark, [{"stars": 1}, {"stars": 2}]))
    assert_same_rows(
        publisher.outcomes().select("line_no", "status", "attempts"),
        [(1, "sent", 1), (2, "undelivered", 5)],
    )

    Publisher(
        spark, create_folder_receiver(spark, f"{out}/stream"), f"{out}/second"
    ).publish(publisher.undelivered())
    assert collect_rows(
        read_received_records(spark, f"{out}/stream").select("sequence_no", "data")
    ) == [(2, b'{"stars": 2}')]


def test_task_retry_does_not_duplicate_records(spark, out):
    receiver = create_folder_receiver(spark, f"{out}/stream")

    class FailOnceAfterDeliveryReceiver:
        @contextmanager
        def connect(self):
            with receiver.connect() as send:
                yield send
            if TaskContext.get().attemptNumber() == 0:
                raise MemoryError

    publisher = Publisher(spark, FailOnceAfterDeliveryReceiver(), f"{out}/ledger")
    publisher.publish(make_lines(spark, ["{}"] * 1200))
    assert sorted(
        row.sequence_no
        for row in read_received_records(spark, f"{out}/stream").collect()
    ) == list(range(1, 1201))
    assert publisher.outcomes().count() == 1200


@pytest.mark.parametrize("stop_after", [1, 3])
def test_interrupted_run_resumes_from_checkpoint(spark, out, stop_after):
    line_nos = [-4, 1, 2, 30, 500, 10**12]
    dump = table(
        spark,
        LINE_SCHEMA,
        [(line_no, line({"business_id": "a"})) for line_no in line_nos],
    )

    def make_publisher(stream: str) -> Publisher:
        return Publisher(
            spark, create_folder_receiver(spark, f"{out}/{stream}"), f"{out}/ledger"
        )

    def interrupt(checkpoint: PublishCheckpoint) -> None:
        if checkpoint.waves_done == stop_after:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        make_publisher("before").publish(dump, lines_per_wave=2, on_progress=interrupt)
    resumed = make_publisher("after")
    assert resumed.progress() == PublishCheckpoint(
        ANY, stop_after, line_nos[2 * stop_after - 1]
    )
    for other_dump in (
        make_lines(spark, ["{}"]),
        dump.selectExpr("line_no", "replace(value, 'a', 'b') AS value"),
    ):
        with pytest.raises(ValueError, match="unfinished run"):
            resumed.publish(other_dump)
    resumed.publish(dump, lines_per_wave=2)

    for stream, expected in (
        ("before", line_nos[: 2 * stop_after]),
        ("after", line_nos[2 * stop_after :]),
    ):
        assert (
            sorted(
                row.sequence_no
                for row in read_received_records(spark, f"{out}/{stream}").collect()
            )
            == expected
        )
    assert sorted(row.line_no for row in resumed.outcomes().collect()) == line_nos
    assert resumed.progress() is None


def test_default_checkpoint_interval_depends_on_input_size(spark, out, monkeypatch):
    monkeypatch.setattr(
        "starsift.jobs.publish.WAVE_BYTES_PER_CORE",
        300 // spark.sparkContext.defaultParallelism,
    )
    publisher = Publisher(
        spark, create_folder_receiver(spark, f"{out}/stream"), f"{out}/ledger"
    )
    checkpoints = []
    publisher.publish(make_lines(spark, ["{}"] * 300), on_progress=checkpoints.append)
    assert [checkpoint.last_line_no for checkpoint in checkpoints] == [100, 200, 300]


def test_ordered_publisher_resends_only_uncheckpointed_records(spark, out):
    keys = {
        line_no: "hot" if line_no % 3 else f"k{line_no % 4}" for line_no in range(1, 61)
    }
    dump = make_lines(
        spark, [*({"business_id": key} for key in keys.values()), "{broken", ""]
    )
    arrival_log = create_arrival_log(spark, out)

    class FailOnceAfterLine50Receiver:
        @contextmanager
        def connect(self):
            def send(batch):
                acks = send_to_log(batch)
                if (
                    50 in batch["line_no"].to_pylist()
                    and TaskContext.get().attemptNumber() == 0
                ):
                    raise SystemExit
                return acks

            with arrival_log.connect() as send_to_log:
                yield send

    policy = DeliveryPolicy(group_records=1)
    publisher = OrderedPublisher(
        spark, FailOnceAfterLine50Receiver(), f"{out}/_ledger", policy
    )
    assert not publisher.publish(
        dump, should_stop=lambda batch: batch["line_no"][0].as_py() > 20
    )
    assert publisher.is_unfinished() and spark.read.parquet(out).count() == 20
    with pytest.raises(ValueError, match="unfinished run"):
        publisher.publish(dump.filter("line_no != 5"))
    assert publisher.publish(dump.repartition(5)) and not publisher.is_unfinished()

    expected = [
        (line_no, key, list(keys.values())[:line_no].count(key), 1 + (line_no == 50))
        for line_no, key in keys.items()
    ]
    assert_same_rows(consume_in_order(spark.read.parquet(out)).drop("data"), expected)
    assert collect_rows(spark.read.parquet(f"{out}/_ledger/quarantine")) == [
        (61, "{broken", "malformed")
    ]


def test_ordered_consumer_stops_at_sequence_gap(spark):
    key_positions = [("a", 2), ("a", 1), ("a", 4), ("b", 2)]
    arrivals = table(
        spark,
        ARRIVAL_SCHEMA,
        [(i, key, b"", position) for i, (key, position) in enumerate(key_positions)],
    )
    assert_same_rows(
        consume_in_order(arrivals).select("partition_key", "position"),
        [("a", 1), ("a", 2)],
    )


def test_partition_key_load_and_delivery_totals(spark):
    arrivals = [
        (1, 7, "a", b"12"),
        (2, 5, "a", b"\xff"),
        (2, 6, "a", b"\xff"),
        (3, 5, "A", b""),
    ]
    rows = [
        (sequence_no, datetime(2025, 1, 1, 9, minute, 59), key, data)
        for sequence_no, minute, key, data in arrivals
    ]
    records = table(spark, RECORD_SCHEMA, rows)
    peak_minute = datetime(2025, 1, 1, 9, 5)
    assert_same_rows(
        partition_key_load(records),
        [("a", 3, 4, 0.75, peak_minute, 1), ("A", 1, 0, 0.25, peak_minute, 1)],
    )
    assert_same_rows(
        delivery_totals(records), [("a", 2, 3, 1, 2, 3), ("A", 1, 0, 3, 3, 1)]
    )
