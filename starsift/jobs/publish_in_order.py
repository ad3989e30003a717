"""Publish a dump so that consumers can read each key's records in file order.

Sending each key's records sequentially would bottleneck a hot key on one task. Instead, every record
carries its ``position`` within its key, records are sent in parallel, and the consumer restores the order.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.files import HadoopPath
from starsift.functions.numbers import content_fingerprint
from starsift.operators.ranking import with_row_number_no_ties
from starsift.operators.records import to_records
from starsift.operators.skew import salted_join
from starsift.sources.receivers import DeliveryPolicy, Receiver, deliver_with_retries
from starsift.workspace import materialized, ship_library

LANE_BYTES = 128 * 1024 * 1024

ShouldStop = Callable[[pa.RecordBatch], bool]


class OrderedPublisher:
    """Publishes a dump's valid lines with their positions, checkpointing under ``path`` after every record group.

    Lines are hash-partitioned into lanes. One task sends each lane in line order and checkpoints its last
    delivered line number to a small file, so checkpointed groups are not resent after a restart or executor loss.
    """

    def __init__(
        self,
        spark: SparkSession,
        receiver: Receiver,
        path: str,
        policy: DeliveryPolicy | None = None,
    ):
        self._spark = spark
        self._receiver = receiver
        self._path = path
        self._policy = policy or DeliveryPolicy()
        self._run_file = HadoopPath(spark, f"{path}/progress.json")

    def publish(
        self, lines: DataFrame, should_stop: ShouldStop = lambda group: False
    ) -> bool:
        """Publish numbered ``lines``, or resume an unfinished run on them. Returns whether all are sent now.

        A lane halts before a group for which ``should_stop`` holds, say past a deadline, and at one that the
        receiver keeps refusing. Oversize and malformed lines replace ``<path>/quarantine``.
        """
        ship_library(self._spark)
        records = to_records(lines)
        defect = col("defect")
        invalid_text = when(defect.isNotNull(), col("data").cast("string")).alias(
            "value"
        )
        metadata = records.select(
            *records.drop("data").columns,
            xxhash64("data").alias("content"),
            invalid_text,
        )
        with materialized(metadata, "line-keys") as line_keys:
            run_state = self._begin(line_keys.filter(defect.isNull()))
            invalid_lines = line_keys.filter(defect != "blank").select(
                "line_no", "value", defect.alias("status")
            )
            invalid_lines.write.mode("overwrite").parquet(f"{self._path}/quarantine")
            positions = _positions(line_keys.filter(defect.isNull()))

        checkpoint_dir = HadoopPath(
            self._spark, f"{self._path}/lanes/{run_state['id']}"
        )
        checkpoint_dir.make_folder()
        send = partial(
            _send_lanes,
            receiver=self._receiver,
            policy=self._policy,
            uri=checkpoint_dir.uri(),
            stop=should_stop,
        )
        n_stopped = (
            _partition_by_lane(
                records.filter(defect.isNull()), positions, run_state["lanes"]
            )
            .mapInArrow(send, "lane int")
            .count()
        )
        if not n_stopped:
            self._run_file.replace_text("")
        return not n_stopped

    def is_unfinished(self) -> bool:
        return bool(self._run_file.read_text())

    def _begin(self, valid_records: DataFrame) -> dict:
        aggregates = [
            content_fingerprint("line_no", "content"),
            count("*"),
            zeroifnull(F.sum("payload_bytes")),
        ]
        fingerprint, n_records, total_bytes = valid_records.agg(*aggregates).first()
        if not self.is_unfinished():
            n_groups = math.ceil(n_records / self._policy.group_records)
            n_cores = self._spark.sparkContext.defaultParallelism
            n_lanes = max(
                math.ceil(total_bytes / LANE_BYTES), min(n_groups, n_cores), 1
            )
            self._run_file.replace_text(
                json.dumps(
                    {"id": uuid.uuid4().hex, "dump": fingerprint, "lanes": n_lanes}
                )
            )
        run_state = json.loads(self._run_file.read_text())
        if run_state["dump"] != fingerprint:
            raise ValueError(f"{self._path} holds an unfinished run over another dump")
        return run_state


def consume_in_order(received: DataFrame) -> DataFrame:
    """Return each key's ``received`` records up to its first missing position.

    Redelivered records are deduplicated, and ``deliveries`` counts how many times each was received.
    """
    position_cols = ["partition_key", "position"]
    position = col("position")
    positions = received.select(position_cols).distinct()
    predecessors = positions.withColumns(
        {"position": position - 1, "followed": lit(True)}
    )
    key_stats = (
        positions.join(predecessors, position_cols, "left")
        .groupBy("partition_key")
        .agg(
            F.min(position).alias("first"),
            F.min(when(isnull("followed"), position)).alias("until"),
            count("*").alias("size"),
        )
    )
    records = received.groupBy("line_no", *position_cols).agg(
        count("*").alias("deliveries"), F.min("data").alias("data")
    )
    joined = salted_join(
        records, key_stats, "partition_key", size="size", scatter_by="position"
    )
    return joined.filter((col("first") == 1) & (position <= col("until"))).select(
        records.columns
    )


def _positions(records: DataFrame) -> DataFrame:
    numbered = with_row_number_no_ties(
        records.select("partition_key", "line_no"),
        ["partition_key", "line_no"],
        "place",
    )
    key_stats = numbered.groupBy("partition_key").agg(
        F.min("place").alias("first"), count("*").alias("size")
    )
    joined = salted_join(
        numbered, key_stats, "partition_key", size="size", scatter_by="line_no"
    )
    return joined.select("line_no", (col("place") - col("first") + 1).alias("position"))


def _partition_by_lane(
    records: DataFrame, positions: DataFrame, n_lanes: int
) -> DataFrame:
    """Attach positions to records and assign one partition per lane, shuffling the payloads only once."""
    combined = records.unionByName(positions, allowMissingColumns=True)
    partitioned = combined.withColumn(
        "lane", pmod(F.hash("line_no"), lit(n_lanes))
    ).repartitionById(n_lanes, "lane")
    with_positions = partitioned.withColumn(
        "position", F.max("position").over(Window.partitionBy("lane", "line_no"))
    )
    return with_positions.filter(col("data").isNotNull()).sortWithinPartitions(
        "lane", "line_no"
    )


def _send_lanes(
    batches: Iterator[pa.RecordBatch],
    receiver: Receiver,
    policy: DeliveryPolicy,
    uri: str,
    stop: ShouldStop,
) -> Iterator[pa.RecordBatch]:
    """Send each lane's pending records and yield the ids of lanes that stop early."""
    fs, checkpoint_dir = FileSystem.from_uri(uri)
    lane_batches = (
        batch.filter(pc.equal(batch["lane"], lane))
        for batch in batches
        for lane in pc.unique(batch["lane"])
    )
    with receiver.connect() as send:
        for lane, pending in groupby(
            lane_batches, lambda batch: batch["lane"][0].as_py()
        ):
            checkpoint_path = f"{checkpoint_dir}/{lane}"
            if fs.get_file_info(checkpoint_path).is_file:
                with fs.open_input_stream(checkpoint_path) as checkpoint_file:
                    last_line_no = int(checkpoint_file.read())
                pending = (
                    batch.filter(pc.greater(batch["line_no"], last_line_no))
                    for batch in pending
                )
            for group in (group for batch in pending for group in policy.groups(batch)):
                if (
                    stop(group)
                    or not deliver_with_retries(group, send, policy)["delivered"].all()
                ):
                    yield group.select(["lane"])[:1]
                    break
                with fs.open_output_stream(
                    temp_path := f"{checkpoint_path}.{uuid.uuid4().hex}"
                ) as stream:
                    stream.write(str(group["line_no"][-1].as_py()).encode())
                fs.move(temp_path, checkpoint_path)
