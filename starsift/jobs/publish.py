"""Publish a dump to a streaming service in checkpointed batches (waves)."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    octet_length,
    percentile_approx,
    zeroifnull,
)

from starsift.files import HadoopPath
from starsift.functions.numbers import content_fingerprint
from starsift.operators.records import to_records
from starsift.schemas import LINE_SCHEMA
from starsift.sources.receivers import OUTCOME_SCHEMA, DeliveryPolicy, Receiver, deliver
from starsift.workspace import constant_table, run_concurrently

logger = logging.getLogger(__name__)

# A wave of this size takes a few seconds to process, which bounds the work lost to an interruption.
WAVE_BYTES_PER_CORE = 32 * 1024 * 1024


@dataclass(frozen=True)
class PublishCheckpoint:
    """Checkpoint for the dump identified by ``fingerprint``. Lines through ``last_line_no`` have been processed."""

    fingerprint: str
    waves_done: int = 0
    last_line_no: int | None = None


class Publisher:
    """Publishes a dump's valid lines as records keyed by business and tracks delivery state under ``path``.

    ``outcomes`` records the status of every line. ``quarantine`` holds oversize and malformed lines, and
    ``undelivered`` holds lines that exhausted their retries and can be republished by a later run.
    Delivery is at-least-once: an interrupted wave or task is resent.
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
        self._progress_file = HadoopPath(spark, f"{path}/progress.json")

    def publish(
        self,
        lines: DataFrame,
        lines_per_wave: int | None = None,
        on_progress: Callable[[PublishCheckpoint], None] | None = None,
    ) -> None:
        """Publish numbered ``lines``, resuming from the checkpoint if a previous run was interrupted.

        The checkpoint is saved after each wave, passed to ``on_progress``, and cleared on completion. Each wave
        has about ``lines_per_wave`` lines, or is sized by `WAVE_BYTES_PER_CORE` by default. Waves are line number
        ranges, so each scans only its own part of a table stored in line order. Resuming with input that
        differs from the interrupted run raises ``ValueError``.
        """
        fingerprint, wave_ends = _plan_waves(lines, lines_per_wave)
        checkpoint = self._begin(fingerprint)
        for last_line_no in wave_ends:
            if checkpoint.waves_done and last_line_no <= checkpoint.last_line_no:
                continue
            self._send_wave(lines.filter(col("line_no") <= last_line_no), checkpoint)
            checkpoint = PublishCheckpoint(
                fingerprint, checkpoint.waves_done + 1, last_line_no
            )
            self._progress_file.replace_text(json.dumps(asdict(checkpoint)))
            logger.info("published up to line %d", last_line_no)
            if on_progress:
                on_progress(checkpoint)
        run_concurrently(
            self._spark,
            lambda: self._set_aside("quarantine", "oversize", "malformed"),
            lambda: self._set_aside("undelivered", "undelivered"),
        )
        self._progress_file.replace_text("")

    def progress(self) -> PublishCheckpoint | None:
        """The saved progress of an unfinished run, if there is one."""
        checkpoint_json = self._progress_file.read_text()
        return (
            PublishCheckpoint(**json.loads(checkpoint_json))
            if checkpoint_json
            else None
        )

    def outcomes(self) -> DataFrame:
        return self._spark.read.schema(OUTCOME_SCHEMA).parquet(
            f"{self._path}/outcomes", recursiveFileLookup=True
        )

    def quarantine(self) -> DataFrame:
        return self._spark.read.schema(f"{LINE_SCHEMA}, status string").parquet(
            f"{self._path}/quarantine"
        )

    def undelivered(self) -> DataFrame:
        """Return undelivered lines in the schema `publish` expects. Republish them using a different ``path``."""
        return self._spark.read.schema(LINE_SCHEMA).parquet(f"{self._path}/undelivered")

    def _begin(self, fingerprint: str) -> PublishCheckpoint:
        checkpoint = self.progress()
        if checkpoint is None:
            constant_table(self._spark, OUTCOME_SCHEMA).write.mode("overwrite").parquet(
                f"{self._path}/outcomes"
            )
            return PublishCheckpoint(fingerprint)
        if checkpoint.fingerprint != fingerprint:
            raise ValueError(f"{self._path} holds an unfinished run over another dump")
        return checkpoint

    def _send_wave(self, lines: DataFrame, checkpoint: PublishCheckpoint) -> None:
        if checkpoint.waves_done:
            lines = lines.filter(col("line_no") > checkpoint.last_line_no)
        outcomes = deliver(to_records(lines), self._receiver, self._policy)
        outcomes.write.mode("overwrite").parquet(
            f"{self._path}/outcomes/wave_{checkpoint.waves_done}"
        )

    def _set_aside(self, table_name: str, *statuses: str) -> None:
        lines = (
            self.outcomes()
            .filter(col("status").isin(*statuses))
            .select("line_no", "value", "status")
        )
        lines.write.mode("overwrite").parquet(f"{self._path}/{table_name}")


def _plan_waves(lines: DataFrame, lines_per_wave: int | None) -> tuple[str, list[int]]:
    """Return the dump's fingerprint and each wave's last line number, using quantiles as numbering may have gaps."""
    total_bytes = zeroifnull(F.sum(octet_length("value"))) + count("*")
    stats = lines.agg(
        content_fingerprint("line_no", "value"),
        count("*"),
        total_bytes,
        F.max("line_no"),
    )
    fingerprint, n_lines, total_bytes, max_line_no = stats.first()
    wave_bytes = (
        WAVE_BYTES_PER_CORE * lines.sparkSession.sparkContext.defaultParallelism
    )
    n_waves = math.ceil(
        n_lines / lines_per_wave if lines_per_wave else total_bytes / wave_bytes
    )
    if n_waves <= 1:
        return fingerprint, [max_line_no] * n_waves
    boundaries = lines.agg(
        percentile_approx("line_no", [wave / n_waves for wave in range(1, n_waves)])
    ).first()[0]
    return fingerprint, sorted({*boundaries, max_line_no})
