"""Replay a recorded stream through a job, using its original micro-batches.

Per-batch results depend on the batch boundaries, so reproducing them requires the same boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.files import HadoopPath
from starsift.streaming.job import StreamJob
from starsift.workspace import create_scratch_folder, ensure_parallelism


class Replay:
    """Exposes a table of records as the stream ``records``, one micro-batch per ``batch_no``.

    The table is staged once, partitioned by batch, in ``folder``, which must be empty and shared. Each
    partition is then moved as a whole to the stream's input folder once the previous batch completes.
    """

    def __init__(self, recording: DataFrame, folder: str):
        self._spark = recording.sparkSession
        self._waiting = f"{folder}/waiting"
        self._inbox = f"{folder}/inbox"
        # Each batch gets only a fraction of the splits, but should still use every core.
        staged_df = ensure_parallelism(recording, min_splits_per_core=8).withColumn(
            "batch", col("batch_no")
        )
        staged_df.write.partitionBy("batch").parquet(self._waiting)
        HadoopPath(self._spark, self._inbox).make_folder()
        self.records = self._spark.readStream.schema(recording.schema).parquet(
            self._inbox, recursiveFileLookup=True
        )

    def batches_left(self) -> list[int]:
        names = HadoopPath(self._spark, self._waiting).names("batch=*")
        return sorted(int(name.removeprefix("batch=")) for name in names)

    def run(self, job: StreamJob) -> DataFrame:
        """Feed all remaining batches to ``job``, which must read ``records``, and return its result."""
        with job.running() as queries:

            def process_available() -> None:
                for query in queries:
                    query.processAllAvailable()

            # Let a restarted job finish its interrupted batch first.
            process_available()
            for batch_no in self.batches_left():
                HadoopPath(self._spark, f"{self._waiting}/batch={batch_no}").move_to(
                    f"{self._inbox}/batch_{batch_no}"
                )
                process_available()
        return job.read()


def replay(
    recording: DataFrame, make_job: Callable[[DataFrame], StreamJob]
) -> DataFrame:
    """Run the job built by ``make_job`` on a `Replay` of the whole ``recording`` and return its result."""
    with create_scratch_folder(recording.sparkSession, "replay") as folder:
        source = Replay(recording, folder)
        return source.run(make_job(source.records))
