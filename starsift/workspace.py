"""Helpers for fault-tolerant intermediate results, caching and parallelism."""

from __future__ import annotations

import io
import tempfile
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from starsift.files import HadoopPath, TemporaryFolder
from starsift.session import (
    SHUFFLE_PARTITIONS,
    get_static_shuffle_partitions,
    is_local,
    overridden,
)

_shipped_app_ids: set[str] = set()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a temporary folder under the shared root."""
    return TemporaryFolder(spark, get_shared_root(spark), f"starsift-{label}")


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, so that it need not be installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = HadoopPath(
        spark,
        f"{create_scratch_folder(spark, 'library').path}/{package_dir.name}-library.zip",
    )
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.uri())
    _shipped_app_ids.add(sc.applicationId)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that executor loss never triggers recomputation."""
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession, label).path)


@contextmanager
def materialized(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch table when the block exits."""
    with create_scratch_folder(df.sparkSession, label) as folder:
        yield _write_and_read_back(df, folder)


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def checkpoint_partitioned(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of ``df`` that preserves its partitioning, so a later join need not shuffle it.

    Adaptive query execution hides the output partitioning, so it is disabled while checkpointing.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(
            create_scratch_folder(spark, "checkpoints").path
        )
    with overridden(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            SHUFFLE_PARTITIONS: get_static_shuffle_partitions(spark),
        },
    ):
        return df.checkpoint()


def constant_table(
    spark: SparkSession, schema: StructType | str, *rows: Sequence[Any]
) -> DataFrame:
    """Build a small DataFrame of zero or more literal ``rows``. Unlike ``createDataFrame``, needs no Python worker."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    values = array(*(struct(*map(lit, row)).cast(row_type) for row in rows)).cast(
        ArrayType(row_type)
    )
    return spark.range(1, numPartitions=1).select(inline(values))


@contextmanager
def cached(*dfs: DataFrame) -> Iterator[None]:
    """Keep ``dfs`` cached for the duration of the block."""
    for df in dfs:
        df.persist()
    try:
        yield
    finally:
        for df in reversed(dfs):
            df.unpersist()


def ensure_parallelism(df: DataFrame, min_splits_per_core: float = 0.75) -> DataFrame:
    """Repartition a scan that has too few splits to keep the cores busy. Large inputs are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if df.rdd.getNumPartitions() < min_splits_per_core * num_cores
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
