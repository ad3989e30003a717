"""Parquet tables with upserts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from starsift.files import HadoopPath
from starsift.llm.key_filter import split_by_keys
from starsift.operators.versions import get_latest_records
from starsift.workspace import constant_table


class _Commit(NamedTuple):
    version: int
    is_full: bool
    load: str


class KeyedTable:
    """A merge-on-read table that is unique on ``keys``, stored as versioned Parquet directories.

    An upsert writes only a delta, which becomes visible once its commit marker exists, so a failed write
    has no effect. For each key, the row ranked highest by ``order_by`` is kept, with ties going to the
    later write. After ``merge_after`` upserts the table is compacted, which bounds the merge cost of reads.

    Concurrent writers are not supported. Old versions are never deleted: see `superseded_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        merge_after: int = 64,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._order = [*order_by, "version"]
        self._merge_after = merge_after
        self._known: list[_Commit] = []

    def upsert(self, df: DataFrame, load: str = "") -> None:
        """Upsert ``df``, which must have at most one row per key. ``load`` identifies the write for `has_load`."""
        commits = self._commits()
        active_commits = self._live(commits)
        if len(active_commits) < self._merge_after:
            self._commit(df, _Commit(len(commits), not active_commits, load))
        else:
            updates = df.select(*self.schema.names, lit(len(commits)).alias("version"))
            self._commit(
                self._merged(self._scan(active_commits).unionByName(updates)),
                _Commit(len(commits), True, load),
            )

    def replace(self, df: DataFrame, load: str = "") -> None:
        """Overwrite the table with ``df``, which may be derived from `read`."""
        self._commit(df, _Commit(len(self._commits()), True, load))

    def has_load(self, load: str) -> bool:
        """Return whether a write named ``load`` was committed. Use this to make updates idempotent."""
        return any(commit.load == load for commit in self._commits())

    def writes(self) -> int:
        """Return the number of committed writes, including those made by other instances."""
        return len(self._commits())

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame."""
        active_commits = self._live(self._commits())
        df = self._scan(active_commits)
        return (self._merged(df) if len(active_commits) > 1 else df).drop("version")

    def lookup(
        self,
        lookup_keys: DataFrame,
        n_keys: int | None = None,
        with_version: bool = False,
    ) -> DataFrame:
        """Return the current rows matching ``lookup_keys`` (a subset of the key columns), merging only those rows.

        If its row count ``n_keys`` is given, a Bloom filter also drops most non-matching rows before the shuffle.
        ``with_version`` adds ``version``, the latest commit that contributed to each row.
        """
        df = self._scan(self._live(self._commits()))
        if n_keys is not None:
            df, _ = split_by_keys(df, lookup_keys, lookup_keys.columns[0], n_keys)
        aliased_keys = lookup_keys.select(
            *(col(key).alias(f"_wanted_{key}") for key in lookup_keys.columns)
        )
        join_condition = [
            col(key).eqNullSafe(col(f"_wanted_{key}")) for key in lookup_keys.columns
        ]
        matched = self._merged(df.join(aliased_keys, join_condition, "left_semi"))
        return matched if with_version else matched.drop("version")

    def last_touched(self, key: str) -> DataFrame:
        """Return the current rows whose ``key`` appears in the last commit, flagging those it ``changed``.

        A full rewrite marks every row as changed.
        """
        commits = self._commits()
        df = self._scan(commits[-1:])
        if len(self._live(commits)) > 1:
            df = self.lookup(df.select(key).distinct(), with_version=True)
        return df.withColumn("changed", col("version") == len(commits) - 1).drop(
            "version"
        )

    def unmerged(self) -> DataFrame:
        """Return the rows that `read` would merge, including superseded ones. Requires no shuffle."""
        return self._scan(self._live(self._commits())).drop("version")

    def superseded_folders(self) -> list[str]:
        """List the directories that new reads no longer need, so that a retention policy can remove them."""
        commits = self._commits()
        return [
            self._folder(commit)
            for commit in commits[: len(commits) - len(self._live(commits))]
        ]

    def _merged(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self.keys, self._order)

    def _commit(self, df: DataFrame, commit: _Commit) -> None:
        typed = df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        typed.write.mode("overwrite").parquet(self._folder(commit))
        marker = f"{commit.version:012d}.{'full' if commit.is_full else 'changes'}.{quote(commit.load, safe='')}"
        HadoopPath(self.spark, f"{self.path}/_commits/{marker}").write_text()

    def _commits(self) -> list[_Commit]:
        """Return all commits in order. Only new markers are fetched, since long-running streams create many."""
        commit_dir = HadoopPath(self.spark, f"{self.path}/_commits")
        commits = list(self._known)
        while names := commit_dir.names(f"{len(commits):012d}.*" if commits else "*"):
            for version, kind, load in (name.split(".", 2) for name in names):
                commits.append(_Commit(int(version), kind == "full", unquote(load)))
        self._known = commits
        return commits

    @staticmethod
    def _live(commits: list[_Commit]) -> list[_Commit]:
        return commits[
            max((commit.version for commit in commits if commit.is_full), default=0) :
        ]

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/version={commit.version}"

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType([*self.schema, StructField("version", LongType())])
        if not commits:
            return constant_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, commits))
        )


class AdditiveTable(KeyedTable):
    """A `KeyedTable` whose upserts increment the existing values for a key without reading them."""

    def _merged(self, df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        )
        return df.groupBy(*self.keys).agg(*sums, F.max("version").alias("version"))
