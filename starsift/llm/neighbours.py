"""Approximate nearest neighbours by Euclidean distance, with multiprobe p-stable hashing.

The index is sharded by id, and each shard holds all hash tables for its own vectors. A vector is therefore
shuffled once rather than once per table, a skewed bucket is spread over all shards, and a candidate found in
several tables is scored once. Queries are streamed through each shard in blocks, and only its top ``k`` are emitted.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starsift.llm.arrays import to_list_array, concat_ranges, run_starts
from starsift.llm.stable_hashing import StableHashes
from starsift.operators.ranking import top_k_per_group
from starsift.workspace import materialize, ship_library

# Target number of vector components per shard: 32 MB as doubles.
SHARD_VALUES = 2**22

_BLOCK_ROWS = 64


@dataclass(frozen=True)
class VectorIndex:
    """A sharded LSH index. ``vectors`` holds every indexed ``vec_id`` with its ``embedding`` and ``buckets``."""

    vectors: DataFrame
    hashes: StableHashes
    size: int
    shards: int


def build_index(
    embeddings: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    sample_queries: int = 200,
    shard_values: int = SHARD_VALUES,
) -> VectorIndex:
    """Index every valid row of ``embeddings`` (``vec_id``, ``embedding``).

    The bucket width is tuned to the smallest value at which ``sample_queries`` sampled rows reach the target
    ``recall`` of their exact ``k`` nearest neighbours. Only these rows and their neighbours are collected.

    Rows are skipped if their id is null, or if their vector is null, zero, has a null or non-finite
    component, or does not have the most common dimension. Ids are deduplicated, keeping the smallest vector.
    Other columns are ignored, and empty input produces an empty index.
    """
    spark = embeddings.sparkSession
    ship_library(spark)
    vectors = materialize(_clean_embeddings(embeddings), "vectors")
    dimension_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dimension, size = dimension_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    vectors = vectors.where(F.size("embedding") == dimension)
    n_shards = max(
        math.ceil(size * max(dimension, 64) / shard_values),
        spark.sparkContext.defaultParallelism,
    )

    sample = materialize(
        vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(sample_queries),
        "sample-queries",
    )
    ground_truth = _search_top_k(vectors, sample, None, n_shards, k).join(
        sample.toDF("query_id", "query"), "query_id"
    )
    hashes = _fit_bucket_width(
        StableHashes(dimension),
        vectors.join(broadcast(ground_truth), "vec_id").toArrow(),
        recall,
    )

    @arrow_udf("array<int>")
    def compute_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                keys = hashes.buckets(_to_matrix(batch[start : start + 1024]))
                yield to_list_array(
                    keys.ravel(), np.arange(len(keys) + 1) * hashes.tables
                )

    return VectorIndex(
        vectors.withColumn("buckets", compute_buckets("embedding")),
        hashes,
        size,
        n_shards,
    )


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, 1-based ``rank``, ``vec_id`` and distance ``score``.

    ``queries`` are cleaned as in `build_index`, and never match their own id. Distances are exact, in
    double precision, and ties go to the smaller id. A query with fewer than ``k`` candidates falls back to
    brute-force search, so it returns fewer than ``k`` results only if the index has no more rows.
    """
    queries = materialize(
        _clean_embeddings(queries).where(F.size("embedding") == index.hashes.dimension),
        "queries",
    )
    neighbours = materialize(
        _search_top_k(index.vectors, queries, index.hashes, index.shards, k),
        "neighbours",
    )
    completed_ids = neighbours.where(col("rank") == k).select(
        col("query_id").alias("vec_id")
    )
    if completed_ids.count() == queries.count():
        return neighbours
    fallback_neighbours = exact_neighbours(
        index, queries.join(completed_ids, "vec_id", "left_anti"), k
    )
    return neighbours.join(
        completed_ids.toDF("query_id"), "query_id", "left_semi"
    ).unionByName(fallback_neighbours)


def exact_neighbours(index: VectorIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Compute `nearest_neighbours` by brute force, as ground truth for measuring recall."""
    queries = _clean_embeddings(queries).where(
        F.size("embedding") == index.hashes.dimension
    )
    return _search_top_k(index.vectors.drop("buckets"), queries, None, index.shards, k)


def _clean_embeddings(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    vec_id = col("vec_id").cast("long").alias("vec_id")
    return df.where(is_valid).groupBy(vec_id).agg(F.min("embedding").alias("embedding"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def _fit_bucket_width(
    hashes: StableHashes, pairs: pa.Table, recall: float
) -> StableHashes:
    if not pairs.num_rows or not (max_distance := pc.max(pairs["score"]).as_py()):
        return hashes
    _, first_indices, query_indices = np.unique(
        pairs["query_id"].to_numpy(), return_index=True, return_inverse=True
    )
    queries = _to_matrix(pairs["query"])[first_indices]
    neighbours = _to_matrix(pairs["embedding"])

    def meets_recall(trial: StableHashes) -> bool:
        neighbour_keys = trial.buckets(neighbours)
        probe_keys = trial.probed_buckets(queries)
        n_hits = sum(
            np.isin(neighbour_keys[query_indices == i], keys).any(axis=1).sum()
            for i, keys in enumerate(probe_keys)
        )
        return n_hits >= recall * len(neighbours)

    trials = [
        replace(hashes, width=float(width))
        for width in max_distance * np.geomspace(1e-9, 16, 512)
    ]
    return trials[bisect_left(trials, True, hi=len(trials) - 1, key=meets_recall)]


def _search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    hashes: StableHashes | None,
    n_shards: int,
    k: int,
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_batches, shard = [], None
        for batch in batches:
            n_index_rows = batch["is_query"].false_count
            if n_index_rows:
                index_batches.append(batch[:n_index_rows])
            for start in range(
                n_index_rows, batch.num_rows if index_batches else 0, _BLOCK_ROWS
            ):
                shard = shard or _Shard(pa.Table.from_batches(index_batches), hashes)
                yield shard.nearest(batch[start : start + _BLOCK_ROWS], k)

    index_rows = vectors.withColumns(
        {"shard": pmod(xxhash64("vec_id"), lit(n_shards)), "is_query": lit(False)}
    )
    replicated_queries = queries.withColumn(
        "shard", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    combined = index_rows.unionByName(
        replicated_queries.withColumn("is_query", lit(True)), allowMissingColumns=True
    )
    partitioned = combined.repartitionById(
        n_shards, col("shard").cast("int")
    ).sortWithinPartitions("is_query")
    shard_results = partitioned.mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )
    return top_k_per_group(
        shard_results, ["query_id"], k, ["score", "vec_id"]
    ).withColumnRenamed("position", "rank")


class _Shard:
    """One partition's vectors, sorted by id and indexed by bucket. Without hashes, all rows are candidates."""

    def __init__(self, rows: pa.Table, hashes: StableHashes | None):
        rows = rows.sort_by("vec_id")
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_matrix(rows["embedding"])
        self._hashes = hashes
        if hashes:
            keys = pc.list_flatten(rows["buckets"]).to_numpy()
            order = np.argsort(keys)
            self._starts = np.flatnonzero(run_starts(keys[order]))
            self._sizes = np.diff(self._starts, append=len(keys))
            self._buckets = pd.Index(keys[order[self._starts]])
            self._members = order // hashes.tables

    def nearest(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        query_ids = queries["vec_id"].to_numpy()
        vectors = _to_matrix(queries["embedding"])
        neighbour_ids, scores = [], []
        for query_id, query, is_candidate in zip(
            query_ids, vectors, self._proposed(vectors)
        ):
            candidates = np.flatnonzero(is_candidate & (self._ids != query_id))
            differences = self._vectors[candidates] - query
            distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
            shortlist = np.flatnonzero(
                distances
                <= (np.partition(distances, k)[k] if len(distances) > k else math.inf)
            )
            top_k = shortlist[np.argsort(distances[shortlist], kind="stable")[:k]]
            neighbour_ids.append(self._ids[candidates[top_k]])
            scores.append(distances[top_k])
        repeated_query_ids = np.repeat(query_ids, [len(ids) for ids in neighbour_ids])
        return pa.record_batch(
            {
                "query_id": repeated_query_ids,
                "vec_id": np.concatenate(neighbour_ids),
                "score": np.concatenate(scores),
            }
        )

    def _proposed(self, queries: np.ndarray) -> Iterator[np.ndarray | bool]:
        """Yield a candidate mask for each query, marking the rows in any bucket that it probes."""
        if not self._hashes:
            yield from [True] * len(queries)
            return
        probe_keys = self._hashes.probed_buckets(queries)
        for buckets in self._buckets.get_indexer(probe_keys.ravel()).reshape(
            probe_keys.shape
        ):
            buckets = buckets[buckets >= 0]
            is_candidate = np.zeros(len(self._ids), bool)
            is_candidate[
                self._members[
                    concat_ranges(self._starts[buckets], self._sizes[buckets])
                ]
            ] = True
            yield is_candidate
