import math

import numpy as np
import pytest

from starsift.llm import queries
from starsift.llm.neighbours import build_index, exact_neighbours, nearest_neighbours
from starsift.llm.stable_hashing import StableHashes
from starsift.llm.tables import EMBEDDING_SCHEMA
from tests.building import table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import read_column_by_key, with_conflicting_columns


def brute_force_neighbours(vectors, query_vectors, k=10):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    for query_id, query in query_vectors.items():
        distances = np.linalg.norm(matrix - np.array(query, np.float32), axis=1)
        nearest = [
            row for row in np.lexsort((ids, distances))[: k + 1] if ids[row] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[row]), float(distances[row]))
            for rank, row in enumerate(nearest, 1)
        )


def assert_recall(actual, vectors, query_vectors):
    expected = list(brute_force_neighbours(vectors, query_vectors))
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), abs=1e-12
        )


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(6)
    hashes = StableHashes(16, width=3.0, tables=4, projections=8, probes=256)
    points = rng.standard_normal((1000, 16))
    probed_buckets = hashes.probed_buckets(points)
    neighbour_buckets = hashes.buckets(points + rng.standard_normal((1000, 16)) / 5)
    assert (np.sort(probed_buckets[:, :4]) == np.sort(hashes.buckets(points))).all()
    assert all(len(set(keys)) == 256 for keys in probed_buckets[:20].tolist())
    hits = (
        (probed_buckets[:, :, None] == neighbour_buckets[:, None, :])
        .sum(axis=(0, 2))
        .reshape(4, 64)
        .sum(axis=1)
    )
    assert hits[0] > hits[1] > hits[2] > hits[3] > 0


def test_clustered_vectors_have_high_recall_with_few_candidates(spark):
    rng = np.random.default_rng(1)
    points = (
        np.repeat(rng.standard_normal((100, 24)), 30, axis=0)
        + rng.standard_normal((3000, 24)) / 5
    )
    points[2000:] = points[0]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    embeddings = table(spark, EMBEDDING_SCHEMA, vectors.items())
    query_vectors = dict(list(vectors.items())[::20])
    index = build_index(embeddings, shard_values=2**15)
    assert_recall(
        collect_rows(nearest_neighbours(index, embeddings.filter("vec_id % 20 = 0"))),
        vectors,
        query_vectors,
    )
    candidate_mask = np.isin(
        index.hashes.buckets(points), index.hashes.probed_buckets(points[500:501])
    ).any(axis=1)
    assert index.size == 3000 and candidate_mask.sum() < 300

    outlier_query = table(spark, EMBEDDING_SCHEMA, [(-1, [50.0] * 24)])
    assert_same_rows(
        nearest_neighbours(index, outlier_query),
        brute_force_neighbours(vectors, {-1: [50.0] * 24}),
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    vectors = {
        0: [1.0, 0.0],
        7: [1.0, 1.0],
        3: [1.0, -1.0],
        5: [1.0, 0.0],
        -100: [3e38, -3e38],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *vectors.items(),
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 0.0]),
        (7, [1.0, 1.0]),
        (7, [2.0, 0.0]),
    ]
    embeddings = with_conflicting_columns(
        table(spark, EMBEDDING_SCHEMA, rows), "score", "shard", "buckets"
    )
    index = build_index(embeddings)
    assert_same_rows(
        nearest_neighbours(index, embeddings), brute_force_neighbours(vectors, vectors)
    )
    assert_same_rows(
        exact_neighbours(index, embeddings, k=2),
        brute_force_neighbours(vectors, vectors, k=2),
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_embeddings = table(spark, EMBEDDING_SCHEMA, [])
    assert (
        nearest_neighbours(build_index(empty_embeddings), empty_embeddings).collect()
        == []
    )


def test_query_recall(spark, data_dir):
    vectors = read_column_by_key(data_dir, "embeddings", "vec_id", "embedding")
    neighbours = queries.nearest_embeddings(spark, data_dir)
    assert neighbours.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_recall(
        collect_rows(neighbours),
        vectors,
        {key: vector for key, vector in vectors.items() if key % 100 == 0},
    )
