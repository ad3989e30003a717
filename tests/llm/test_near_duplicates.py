import random

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import near_duplicates, queries
from starsift.llm.components import connected_components
from starsift.llm.minmax import Similarity, signatures
from starsift.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.building import table
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.llm.by_hand import near_duplicate_clusters, word_shingles

STRICT_SIMILARITY = Similarity(shingle_words=3, percent=85)


def expected_rows(texts, similarity):
    cluster_ids = near_duplicate_clusters(
        texts, similarity.shingle_words, similarity.percent
    )
    shingle_counts = {
        doc_id: len(word_shingles(text, similarity.shingle_words))
        for doc_id, text in texts.items()
    }
    return [
        (
            doc_id,
            shingle_counts[doc_id],
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    ]


def numbered_words(start, end, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = "edited"
    return " ".join(words)


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    texts = [
        numbered_words(start, start + 3, f"p{pair}x")
        for pair in range(1500)
        for start in (0, 1)
    ]
    _, hash_values = signatures(pa.array(texts), Similarity(shingle_words=1))
    estimates = (hash_values[::2] == hash_values[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert np.var(estimates) < 0.8 * 0.25 / hash_values.shape[1]


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_lsh_banding_bounds_false_negative_rate(percent):
    n_bands, rows_per_band = Similarity(percent=percent).banding
    assert (1 - (percent / 100) ** rows_per_band) ** n_bands <= 1e-5


def test_groups_handle_edge_cases_threshold_boundary_and_transitive_matches(spark):
    boundary_texts = [
        numbered_words(0, 22, "a"),
        numbered_words(0, 19, "a"),
        numbered_words(0, 102, "b"),
        numbered_words(0, 86, "b"),
    ]
    chained_texts = [
        numbered_words(5 * step, 5 * step + 100, "c") for step in (4, 0, 6, 2, 5, 1, 3)
    ]
    long_text = random_text(120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "ONE",
        "two words",
        "É",
        "é",
        *boundary_texts,
        *chained_texts,
        long_text,
        f"{long_text} more",
        long_text[:9000],
    ]
    groups = near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts), "digest", "node", "kept"),
        STRICT_SIMILARITY,
    )
    assert_same_rows(groups, expected_rows(dict(enumerate(texts)), STRICT_SIMILARITY))


def test_large_group_with_outliers_matches_brute_force(spark, without_broadcasts):
    rng, original = random.Random(7), random_text(100)
    texts = [original] * 40 + [
        apply_random_edits(original, rng.randint(1, 3), rng) for _ in range(60)
    ]
    outliers = [apply_random_edits(original, 4, rng) for _ in range(25)]
    texts += outliers + [apply_random_edits(text, 2, rng) for text in outliers]
    rng.shuffle(texts)
    expected = expected_rows(dict(enumerate(texts)), STRICT_SIMILARITY)
    assert len({row[2] for row in expected}) > 20
    assert_same_rows(
        near_duplicate_groups(
            documents(spark, texts), STRICT_SIMILARITY, block_bytes=40_000
        ),
        expected,
    )


def test_texts_sharing_only_a_passage_skip_blockwise_comparison(spark, monkeypatch):
    texts = [
        f"{random_text(80)} {numbered_words(0, 15, f'own{i}x')}" for i in range(150)
    ]
    texts.append(f"{texts[77]} end")
    candidate_counts = []
    original_confirmed = near_duplicates._confirmed
    monkeypatch.setattr(
        near_duplicates,
        "_confirmed",
        lambda *args: candidate_counts.append(args[0].count())
        or original_confirmed(*args),
    )
    groups = near_duplicate_groups(
        documents(spark, texts), STRICT_SIMILARITY, block_bytes=40_000
    )
    assert_same_rows(groups, expected_rows(dict(enumerate(texts)), STRICT_SIMILARITY))
    assert candidate_counts[1] < 50 < candidate_counts[0]


@pytest.mark.parametrize("large_lookups", [False, True])
def test_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, request, large_lookups
):
    if large_lookups:
        request.getfixturevalue("without_broadcasts")
    a, b, c, d = (random_text(200, seed) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (9, a + " x"),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (2, d),
        (2, d + " x"),
    ]
    rows += [(1, ""), (3, "")]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "row", "leads"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(5, a[:30]), (5, b[:30]), (None, c[:30]), (2, d[:30]), (1, ""), (3, "")]
    assert_same_rows(deduplicated.selectExpr("doc_id", "left(text, 30)"), expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_of_long_path_and_salted_star_graphs(spark):
    path = random.Random(1).sample(range(24), 24)
    edges = [
        *zip(path, path[1:]),
        *((170, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 24)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert_same_rows(
        connected_components(table(spark, "a long, b long", edges)), expected
    )


def test_query_matches_brute_force(spark, data_dir):
    texts = read_column_by_key(data_dir, "documents", "doc_id", "text")
    assert_same_rows(
        queries.near_duplicates(spark, data_dir),
        expected_rows(texts, STRICT_SIMILARITY),
    )
