"""Tests for the topic model's E-step, which runs on every review in every iteration."""

import tracemalloc

import numpy as np
import pyarrow as pa

from starsift.models.topics import HASHED_SLOTS, _TopicModel


def test_batch_memory_does_not_scale_with_model_size():
    model = _TopicModel(np.arange(HASHED_SLOTS), np.ones((HASHED_SLOTS, 8)))
    batch = pa.array([[1, 2, 3], [70_000]])
    model.explain(batch)
    tracemalloc.start()
    try:
        model.explain(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < model.counts.nbytes / 100


def test_batched_inference_matches_per_review_inference():
    rng = np.random.default_rng(1)
    counts = rng.random((50, 4)) * 20
    documents = [
        rng.integers(50, size=length)
        for length in [0, 1, 9000, *[30] * 300, *rng.integers(12, size=80), 0]
    ]
    emissions = (counts + 0.01) / (counts + 0.01).sum(axis=0)
    expected_mixtures = np.zeros((len(documents), 4))
    expected_totals = np.zeros((50, 5))
    for doc_index, term_indices in enumerate(documents):
        mixture = np.ones(4)
        for _ in range(12):
            joint = emissions[term_indices] * mixture / mixture.sum()
            likelihood = joint.sum(axis=1, keepdims=True)
            mixture = (joint / likelihood).sum(axis=0) + 0.01
        expected_mixtures[doc_index] = (
            mixture / mixture.sum() if len(term_indices) else 0
        )
        np.add.at(
            expected_totals,
            term_indices,
            np.hstack([joint / likelihood, np.log(likelihood)]),
        )

    model = _TopicModel(np.arange(50) * 3, counts)
    totals = np.zeros((50, 5))
    slots = pa.array([term_indices * 3 for term_indices in documents])
    mixtures = np.vstack(
        [
            model.explain(batch, totals)
            for batch in (slots[:1], slots[1:350], slots[350:])
        ]
    )
    np.testing.assert_allclose(mixtures, expected_mixtures, rtol=1e-10)
    np.testing.assert_allclose(totals, expected_totals, rtol=1e-10)
