"""Word shingling, min-max hash signatures (Ji et al., 2013), and exact Jaccard similarity checks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from starsift.llm.words import WordBatch
from starsift.llm.workers import Columns

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate settings. Texts match if the Jaccard similarity of their shingles is at least ``percent``.

    Shingles are ASCII-lowercased n-grams of ``shingle_words`` words; a shorter text is a single shingle.
    LSH bands are as selective as ``max_bands`` allows while keeping the false negative rate at or below
    ``miss_rate`` for pairs exactly at the threshold. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5
    max_bands: int = 40
    seed: int = 0

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The number of LSH bands (always even) and the number of signature values per band."""

        def required_bands(band_size: int) -> int:
            collision_prob = min((self.percent / 100) ** band_size, 1 - self.miss_rate)
            return 2 * math.ceil(
                math.log(self.miss_rate) / math.log1p(-collision_prob) / 2
            )

        band_size = max(
            (size for size in range(1, 17) if required_bands(size) <= self.max_bands),
            default=1,
        )
        return required_bands(band_size), band_size


def hashed_shingles(
    texts: pa.Array, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles and the offsets delimiting the texts."""
    words = WordBatch(pc.ascii_lower(texts))
    word_hashes = pd.util.hash_array(
        words.vocabulary.cast(pa.large_binary()).to_numpy(False), categorize=False
    )
    hashes = np.uint64(0)
    for ids in _iter_shingle_word_ids(words, similarity.shingle_words):
        hashes = (
            hashes ^ (hashes >> 29) ^ np.append(word_hashes, np.uint64(0))[ids]
        ) * _ODD_MULTIPLIER
    return _distinct_per_text(hashes, words, similarity.shingle_words)


def signatures(
    texts: pa.Array, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and, for texts with shingles, a signature of minima then maxima.

    Each permutation yields two values, so a signature of length n needs only n / 2 hash evaluations.
    """
    hashes, offsets = hashed_shingles(texts, similarity)
    sizes = np.diff(offsets)

    hashes32 = (hashes >> 32).astype(np.uint32)
    starts = offsets[:-1][sizes > 0]
    n_permutations = math.prod(similarity.banding) // 2
    coefficients = np.random.default_rng(similarity.seed).integers(
        2**32, size=(n_permutations, 2), dtype=np.uint32
    )
    extrema = np.empty((2, n_permutations, len(starts)), np.uint32)
    permuted = np.empty_like(hashes32)
    for i, (factor, shift) in enumerate(coefficients):
        np.add(np.multiply(hashes32, factor | 1, out=permuted), shift, out=permuted)
        extrema[0, i] = np.minimum.reduceat(permuted, starts)
        extrema[1, i] = np.maximum.reduceat(permuted, starts)
    return sizes, extrema.reshape(2 * n_permutations, -1).T


def sketch(texts: pa.Array, similarity: Similarity) -> Columns:
    """Compute ``n_shingles`` and the LSH ``buckets``: one hash per band, or none for a text without words.

    A band holds only minima or only maxima, so its values are independent. Collisions on the minimum and
    maximum of one permutation are negatively correlated, which lowers the variance across bands.
    """
    sizes, values = signatures(texts, similarity)
    factors = np.random.default_rng([similarity.seed, 1]).integers(
        2**64, size=similarity.banding, dtype=np.uint64
    )
    buckets = (
        (values.reshape(-1, *similarity.banding) * (factors | 1))
        .sum(axis=2)
        .ravel()
        .view(np.int64)
    )
    return {
        "n_shingles": sizes,
        "buckets": to_list_array(
            buckets, lengths_to_offsets((sizes > 0) * similarity.banding[0])
        ),
    }


class ShingleSets:
    """Exact shingle sets for texts with at least one word. Shingles are dictionary-encoded rather than hashed."""

    def __init__(self, texts: pa.Array, similarity: Similarity):
        words = WordBatch(pc.ascii_lower(texts))
        shingle_ids = 0
        for word_ids in _iter_shingle_word_ids(words, similarity.shingle_words):
            shingle_ids = pd.factorize(
                shingle_ids * (len(words.vocabulary) + 1) + word_ids
            )[0]
        self._members, self._offsets = _distinct_per_text(
            shingle_ids, words, similarity.shingle_words
        )
        self._sizes = np.diff(self._offsets)
        self._percent = similarity.percent
        self._held = np.zeros(len(shingle_ids), bool)

    def linked(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to the text at ``query_index`` meets the threshold."""
        query_size = self._sizes[query_index]
        sizes = self._sizes[candidates]
        size_mask = 100 * np.minimum(query_size, sizes) >= self._percent * np.maximum(
            query_size, sizes
        )
        candidates = candidates[size_mask]
        sizes = sizes[size_mask]
        query_shingles = self._members[
            self._offsets[query_index] : self._offsets[query_index + 1]
        ]
        self._held[query_shingles] = True
        in_query = self._held[
            self._members[concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._held[query_shingles] = False
        intersection_sizes = np.add.reduceat(
            in_query, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            100 * intersection_sizes
            >= self._percent * (query_size + sizes - intersection_sizes)
        ]


def _count_shingles(words: WordBatch, shingle_size: int) -> np.ndarray:
    return np.maximum(words.counts - shingle_size + 1, words.counts > 0)


def _iter_shingle_word_ids(words: WordBatch, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the word ids of all shingles, one word position at a time, padding with -1 past the end of a text."""
    counts = _count_shingles(words, shingle_size)
    starts = concat_ranges(words.offsets[:-1], counts)
    text_ends = np.repeat(words.offsets[1:], counts)
    for positions in (starts + offset for offset in range(shingle_size)):
        yield np.where(
            positions < text_ends, words.ids.take(positions, mode="clip"), -1
        )


def _distinct_per_text(
    shingles: np.ndarray, words: WordBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(_count_shingles(words, shingle_size))
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.append(run_starts(shingles), True)
    is_first[offsets] = True
    positions = np.flatnonzero(is_first[:-1])
    return shingles[positions], np.searchsorted(positions, offsets)
