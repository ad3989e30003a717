"""Word probabilities under a unigram subword model, marginalized over all segmentations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from starsift.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    slices_by_bytes,
    to_bytes,
)
from starsift.llm.trie import Trie

_LATTICE_BYTES = 2**16


@dataclass(frozen=True)
class PieceModel:
    """Unigram model that samples pieces independently until end-of-text. A space marks the start of a word.

    ``log_probs`` holds the natural log probability of each of ``pieces``, followed by that of end-of-text.
    """

    pieces: list[bytes]
    log_probs: np.ndarray
    trie: Trie

    @classmethod
    def of(cls, weights: dict[bytes, float], end_weight: float) -> PieceModel:
        values = np.array([*weights.values(), end_weight])
        return cls(
            list(weights),
            np.log(values / values.sum()),
            Trie(dict(enumerate(weights)), 256),
        )

    @classmethod
    def from_sentencepiece(cls, model_proto: bytes) -> PieceModel:
        """Load the vocabulary and scores of a ``.model`` file, for use on ASCII-lowercased text.

        Unigram scores are log probabilities. BPE scores only rank the pieces, so they are converted to
        probabilities using Zipf's law. Every byte is added as a fallback piece, so any word can be encoded.
        """
        model = SentencePieceProcessor(model_proto=model_proto)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in reserved_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        are_ranks = (scores == scores.round()).all()
        raw_weights = (
            1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            if are_ranks
            else np.exp(scores)
        )
        min_weight = raw_weights.min()
        weights = defaultdict(float, {bytes([byte]): min_weight for byte in range(256)})
        for piece, weight in zip(model.id_to_piece(ids), raw_weights):
            if "▁" not in piece[1:]:
                weights[piece.replace("▁", " ").encode().lower()] += weight
        return cls.of(weights, min_weight)

    def updated(self, piece_counts: np.ndarray, prior_weight: float) -> PieceModel:
        """Return a model re-estimated from ``piece_counts``, whose last entry counts end-of-text tokens.

        The current model acts as a prior worth ``prior_weight`` pseudocounts.
        """
        smoothed = piece_counts + prior_weight * np.exp(self.log_probs)
        return replace(self, log_probs=np.log(smoothed / smoothed.sum()))

    def log10_end(self) -> float:
        return float(self.log_probs[-1] / np.log(10))

    def log10_probs(self, words: pa.Array) -> np.ndarray:
        result = np.empty(len(words))
        for chunk in slices_by_bytes(words, _LATTICE_BYTES):
            lattice = _Lattice(self, words[chunk])
            result[chunk] = lattice.forward()[lattice.last_nodes]
        return result / np.log(10)

    def expected_uses(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighting each word by ``word_counts``."""
        piece_counts = np.zeros(len(self.log_probs))
        for chunk in slices_by_bytes(words, _LATTICE_BYTES):
            lattice = _Lattice(self, words[chunk])
            forward = lattice.forward()
            backward = lattice.backward(
                np.log(word_counts[chunk]) - forward[lattice.last_nodes]
            )
            posteriors = np.exp(
                forward[lattice.sources] + lattice.weights + backward[lattice.targets]
            )
            piece_counts += np.bincount(lattice.pieces, posteriors, len(piece_counts))
        return piece_counts


class _Lattice:
    """Segmentation lattice with a node at each byte boundary of each word and an edge per matching piece.

    Edges are sorted by start offset within their word, so each recurrence step is vectorized across all words.
    """

    def __init__(self, model: PieceModel, words: pa.Array):
        data, offsets = to_bytes(pc.binary_replace_slice(words, 0, 0, " "))
        positions = np.arange(len(data))
        word_ids = segment_ids(offsets)
        lengths, starts, pieces = zip(
            *model.trie.matches(data, positions, offsets[word_ids + 1])
        )
        lengths = np.repeat(lengths, [len(matches) for matches in starts])
        starts, pieces = np.concatenate(starts), np.concatenate(pieces)
        depths = (positions - offsets[word_ids]).astype(
            np.min_scalar_type(np.diff(offsets).max())
        )[starts]
        order = np.argsort(depths, kind="stable")
        self.sources = (positions + word_ids)[starts[order]]
        self.targets = self.sources + lengths[order]
        self.pieces = pieces[order]
        self.weights = model.log_probs[self.pieces]
        node_offsets = offsets + np.arange(len(offsets))
        self.first_nodes = node_offsets[:-1]
        self.last_nodes = node_offsets[1:] - 1
        self._steps = lengths_to_offsets(np.bincount(depths))

    def forward(self) -> np.ndarray:
        """Return each node's log total probability over all paths from the start of its word."""
        steps = (slice(low, high) for low, high in pairwise(self._steps))
        return self._sweep(self.first_nodes, 0.0, self.sources, self.targets, steps)

    def backward(self, initial: np.ndarray) -> np.ndarray:
        """Return each node's log total probability over all paths to its word's end, plus the word's ``initial``."""
        steps = (slice(low, high) for high, low in pairwise(self._steps[::-1]))
        return self._sweep(self.last_nodes, initial, self.targets, self.sources, steps)

    def _sweep(
        self,
        starts: np.ndarray,
        initial: np.ndarray | float,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: Iterator,
    ) -> np.ndarray:
        log_totals = np.full(self.last_nodes[-1] + 1, -np.inf)
        log_totals[starts] = initial
        for edges in steps:
            np.logaddexp.at(
                log_totals,
                targets[edges],
                log_totals[sources[edges]] + self.weights[edges],
            )
        return log_totals
