"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its
own text (Berglund and van der Merwe, 2023). A cheap candidate encoding can therefore be verified pairwise.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from starsift.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)
from starsift.llm.trie import Trie

NO_MERGE_RANK = np.iinfo(np.int32).max

# Caps the number of vectorized iterations per batch. Longer words use an equivalent heap-based merge.
_LONG_WORD_THRESHOLD = 64


class Merges:
    """A ranked list of BPE merge rules, each a (left, right, result) tuple of token ids.

    Words are passed as a flat array of single-symbol tokens, with ``offsets`` marking the word boundaries.
    Encodings use the same layout: each token id is stored at its first symbol's position, with -1 elsewhere.
    """

    def __init__(
        self, merges: Sequence[tuple[int, int, int]], symbols: Sequence[int], size: int
    ):
        vocab = {symbol: (symbol,) for symbol in symbols}
        for left, right, result in merges:
            if result in vocab or left not in vocab or right not in vocab:
                raise ValueError(
                    "each merge must make a new token from two earlier ones"
                )
            vocab[result] = vocab[left] + vocab[right]
        self._size = size
        self._left, self._right, self._result = (
            np.array(merges, np.int64).reshape(-1, 3).T.copy()
        )
        self._pairs = pd.Index(self._left * size + self._right)
        self._rank_of_pair = {
            pair: rank for rank, pair in enumerate(self._pairs.tolist())
        }
        self._made_at = np.full(size, -1)
        self._made_at[self._result] = np.arange(len(merges))

        # A token whose symbols do not encode back to it is unreachable and must not be proposed.
        offsets = lengths_to_offsets(
            [len(token_symbols) for token_symbols in vocab.values()]
        )
        flat_symbols = np.array(
            [symbol for token_symbols in vocab.values() for symbol in token_symbols]
        )
        first_tokens = self.merge(flat_symbols, offsets)[offsets[:-1]].tolist()
        self._trie = Trie(
            {t: vocab[t] for t, first in zip(vocab, first_tokens) if first == t}, size
        )

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode non-empty words, falling back to exact BPE only for candidates that fail verification."""
        encoding = self.propose(symbols, offsets)
        positions = np.flatnonzero(encoding >= 0)
        tokens = encoding[positions]
        word_ids = segment_ids(offsets)[positions]
        pair_idx = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed_words = word_ids[
            pair_idx[~self.compatible(tokens[pair_idx], tokens[pair_idx + 1])]
        ]
        failed_words = failed_words[run_starts(failed_words)]
        lengths = np.diff(offsets)[failed_words]
        fallback_positions = concat_ranges(offsets[failed_words], lengths)
        encoding[fallback_positions] = self.merge(
            symbols[fallback_positions], lengths_to_offsets(lengths)
        )
        return encoding

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build a candidate encoding by greedy left-to-right longest match. Long words are split into chunks."""
        encoding = np.full(len(symbols), -1)
        n_chunks = -(-np.diff(offsets) // _LONG_WORD_THRESHOLD)
        positions = np.repeat(
            offsets[:-1], n_chunks
        ) + _LONG_WORD_THRESHOLD * concat_ranges(np.zeros_like(n_chunks), n_chunks)
        limits = np.append(positions[1:], len(symbols))
        while len(positions):
            ends = positions + 1
            for length, matched, tokens in self._trie.matches(
                symbols, positions, limits
            ):
                starts = positions[matched]
                encoding[starts], ends[matched] = tokens, starts + length
            active = np.flatnonzero(ends < limits)
            positions, limits = ends[active], limits[active]
        return encoding

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair is the BPE encoding of its concatenated symbols.

        Undoes both tokens' merges in reverse rank order. A pair is incompatible if the tokens exposed at
        its boundary would have merged with each other before the merge that was just undone.
        """
        pair_codes, unique_pairs = pd.factorize(left * self._size + right)
        left, right = np.divmod(unique_pairs, self._size)
        is_compatible = np.ones(len(unique_pairs), bool)
        pending = np.arange(len(unique_pairs))
        rank_limit = NO_MERGE_RANK
        while len(pending):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            max_rank = np.maximum(left_rank, right_rank)
            active = np.flatnonzero(~crosses_boundary & (max_rank >= 0))
            pending = pending[active]
            max_rank = max_rank[active]
            undo_left = (left_rank > right_rank)[active]
            left = np.where(undo_left, self._right[max_rank], left[active])
            right = np.where(undo_left, right[active], self._left[max_rank])
            # Merges of equal rank are applied left to right.
            rank_limit = max_rank + ~undo_left
        return is_compatible[pair_codes]

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the exact BPE encoding by merging each word's lowest-ranked pair until no merge applies."""
        encoding = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        word_ids = segment_ids(offsets)
        for word_id in np.flatnonzero(lengths > _LONG_WORD_THRESHOLD):
            span = slice(offsets[word_id], offsets[word_id + 1])
            encoding[span] = self._merge_by_heap(symbols[span].tolist())

        positions = np.flatnonzero(lengths[word_ids] <= _LONG_WORD_THRESHOLD)
        is_word_end = np.roll(run_starts(word_ids[positions]), -1)
        ranks = np.where(
            is_word_end,
            NO_MERGE_RANK,
            self._ranks(encoding[positions], np.roll(encoding[positions], -1)),
        )
        while len(positions):
            bounds = np.append(0, np.flatnonzero(is_word_end) + 1)
            packed_min = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), bounds[:-1]
            )
            has_merge = packed_min >> 32 < NO_MERGE_RANK
            merge_idx = packed_min[has_merge] & 0xFFFFFFFF
            encoding[positions[merge_idx]], encoding[positions[merge_idx + 1]] = (
                self._result[ranks[merge_idx]],
                -1,
            )
            is_word_end[merge_idx], ranks[merge_idx] = (
                is_word_end[merge_idx + 1],
                NO_MERGE_RANK,
            )
            left_pairs = merge_idx[~is_word_end[merge_idx - 1]] - 1
            right_pairs = merge_idx[~is_word_end[merge_idx]]
            ranks[left_pairs] = self._ranks(
                encoding[positions[left_pairs]], encoding[positions[left_pairs + 1]]
            )
            ranks[right_pairs] = self._ranks(
                encoding[positions[right_pairs]], encoding[positions[right_pairs + 2]]
            )
            is_active = np.repeat(has_merge, np.diff(bounds))
            is_active[merge_idx + 1] = False
            active = np.flatnonzero(is_active)
            positions = positions[active]
            is_word_end = is_word_end[active]
            ranks = ranks[active]
        return encoding

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        return np.where(ranks < 0, NO_MERGE_RANK, ranks)

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        size = len(tokens)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))

        def rank_at(pos: int) -> int:
            if pos < 0 or tokens[pos] < 0 or next_pos[pos] == size:
                return NO_MERGE_RANK
            return self._rank_of_pair.get(
                tokens[pos] * self._size + tokens[next_pos[pos]], NO_MERGE_RANK
            )

        heap = sorted((rank_at(pos), pos) for pos in range(size))
        while heap[0][0] < NO_MERGE_RANK:
            rank, pos = heapq.heappop(heap)
            if rank == rank_at(pos):
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = int(self._result[rank]), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := rank_at(changed_pos)) < NO_MERGE_RANK:
                        heapq.heappush(heap, (rank, changed_pos))
        return tokens
