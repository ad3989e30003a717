"""A vocabulary trie with vectorized prefix matching from many start positions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd


class Trie:
    """Maps symbol sequences to entry IDs. Symbols must be integers less than ``alphabet_size``."""

    def __init__(self, entries: Mapping[int, Sequence[int]], alphabet_size: int):
        self._alphabet = alphabet_size
        # A node's ID is the index of its incoming edge. The root is -1.
        edges: dict[int, int] = {}
        terminal_nodes = []
        for symbols in entries.values():
            node = -1
            for symbol in symbols:
                node = edges.setdefault(node * alphabet_size + symbol, len(edges))
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._entry_at = np.full(len(edges), -1)
        self._entry_at[terminal_nodes] = list(entries)

    def matches(
        self, symbols: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, indices into ``starts``, entry IDs) for matches ending within ``limits``, shortest first."""
        active_indices = np.arange(len(starts))
        nodes = np.full(len(starts), -1)
        length = 0
        while len(active_indices):
            nodes = self._edges.get_indexer(
                nodes * self._alphabet + symbols[starts + length]
            )
            length += 1
            is_prefix = nodes >= 0
            entry_ids = self._entry_at[nodes]
            matched = np.flatnonzero(is_prefix & (entry_ids >= 0))
            yield length, active_indices[matched], entry_ids[matched]
            remaining = np.flatnonzero(is_prefix & (starts + length < limits))
            active_indices = active_indices[remaining]
            nodes = nodes[remaining]
            starts = starts[remaining]
            limits = limits[remaining]
