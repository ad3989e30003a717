"""Maximal repeats of an integer sequence, from its suffix array and longest common prefix (LCP) array."""

from __future__ import annotations

import numpy as np

from starsift.llm.arrays import run_starts


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of all repeated spans that are not contained in a longer repeated span.

    Both arrays are strictly increasing. Occurrences may overlap, and symbols must be non-negative.
    """
    symbols = np.append(symbols, -1)
    suffix_order = suffix_array(symbols)
    lcp = lcp_array(symbols, suffix_order)
    # The deepest LCP interval containing a suffix gives the longest repeat that starts there.
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_order] = np.maximum(lcp, np.append(lcp[1:], 0))
    extends_left = np.append(0, repeat_lengths[:-1]) > repeat_lengths
    starts = np.flatnonzero((repeat_lengths > 0) & ~extends_left)
    return starts, starts + repeat_lengths[starts]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the suffixes in lexicographic order. The last symbol must be a unique sentinel.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    suffix_order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    suffixes = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        suffix_order[tied] = suffixes = suffixes[key_order]
        is_run_start = run_starts(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        still_tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_order


def lcp_array(symbols: np.ndarray, suffix_order: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each suffix in ``suffix_order`` and its predecessor.

    Only irreducible LCP values are computed by direct comparison. They sum to O(n log n), and every other value
    is one less than that of the suffix one symbol longer (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    positions = np.arange(len(symbols))
    predecessors = np.empty_like(suffix_order)
    predecessors[suffix_order] = np.roll(suffix_order, 1)
    has_common_prefix = (symbols == symbols[predecessors]) & (predecessors != positions)
    is_reducible = np.append(
        False, has_common_prefix[:-1] & (np.diff(predecessors) == 1)
    )
    lengths = has_common_prefix.astype(np.int64)
    active, step = np.flatnonzero(has_common_prefix & ~is_reducible), 1
    while len(active):
        offsets = lengths[active, None] + np.arange(step)
        window, predecessor_window = (
            symbols.take(start[:, None] + offsets, mode="clip")
            for start in (active, predecessors[active])
        )
        match_lengths = np.logical_and.accumulate(
            window == predecessor_window, axis=1
        ).sum(axis=1)
        lengths[active] += match_lengths
        active = active[match_lengths == step]
        step = min(2 * step, len(symbols) // max(len(active), 1))
    return (np.maximum.accumulate(positions + lengths) - positions)[suffix_order]
