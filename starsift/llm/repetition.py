"""Quality rules that filter out short and repetitive documents, using a suffix array to find repeats.

Each document is evaluated independently in the task that scans it, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, struct

from starsift.llm.arrays import (
    count_per_segment,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    run_starts,
)
from starsift.llm.suffix_arrays import maximal_repeats
from starsift.llm.words import WordBatch
from starsift.llm.workers import Columns, with_text_columns

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_covered_words long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>"""

# Small batches keep the suffix array within the CPU cache.
_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must satisfy.

    Base rules: it has at least ``min_words`` words, and at most ``max_window_percent`` of them lie in repeated
    n-grams of ``window_words`` words. Repeat rules: maximal repeats of ``min_repeat_words`` or more
    cover at most ``max_covered_fraction`` of its words, and none is longer than ``max_repeat_words``.
    """

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 200


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Append each document's metrics and the ``base_failed`` and ``kept`` flags.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and `SYMBOLS`.
    - ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` and ``n_covered_words`` count the words covered by the base rule's repeated n-grams and by
      maximal repeats, including first occurrences. ``covered_fraction`` is the latter as a fraction of all words.
    - ``longest_repeat`` is measured in words; its occurrences may overlap.
    - ``repeat_spans`` is the union of the repeats, as 0-based, half-open code point ranges.

    Every row is evaluated, including duplicates. Null and empty texts have zero metrics and fail the minimum
    word count. Texts are never truncated or split. Existing columns with the same names are replaced.
    """
    metrics = with_text_columns(
        docs,
        text_col,
        _METRICS_SCHEMA,
        partial(_compute_metrics, rules=rules),
        _BATCH_BYTES,
    )
    n_words = col("n_words")
    covered_fraction = col("n_covered_words") / greatest(n_words, lit(1))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_window_percent * n_words
    )
    within_limits = (covered_fraction <= rules.max_covered_fraction) & (
        col("longest_repeat") <= rules.max_repeat_words
    )
    return metrics.withColumns(
        {
            "covered_fraction": covered_fraction,
            "base_failed": base_failed,
            "kept": ~base_failed & within_limits,
        }
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass `evaluate_repetition`, preserving all input columns regardless of their names."""
    packed = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    return evaluate_repetition(packed, rules).filter("kept").select("row.*")


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> Columns:
    words = WordBatch(texts)
    word_to_text = segment_ids(words.offsets)
    # Give each text a disjoint id range, so one suffix array covers the batch and no repeat spans two texts.
    starts, ends = maximal_repeats(word_to_text * len(words.vocabulary) + words.ids)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, word_to_text[starts], ends - starts)

    def merge_repeat_spans(min_words: int) -> tuple[np.ndarray, np.ndarray]:
        long_enough = ends - starts >= min_words
        span_starts = starts[long_enough]
        span_ends = ends[long_enough]
        is_new_span = run_starts(word_to_text[span_starts]) | (
            span_starts > np.roll(span_ends, 1)
        )
        return span_starts[is_new_span], span_ends[np.roll(is_new_span, -1)]

    def count_covered_words(
        span_starts: np.ndarray, span_ends: np.ndarray
    ) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(span_ends - span_starts)[
                np.searchsorted(span_starts, words.offsets)
            ]
        )

    continuation_bytes = np.flatnonzero((words.data & 0xC0) == 0x80)

    def count_code_points(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (
            end
            - start
            - (
                np.searchsorted(continuation_bytes, end)
                - np.searchsorted(continuation_bytes, start)
            )
        )

    span_starts, span_ends = merge_repeat_spans(rules.min_repeat_words)
    text_starts = words.byte_offsets[word_to_text[span_starts]]
    bounds = [
        count_code_points(text_starts, words.starts[span_starts]),
        count_code_points(text_starts, words.ends[span_ends - 1]),
    ]
    word_bytes = np.diff(lengths_to_offsets(words.ends - words.starts)[words.offsets])
    is_symbol = np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
    return {
        "n_words": words.counts,
        "word_chars": word_bytes
        - count_per_segment(continuation_bytes, words.byte_offsets),
        "n_symbols": count_per_segment(np.flatnonzero(is_symbol), words.byte_offsets),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": count_covered_words(*merge_repeat_spans(rules.window_words)),
        "n_covered_words": count_covered_words(span_starts, span_ends),
        "longest_repeat": longest_repeat,
        "repeat_spans": to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]),
            span_starts.searchsorted(words.offsets),
        ),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    flat_lines = lines.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(flat_lines)).to_numpy() > 0
    keys = (
        pc.list_parent_indices(lines).to_numpy() * len(flat_lines)
        + flat_lines.dictionary_encode().indices.to_numpy()
    )
    keys = np.sort(keys[has_word])
    return np.bincount(keys[~run_starts(keys)] // len(flat_lines), minlength=len(texts))
