"""Split text into words on ASCII whitespace: space and the control characters from tab to carriage return."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starsift.llm.arrays import from_bytes, lengths_to_offsets, to_bytes


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class WordBatch:
    """A batch of texts split into dictionary-encoded words.

    Word ``i`` is ``vocabulary[ids[i]]`` and spans bytes ``starts[i]:ends[i]`` of ``data``.
    Text ``t`` spans words ``offsets[t]:offsets[t + 1]`` and bytes ``byte_offsets[t]:byte_offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = to_bytes(texts)
        in_word = np.concatenate([[False], ~is_space(self.data), [False]])
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.byte_offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)
        encoded = from_bytes(
            self.data[in_word[1:-1]], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        self.vocabulary = encoded.dictionary
