"""Token counts per text, computed without transferring the tokens out of the Python worker."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starsift.llm.arrays import lengths_to_offsets, slices_by_bytes
from starsift.llm.workers import Columns, read_tokenizer, with_text_columns

PART_CHARS = 1024
BATCH_BYTES = 2**18

# A single space between two letters or digits: no normalizer changes it, and a new token starts there.
_SAFE_BOUNDARY = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
_PROBE = "One of the 2 naïve cuts is in 10 000 words"


def count_tokens(
    df: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    part_chars: int = PART_CHARS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append ``n_tokens``, the token count of each full text, excluding added special tokens.

    ``tokenizer_path`` points to a sentencepiece ``.model`` or a tokenizers ``.json`` file. Texts are split
    into parts of about ``part_chars`` at boundaries that cannot change the count, and the parts are encoded in
    batches of about ``batch_bytes``. A span without a safe boundary is encoded without splitting.

    Null and empty texts have 0 tokens. Every row is counted, and an existing ``n_tokens`` column is replaced.
    """
    counter_cls = (
        _JsonTokenCounter if tokenizer_path.endswith(".json") else _SentencePieceCounter
    )
    tokenizer_broadcast = df.sparkSession.sparkContext.broadcast(
        read_tokenizer(df.sparkSession, tokenizer_path)
    )

    def count_batch_tokens(texts: pa.Array) -> Columns:
        counter = _load_counter(counter_cls, tokenizer_broadcast.value)
        parts_per_text = pa.array(
            [[*_parts(text, part_chars, counter.gap)] for text in texts.to_pylist()],
            pa.list_(texts.type),
        )
        parts = parts_per_text.flatten()
        token_counts = np.zeros(len(parts), np.int64)
        for batch in slices_by_bytes(parts, batch_bytes):
            token_counts[batch] = counter.lengths(parts[batch].to_pylist())
        return {
            "n_tokens": np.diff(
                lengths_to_offsets(token_counts)[parts_per_text.offsets.to_numpy()]
            )
        }

    return with_text_columns(df, text_col, "n_tokens long", count_batch_tokens)


def _parts(text: str, part_chars: int, gap: int | None) -> Iterator[str]:
    start = 0
    while gap is not None and (
        boundary := _SAFE_BOUNDARY.search(text, start + part_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start() + gap
    yield text[start:]


class _TokenCounter:
    """Base tokenizer wrapper that detects how texts can be split without changing their tokens.

    ``gap`` is 1 if the space at a split is dropped, because the tokenizer prepends one to every text, and 0 if the
    space starts the next part. It is None if tokens may span a space, in which case no split is safe.
    """

    def __init__(self, splits_on_spaces: bool):
        expected_ids = self.ids(_PROBE)
        valid_gaps = [
            gap
            for gap in (0, 1)
            if [i for part in _parts(_PROBE, 1, gap) for i in self.ids(part)]
            == expected_ids
        ]
        self.gap = valid_gaps[0] if valid_gaps and splits_on_spaces else None

    def ids(self, text: str) -> list[int]:
        raise NotImplementedError

    def lengths(self, texts: list[str]) -> list[int]:
        raise NotImplementedError


class _SentencePieceCounter(_TokenCounter):
    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        super().__init__(not any("▁" in piece.lstrip("▁") for piece in pieces))

    def ids(self, text: str) -> list[int]:
        return self._model.encode(text)

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._model.encode(texts, num_threads=1)))


class _JsonTokenCounter(_TokenCounter):
    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        pre_tokenizer = self._model.pre_tokenizer
        super().__init__(
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str(_PROBE)) >= len(_PROBE.split())
        )

    def ids(self, text: str) -> list[int]:
        return self._model.encode(text, add_special_tokens=False).ids

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._model.encode_batch_fast(texts, add_special_tokens=False))
        )


@lru_cache(maxsize=2)
def _load_counter(
    counter_cls: type[_SentencePieceCounter | _JsonTokenCounter], content: bytes
) -> _TokenCounter:
    return counter_cls(content)
