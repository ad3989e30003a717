"""Convert between text and token ids using a byte-level BPE file from the tokenizers library."""

from __future__ import annotations

import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starsift.llm.arrays import (
    from_bytes,
    to_list_array,
    lengths_to_offsets,
    slices_by_bytes,
    to_bytes,
)
from starsift.llm.bpe_merges import Merges
from starsift.llm.words import is_space

# Split pattern used by tokenizers that drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

# One word of Latin, Cyrillic or Han letters whose composition and lowercasing are stable across Unicode versions.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я一-龥]+$"

# Small enough for the arrays of one word batch to fit in the CPU cache.
_WORD_BATCH_BYTES = 2**17


def _byte_alphabet() -> str:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    fallbacks = map(chr, range(0x100, 0x200))
    return "".join(
        char if char.isprintable() and char != " " else next(fallbacks)
        for char in map(chr, range(256))
    )


_ALPHABET = _byte_alphabet()
_TO_LATIN_1 = {ord(char): byte for byte, char in enumerate(_ALPHABET)}


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTERS = _byte_mask(string.ascii_letters.encode())
# Possible UTF-8 lead bytes of whitespace characters in any script.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class BpeCodec:
    """Batch encoder and decoder that matches the tokenizers library, without adding special tokens.

    Texts are split into chunks at safe word boundaries, and each distinct chunk is encoded once. Chunks
    other than a plain word are normalized and pre-tokenized by the library, so its Unicode tables apply.
    """

    def __init__(self, content: bytes):
        spec = json.loads(content)
        self._drops_spaces, self._lower_cases = _parse_tokenizer_options(spec)
        self._joins_bytes = spec["decoder"] is not None
        model = spec["model"]
        preprocessor_spec = spec | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor_spec))
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str

        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        self._added_words = pa.array(
            [_added_token_sentinel(token) for token in added_tokens], pa.large_binary()
        )
        self._added_ids = np.array(list(added_tokens.values()), np.int64)
        self._starts_word = ~_byte_mask(
            _WHITESPACE_LEAD_BYTES + bytes(token.encode()[0] for token in added_tokens)
        )
        self._ends_word = _byte_mask(
            "".join(set(string.punctuation).difference(*added_tokens)).encode()
        )

        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._inner = np.array([vocabulary[char] for char in _ALPHABET])
        self._final = np.array([vocabulary[char + suffix] for char in _ALPHABET])
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | added_tokens).items()
        }
        self.merges = Merges(
            merges, [*self._inner.tolist(), *self._final.tolist()], max(id_to_token) + 1
        )
        get_bytes = _token_to_bytes if self._joins_bytes else str.encode
        token_bytes = [
            get_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 1)
        ]
        self._spellings = pa.array([*token_bytes, None], pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode ``texts``, which must not contain nulls, as lists of token ids."""
        data, offsets = to_bytes(texts)
        chunk_offsets = self._cuts(data, offsets)
        chunks = from_bytes(data, chunk_offsets).dictionary_encode()
        distinct = chunks.dictionary
        batches = [
            self._encode_chunks(distinct[span])
            for span in slices_by_bytes(distinct, _WORD_BATCH_BYTES)
        ]
        encoded = (
            pa.chunked_array(batches, pa.list_(pa.int32()))
            .combine_chunks()
            .take(chunks.indices)
        )
        return to_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(chunk_offsets, offsets)],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to text, skipping null and unknown ids."""
        flat_ids = np.clip(
            ids.flatten().fill_null(-1).to_numpy(), -1, len(self._spellings) - 1
        )
        tokens = self._spellings.take(
            np.where(flat_ids < 0, len(self._spellings) - 1, flat_ids)
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        if not self._joins_bytes:
            return pc.binary_join(to_list_array(tokens, offsets), b" ").view(
                pa.string()
            )
        joined = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find chunk boundaries: between texts, before a word's leading space, and between a letter and punctuation."""
        is_boundary = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(is_space(data[:-1]))
        is_boundary[space_indices] = self._starts_word[data[space_indices + 1]]
        punctuation_indices = np.flatnonzero(self._ends_word[data])
        is_boundary[punctuation_indices] = _LETTERS[data[punctuation_indices - 1]]
        # Lookahead from a text's last byte reads into the next text, so it cannot determine a boundary.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words = self._words(chunks)
        data, offsets = to_bytes(words.values)
        symbols = self._inner[data]
        symbols[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        ids = self.merges.encode(symbols, offsets)
        added_indices = (
            pc.index_in(words.values, self._added_words).fill_null(-1).to_numpy()
        )
        ids[np.repeat(added_indices >= 0, np.diff(offsets))] = -1
        ids[offsets[:-1][added_indices >= 0]] = self._added_ids[
            added_indices[added_indices >= 0]
        ]
        positions = np.flatnonzero(ids >= 0)
        return to_list_array(
            ids[positions].astype(np.int32),
            np.searchsorted(positions, offsets[words.offsets.to_numpy()]),
        )

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        """Return the normalized words of each chunk as bytes."""
        if self._drops_spaces:
            chunks = pc.ascii_trim_whitespace(chunks)
        is_plain = np.asarray(pc.match_substring_regex(chunks, _PLAIN_WORD))
        plain_chunks = (
            pc.utf8_lower(chunks.filter(is_plain))
            if self._lower_cases
            else chunks.filter(is_plain)
        )
        plain_words = to_list_array(
            plain_chunks.cast(pa.large_binary()), np.arange(len(plain_chunks) + 1)
        )
        split_words = pa.array(
            map(self._split_chunk, chunks.filter(~is_plain).to_pylist()),
            plain_words.type,
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_chunks) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_words, split_words]).take(indices)

    def _split_chunk(self, chunk: str) -> list[bytes]:
        words = []
        for index, part in enumerate(self._added.split(chunk)):
            if index % 2:
                words.append(_added_token_sentinel(part))
            else:
                words += [
                    _token_to_bytes(word)
                    for word, _ in self._split(self._normalize(part))
                ]
        return words


def _added_token_sentinel(token: str) -> bytes:
    """Return a sentinel for an added token. It cannot collide with text because 0xFF is invalid in UTF-8."""
    return b"\xff" + token.encode()


def _token_to_bytes(token: str) -> bytes:
    """Convert a token in the byte alphabet to its raw bytes. Encode any other token as UTF-8."""
    return (
        token.encode()
        if token.strip(_ALPHABET)
        else token.translate(_TO_LATIN_1).encode("latin-1")
    )


def _parse_tokenizer_options(spec: dict) -> tuple[bool, bool]:
    """Return whether the tokenizer drops whitespace and whether it lowercases. Raise ``ValueError`` if unsupported."""
    model, decoder = spec["model"], spec["decoder"]
    normalizers = _steps(spec["normalizer"], "normalizers")
    *splits, byte_level = _steps(spec["pre_tokenizer"], "pretokenizers") or [
        {"type": None}
    ]
    drops_spaces = splits == [_WORD_SPLIT]
    allowed_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    if drops_spaces:
        allowed_normalizers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    is_supported = (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and all(step in allowed_normalizers for step in normalizers)
        and byte_level["type"] == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and (drops_spaces or (not splits and byte_level.get("use_regex", True)))
        and (decoder is None or decoder["type"] == "ByteLevel")
        and all(_is_literal(token, bool(normalizers)) for token in spec["added_tokens"])
    )
    if not is_supported:
        raise ValueError(
            "expected byte-level BPE with one of the two usual split patterns and literal added tokens"
        )
    return drops_spaces, {"type": "Lowercase"} in normalizers


def _steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []


def _is_literal(token: dict, has_normalizer: bool) -> bool:
    """Return whether an added token is matched literally and contains no whitespace."""
    has_match_options = (
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or (token["normalized"] and has_normalizer)
    )
    return not has_match_options and token["content"].split() == [token["content"]]
