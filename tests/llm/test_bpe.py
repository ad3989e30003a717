import itertools
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starsift.llm import bpe, queries
from starsift.llm.arrays import lengths_to_offsets
from starsift.llm.bpe_codec import BpeCodec
from starsift.llm.bpe_merges import Merges
from starsift.llm.workers import tokenizer_path
from tests.building import table
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.llm.by_hand import sha256

WORD_BPE = queries.WORD_TOKENIZER


def library_round_trip(name, texts):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    ids = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    return ids, reference_tokenizer.decode_batch(ids, skip_special_tokens=False)


def reference_bpe_merge(word, merges):
    word = list(word)
    for left, right, merged_token in merges:
        while (left, right) in (pairs := list(itertools.pairwise(word))):
            index = pairs.index((left, right))
            word[index : index + 2] = [merged_token]
    return word


@pytest.mark.parametrize("seed", range(20))
def test_pair_compatibility_and_encoding_match_reference_bpe(seed):
    rng = random.Random(seed)
    merges = {}
    vocab = [(0,), (1,)]
    while len(vocab) < 16:
        left, right = rng.choices(range(len(vocab)), k=2)
        if (left, right) not in merges and len(vocab[left] + vocab[right]) < 8:
            merges[left, right] = len(vocab)
            vocab.append(vocab[left] + vocab[right])
    ranked_merges = [(*pair, merged_token) for pair, merged_token in merges.items()]
    model = Merges(ranked_merges, [0, 1], 16)
    reachable_tokens = [
        token
        for token, symbols in enumerate(vocab)
        if reference_bpe_merge(symbols, ranked_merges) == [token]
    ]
    pairs = list(itertools.product(reachable_tokens, repeat=2))
    expected = [
        reference_bpe_merge(vocab[left] + vocab[right], ranked_merges) == [left, right]
        for left, right in pairs
    ]
    assert model.compatible(*np.array(pairs).T).tolist() == expected

    words = [
        rng.choices([0, 1], k=rng.choice([1, 2, 5, 12, 64, 65, 200])) for _ in range(60)
    ]
    encoding = model.encode(
        np.concatenate(words), lengths_to_offsets(list(map(len, words)))
    )
    assert encoding[encoding >= 0].tolist() == [
        token for word in words for token in reference_bpe_merge(word, ranked_merges)
    ]


def test_exact_merge_runs_only_for_invalid_proposals(monkeypatch):
    a, b, c, bc, ab = range(5)
    model = Merges([(b, c, bc), (a, b, ab)], [a, b, c], 5)
    merged_symbols = []
    original_merge = model.merge
    monkeypatch.setattr(
        model,
        "merge",
        lambda symbols, offsets: merged_symbols.extend(symbols)
        or original_merge(symbols, offsets),
    )
    words = np.array([a, b, a, a, b, c, b, c])
    offsets = np.array([0, 3, 6, 8])
    assert model.propose(words, offsets).tolist() == [ab, -1, a, ab, -1, c, bc, -1]
    assert model.encode(words, offsets).tolist() == [ab, -1, a, a, bc, -1, bc, -1]
    assert merged_symbols == [a, b, c]


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_codec_matches_tokenizers_library_on_edge_cases(name):
    rng = random.Random(10)
    fragments = [
        *" \n\t\r\xa0 \x1c'.<|=7aÉİΣЯ世😀̸́",
        "  ",
        "the",
        "'s",
        "'LL",
        "<|endoftext|>",
        "aaa",
    ]
    unicode_chars = [
        chr(code)
        for code in (
            *range(0x3100),
            *range(0x4E00, 0xD800, 7),
            *range(0xF900, 0x32000, 23),
        )
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "ab" * 20_000,
        random_text(3000).replace(" ", ""),
        " x".join(unicode_chars),
    ]
    texts += [
        "".join(rng.choices(source, k=12))
        for source in (fragments, unicode_chars)
        for _ in range(3000)
    ]
    codec = BpeCodec(Path(tokenizer_path(name)).read_bytes())
    ids = codec.encode(pa.array(texts))
    assert (ids.to_pylist(), codec.decode(ids).to_pylist()) == library_round_trip(
        name, texts
    )
    assert codec.encode(pa.array(["", ""])).to_pylist() == [[], []]
    assert (
        codec.encode(pa.array([" "])).to_pylist() == library_round_trip(name, [" "])[0]
    )


def test_rejects_unsupported_pre_tokenizer():
    spec = json.loads(Path(tokenizer_path(WORD_BPE)).read_bytes())
    with pytest.raises(ValueError, match="byte-level"):
        BpeCodec(json.dumps(spec | {"pre_tokenizer": {"type": "Whitespace"}}).encode())


def test_dataframe_encode_decode_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(100_000)]
    path = tokenizer_path(WORD_BPE)
    docs = with_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    decoded = bpe.decode(bpe.encode(docs, path), path).select(
        "doc_id", "token_ids", "decoded"
    )
    assert_same_rows(
        decoded, zip(itertools.count(), *library_round_trip(WORD_BPE, texts))
    )
    assert bpe.encode_and_decode(docs.limit(0), path).collect() == []


def test_decoding_skips_null_and_unknown_ids(spark):
    ids = table(
        spark, "token_ids array<int>", [[None], [[]], [[320, None, -5, 10**6, 49407]]]
    )
    assert_same_rows(
        bpe.decode(ids, tokenizer_path(WORD_BPE)).select("decoded"),
        [[""], [""], ["a</w> <|endoftext|>"]],
    )


def test_query_matches_tokenizers_library(spark, data_dir):
    texts = read_column_by_key(data_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        for doc_id, ids, decoded in zip(
            texts, *library_round_trip(WORD_BPE, texts.values())
        )
    ]
    assert_same_rows(queries.bpe_round_trip(spark, data_dir), expected)
