import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from starsift.llm import queries
from starsift.llm.arrays import balanced_slices
from starsift.llm.token_counts import count_tokens
from starsift.llm.workers import tokenizer_path
from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    documents,
    random_text,
    with_conflicting_columns,
)


def library_token_counts(path, texts):
    texts = [text or "" for text in texts]
    if path.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_splitting_at_every_safe_boundary_preserves_token_counts(spark, name):
    rng, path = random.Random(4), tokenizer_path(name)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\r",
        "▁",
        "a",
        "the",
        "É",
        "7",
        "'s",
        ".",
        "世",
        "́",
        "<s>",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(30_000),
        "z" * 50_000,
        *("".join(rng.choices(fragments, k=30)) for _ in range(500)),
    ]
    counts_df = count_tokens(
        documents(spark, texts), path, part_chars=1, batch_bytes=500
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        enumerate(library_token_counts(path, texts)),
    )


def test_texts_are_not_split_when_tokens_span_spaces(spark, tmp_path):
    tokenizer = Tokenizer(
        models.BPE({"x": 0, " ": 1, "x ": 2, "x x": 3}, [("x", " "), ("x ", "x")])
    )
    tokenizer.enable_padding(length=9)
    tokenizer.save(str(tmp_path / "spanning.json"))
    counts_df = count_tokens(
        documents(spark, ["x x"]), (tmp_path / "spanning.json").as_uri(), part_chars=1
    )
    assert counts_df.first().n_tokens == 1


def test_query_matches_tokenizer_library(spark, data_dir):
    texts = read_column_by_key(data_dir, "documents", "doc_id", "text")
    counts = library_token_counts(
        tokenizer_path(queries.PIECE_TOKENIZER), texts.values()
    )
    expected = [
        (doc_id, len((text or "").encode()), n, n > 4096)
        for (doc_id, text), n in zip(texts.items(), counts)
    ]
    assert_same_rows(queries.token_counts(spark, data_dir), expected)


def test_batches_are_balanced_by_size():
    sizes = np.array([9] * 25 + [999] + [0] * 10)
    slices = list(balanced_slices(sizes, 100))
    assert [index for batch in slices for index in range(36)[batch]] == list(range(36))
    assert all(sizes[batch][:-1].sum() <= 100 for batch in slices)
    assert [
        batch.stop - batch.start for batch in balanced_slices(np.full(12, 9), 100)
    ] == [6, 6]
    assert list(balanced_slices(np.empty(0, int), 100)) == []


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(documents(spark, ["a b"]), "n_tokens")
    path = tokenizer_path(queries.PIECE_TOKENIZER)
    counts_df = count_tokens(docs_df, path)
    assert_same_rows(counts_df, [(0, "a b", "clutter", 2)])
    assert "Exchange" not in get_executed_plan(counts_df)
    assert count_tokens(docs_df.limit(0), path).collect() == []
