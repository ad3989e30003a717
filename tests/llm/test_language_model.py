import math
import struct
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from starsift.llm import language_model, queries
from starsift.llm.language_model import fit_language_model, score_documents
from starsift.llm.lattice import PieceModel
from starsift.llm.workers import read_tokenizer, tokenizer_path
from starsift.operators.skew import Salting
from tests.building import table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.llm.by_hand import split_lowercase_words

TOY_MODEL = PieceModel.of(
    {b" ": 3, b"a": 2, b"b": 1, b" a": 4, b"ab": 2, b"aa": 1, b"bab": 5}, end_weight=2
)


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(TOY_MODEL.pieces):
        if word and word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def reference_score(text, piece_model):
    """Compute the text's log10 probability with the forward algorithm, one byte at a time."""
    log_probs = dict(zip(piece_model.pieces, piece_model.log_probs))
    data = "".join(f" {word}" for word in split_lowercase_words(text)).encode()
    forward_log_probs = [0.0]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(end - 50, 0), end)
            if data[start:end] in log_probs
        ]
        forward_log_probs.append(
            np.logaddexp.reduce(
                [
                    forward_log_probs[start] + log_probs[data[start:end]]
                    for start in starts
                ]
            )
        )
    return float(forward_log_probs[-1] + piece_model.log_probs[-1]) / math.log(10)


def test_lattice_sums_over_all_segmentations():
    words = ["a", "b", "abab", "aaaaaa", "bababab"]
    counts = np.array([1, 2, 3, 4, 5])
    expected_counts = np.zeros(8)
    word_probs = []
    for word, count in zip(words, counts):
        path_probs = {
            tuple(path): np.exp(TOY_MODEL.log_probs[path].sum())
            for path in segmentations(f" {word}".encode())
        }
        word_probs.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            np.add.at(expected_counts, list(path), count * probability / word_probs[-1])
    assert TOY_MODEL.log10_probs(pa.array(words)) == pytest.approx(np.log10(word_probs))
    assert TOY_MODEL.expected_uses(pa.array(words), counts) == pytest.approx(
        expected_counts
    )


def test_unigram_vocabulary_scores_are_read_as_log_probabilities():
    # Synthetic model file: one protobuf message per piece, containing its text, score and type.
    pieces = [("<unk>", 1.0, 2), ("▁a", 0.6, 1), ("bc", 0.3, 1), ("BC", 0.1, 1)]
    messages = [
        b"\x0a"
        + bytes([len(text.encode())])
        + text.encode()
        + struct.pack("<BfBB", 0x15, math.log(prob), 0x18, piece_type)
        for text, prob, piece_type in pieces
    ]
    model = PieceModel.from_sentencepiece(
        b"".join(b"\x0a" + bytes([len(message)]) + message for message in messages)
    )
    probs = dict(zip(model.pieces, np.exp(model.log_probs)))
    assert probs[b" a"] / probs[b"bc"] == pytest.approx(0.6 / 0.4)


def test_very_long_word_does_not_underflow():
    assert TOY_MODEL.log10_probs(pa.array(["b" * 70_000]))[0] == pytest.approx(
        math.log10(3 / 20) - 70_000 * math.log10(20)
    )


@pytest.mark.parametrize("frequent_words", [20, 10_000])
def test_edge_case_scores_match_reference_regardless_of_frequent_word_limit(
    spark, frequent_words
):
    training_texts = [*EDGE_CASE_TEXTS[:8], random_text(500), random_text(500)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(700), random_text(3000, 1)]),
        (3, "one"),
        (3, "other"),
        (None, "one unseen"),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "word", "count", "row", "score"
    )
    path = tokenizer_path(queries.PIECE_TOKENIZER)
    model = fit_language_model(
        documents(spark, training_texts), path, passes=1, frequent_words=frequent_words
    )
    assert 0 < model.frequent.num_rows <= frequent_words

    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                base_score,
                reference_score(text, model.pieces),
            )
        )
    assert_same_rows(score_documents(docs, model), expected)


def test_skewed_words_outside_frequent_table_are_salted_across_partitions(
    spark, monkeypatch, configure
):
    long_word = "=" * 80
    model = fit_language_model(
        documents(spark, [f"the {long_word}"] * 9),
        tokenizer_path(queries.PIECE_TOKENIZER),
        passes=0,
    )
    monkeypatch.setattr(language_model, "Salting", partial(Salting, rows_per_salt=10))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    original_with_counts = language_model._with_counts
    join_results = []
    monkeypatch.setattr(
        language_model,
        "_with_counts",
        lambda *args: join_results.append(original_with_counts(*args))
        or join_results[0],
    )

    text = f"the {long_word} unseen"
    scores = score_documents(documents(spark, [text] * 300), model)

    base_score = 3 * math.log10(10 / 31) + math.log10(1 / 31)
    assert_same_rows(
        scores,
        [
            (doc_id, 4, 3, base_score, reference_score(text, model.pieces))
            for doc_id in range(300)
        ],
    )
    partition_counts = (
        join_results[0].groupBy("word", spark_partition_id()).count().collect()
    )
    assert {row.word for row in partition_counts} == {long_word, "unseen"}
    assert max(row["count"] for row in partition_counts) < 200


def test_empty_training_set_preserves_prior_scores(spark):
    docs = documents(spark, ["the cat"])
    path = tokenizer_path(queries.PIECE_TOKENIZER)
    model = fit_language_model(docs.limit(0), path)
    prior = PieceModel.from_sentencepiece(read_tokenizer(spark, path))
    assert_same_rows(
        score_documents(docs, model),
        [(0, 3, 0, 0.0, reference_score("the cat", prior))],
    )
    assert score_documents(docs.limit(0), model).collect() == []


def test_query_matches_sql_and_improves_held_out_scores(spark, data_dir):
    scores = spark.createDataFrame(queries.lattice_scores(spark, data_dir).toArrow())
    assert_matches_sql(scores.drop("score"), queries.WORD_COUNT_SCORES_SQL, data_dir)

    texts = read_column_by_key(data_dir, "documents", "doc_id", "text")
    held_out = scores.filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        key for key in texts if zlib.crc32(str(key).encode()) % 7 == 2
    }
    prior = PieceModel.from_sentencepiece(
        read_tokenizer(spark, tokenizer_path(queries.PIECE_TOKENIZER))
    )
    prior_scores = prior.log10_probs(
        pa.array(
            [
                word
                for row in held_out
                for word in split_lowercase_words(texts[row.doc_id])
            ]
        )
    )
    assert sum(row.score for row in held_out) > 0.8 * prior_scores.sum()
